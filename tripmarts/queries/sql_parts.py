"""SQL fragments shared by the query modules."""

from tripmarts.functions.keys import NULL_PLACEHOLDER
from tripmarts.schema import CHARGE_COLUMNS

_FLOAT_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "total_amount",
    *CHARGE_COLUMNS,
)

KEY_SQL = """tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, fare_amount, trip_distance"""

IS_VALID_SQL = """coalesce(tpep_pickup_datetime < tpep_dropoff_datetime
    AND least(fare_amount, trip_distance, passenger_count) > 0 AND total_amount > 0
    AND fare_amount < 1000 AND trip_distance < 100 AND passenger_count <= 6, false)"""

PAYMENT_METHOD_SQL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' ELSE 'Unknown' END"""

WEEKDAY_NAMES_SQL = "['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat']"


def exact_sum_sql(column: str) -> str:
    """Return SQL that sums a double column exactly by casting its string representation to decimal."""
    return f"sum({column}::VARCHAR::DECIMAL(38, 12))"


def round_sql(expr: str) -> str:
    """Return SQL that rounds an expression to two decimal places, half away from zero."""
    return f"round(({expr})::DECIMAL(38, 9), 2)::DOUBLE"


def raw_rows(*tables: str) -> str:
    """Return a subquery that unions the tables by column name and replaces NaN with null."""
    # DuckDB may evaluate isnan() from Parquet statistics, which omit NaN; a string cast forces it to read the values.
    nan_to_null_sql = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name})::DOUBLE AS {name}"
        for name in _FLOAT_COLUMNS
    )
    union_sql = " UNION ALL BY NAME ".join(f"FROM {table}" for table in tables)
    return f"(SELECT * REPLACE ({nan_to_null_sql}) FROM ({union_sql}))"


def _plain(column: str) -> str:
    string_expr = (
        f"if({column} < 1e-4, {column}::DECIMAL(28, 18)::VARCHAR, {column}::VARCHAR)"
    )
    return f"rtrim(rtrim({string_expr}, '0'), '.')"


TRIP_ID_SQL = f"""md5(array_to_string([coalesce(field, '{NULL_PLACEHOLDER}') FOR field IN [
    tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR, pulocationid::VARCHAR, dolocationid::VARCHAR,
    {_plain("passenger_count")}, {_plain("fare_amount")}, {_plain("trip_distance")}, '1']], '-'))"""


def staged_trips_sql(raw_sql: str) -> str:
    """Return a subquery that transforms raw rows into staged trips, without ``loaded_at``."""
    return f"""(
    SELECT {TRIP_ID_SQL} AS trip_id,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60 AS trip_duration_minutes,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           passenger_count, trip_distance, {", ".join(CHARGE_COLUMNS)}, total_amount,
           tip_amount / fare_amount * 100 AS tip_percentage,
           payment_type, vendorid AS vendor_id, ratecodeid AS rate_code_id
    FROM (SELECT DISTINCT ON ({KEY_SQL}) * FROM {raw_sql} WHERE {IS_VALID_SQL}
          ORDER BY total_amount, {", ".join(CHARGE_COLUMNS)}, payment_type, vendorid, ratecodeid))"""


RAW_SQL = raw_rows("raw_taxi_trips")
TRIPS_SQL = staged_trips_sql(RAW_SQL)
ROUTED_TRIPS_SQL = f"(FROM {TRIPS_SQL} WHERE pickup_location_id <> dropoff_location_id)"
TRIPS_WITH_NEW_MONTH_SQL = staged_trips_sql(
    raw_rows("raw_taxi_trips", "new_month_trips")
)
