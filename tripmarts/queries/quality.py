"""Data quality checks and audits for raw rows and staged trips."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmarts.functions.keys import trip_id
from tripmarts.operators import (
    demand,
    profiling,
    quality,
    raw_audits,
    staging,
    trip_audits,
)
from tripmarts.plans import build, ingest
from tripmarts.plans.warehouse import STAGED
from tripmarts.queries.inputs import (
    KEY_ONLY,
    NEW_MONTH_TABLE,
    TOTAL_COLUMNS,
    TOTAL_AND_TIP_COLUMNS,
    ZONES_TABLE,
    read_table,
    read_trips,
    create_scratch_warehouse,
    materialize_trips,
)
from tripmarts.queries.marts import daily_sql, hourly_sql, routes_sql
from tripmarts.queries.sql_parts import (
    IS_VALID_SQL,
    KEY_SQL,
    RAW_SQL,
    ROUTED_TRIPS_SQL,
    TRIP_ID_SQL,
    TRIPS_SQL,
    exact_sum_sql,
    raw_rows,
    staged_trips_sql,
)
from tripmarts.schema import CHARGE_COLUMNS, CITY_TIME_ZONE

_SHOWN_WITH_FAILURES = (
    "file_month",
    "vendorid",
    "tpep_pickup_datetime",
    "pulocationid",
)

_BROKEN_RULES_SQL = """list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff' END,
    CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'time_order' END,
    if(0 < fare_amount AND fare_amount < 1000, NULL, 'fare'),
    if(0 < trip_distance AND trip_distance < 100, NULL, 'distance'),
    if(0 < passenger_count AND passenger_count <= 6, NULL, 'passengers'),
    if(0 < total_amount, NULL, 'total')], lambda rule: rule IS NOT NULL)"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 20 declared checks on staging and the marts, and report pass or fail for each."""
    trips = materialize_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS)
    marts = {
        name: build.MARTS[name](trips)
        for name in quality.DECLARED_CHECKS
        if name != STAGED
    }
    return quality.check_report({STAGED: trips, **marts})


def _failing_rows_sql(table: str, check: quality.Check) -> str:
    if isinstance(check, quality.Unique):
        return f"SELECT 1 FROM {table} GROUP BY {check.column} HAVING count({check.column}) > 1"
    if isinstance(check, quality.NotNull):
        return f"FROM {table} WHERE {check.column} IS NULL"
    return f"FROM {table} WHERE {check.column} < {check.lowest} OR {check.column} > {check.highest}"


def checks_sql(trips: str) -> str:
    """Return SQL that reports the results of the declared checks for the ``trips`` subquery."""
    failure_counts_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check.column}' AS column_name, '{check.name}' AS check_name,
                   (SELECT count(*) FROM {table}) AS rows_checked, count(*) AS failures
            FROM ({_failing_rows_sql(table, check)})"""
        for table, checks in quality.DECLARED_CHECKS.items()
        for check in checks
    )
    return f"""
    WITH stg_taxi_trips AS (FROM {trips}), daily_trip_summary AS ({daily_sql(STAGED)}),
         hourly_demand AS ({hourly_sql(STAGED)}), top_routes AS ({routes_sql(STAGED)} LIMIT 100)
    SELECT *, failures = 0 AS passed FROM ({failure_counts_sql})"""


QUALITY_REPORT_SQL = checks_sql(TRIPS_SQL)


def raw_check_failures(
    spark: SparkSession,
    data_dir: str,
    checks: tuple[quality.RowCheck, ...] = quality.RAW_CHECKS,
) -> DataFrame:
    """Run the staging not-null and range checks on the raw table and return every failure."""
    return quality.list_failures(
        read_table(spark, data_dir), checks, _SHOWN_WITH_FAILURES
    )


RAW_CHECK_FAILURES_SQL = f"WITH raw AS {RAW_SQL} " + " UNION ALL ".join(
    f"""SELECT '{check.name}' AS check_name, '{check.column}' AS column_name,
               {"NULL" if isinstance(check, quality.NotNull) else check.column}::DOUBLE AS failing_value,
               {", ".join(_SHOWN_WITH_FAILURES)}
        FROM ({_failing_rows_sql("raw", check)})""" for check in quality.RAW_CHECKS
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null check failures in the raw table."""
    checks = tuple(
        check for check in quality.RAW_CHECKS if isinstance(check, quality.NotNull)
    )
    return raw_check_failures(spark, data_dir, checks)


CHECK_NOT_NULL_SQL = f"FROM ({RAW_CHECK_FAILURES_SQL}) WHERE check_name = 'not_null'"


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range check failures in the raw table."""
    checks = tuple(
        check
        for check in quality.RAW_CHECKS
        if isinstance(check, quality.AcceptedRange)
    )
    return raw_check_failures(spark, data_dir, checks)


CHECK_ACCEPTED_RANGE_SQL = (
    f"FROM ({RAW_CHECK_FAILURES_SQL}) WHERE check_name = 'accepted_range'"
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip IDs that would fail the uniqueness check if staging did not deduplicate."""
    valid_records = staging.valid_reports(read_table(spark, data_dir), KEY_ONLY)
    return quality.find_duplicate_values(
        valid_records.select(trip_id().alias("trip_id")), "trip_id"
    )


CHECK_UNIQUE_SQL = f"""
    SELECT {TRIP_ID_SQL} AS trip_id, count(*) AS n_records
    FROM {RAW_SQL} WHERE {IS_VALID_SQL} GROUP BY 1 HAVING n_records > 1"""


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip keys, with min and max total amounts to show conflicting records."""
    return raw_audits.duplicate_keys(read_table(spark, data_dir))


DUPLICATE_TRIP_KEYS_SQL = f"""
    SELECT {KEY_SQL}, count(*) AS n_records, count(DISTINCT file_month) AS n_files,
           min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount
    FROM {RAW_SQL} WHERE {IS_VALID_SQL} GROUP BY ALL HAVING n_records > 1"""


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows to separate tables; return the rejected rows with all failure reasons."""
    return ingest.quarantine(
        create_scratch_warehouse(spark), read_table(spark, data_dir)
    )


QUARANTINE_INVALID_TRIPS_SQL = f"""
    SELECT *, array_to_string({_BROKEN_RULES_SQL}, ',') AS reasons FROM {RAW_SQL} WHERE NOT {IS_VALID_SQL}"""


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by staging outcome: invalid, duplicate, resent or new."""
    return raw_audits.staging_funnel(read_table(spark, data_dir))


STAGING_FUNNEL_SQL = f"""
    SELECT file_month, count(*) AS raw_rows, count(*) FILTER (NOT ok) AS invalid_rows,
           count(*) FILTER (ok AND copy > 1) AS repeated_rows,
           count(*) FILTER (ok AND copy = 1 AND first_file < file_month) AS resent_trips,
           count(*) FILTER (ok AND copy = 1 AND first_file = file_month) AS new_trips
    FROM (SELECT file_month, {IS_VALID_SQL} AS ok,
                 row_number() OVER (PARTITION BY ok, {KEY_SQL}, file_month) AS copy,
                 min(file_month) OVER (PARTITION BY ok, {KEY_SQL}) AS first_file
          FROM {RAW_SQL})
    GROUP BY file_month"""


def staging_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rule's failure count, plus the row count and revenue rejected by that rule alone."""
    return raw_audits.rule_impact(read_table(spark, data_dir))


STAGING_RULE_IMPACT_SQL = f"""
    SELECT rule_name, count(broken) AS failed_rows, count(*) FILTER (len(broken) = 1) AS sole_rows,
           coalesce(sum(total_amount) FILTER (len(broken) = 1 AND total_amount > 0), 0) AS sole_revenue
    FROM unnest(['no_pickup', 'no_dropoff', 'time_order', 'fare', 'distance', 'passengers', 'total'])
         AS rules(rule_name)
    LEFT JOIN (SELECT {_BROKEN_RULES_SQL} AS broken, total_amount FROM {RAW_SQL})
           ON list_contains(broken, rule_name)
    GROUP BY rule_name"""


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month to identify late-arriving data."""
    return raw_audits.late_rows_by_month(read_table(spark, data_dir))


LATE_ROW_AUDIT_SQL = f"""
    SELECT file_month, pickup_month, date_diff('month', pickup_month, file_month)::INT AS months_late,
           count(*) AS raw_rows, count(*) FILTER ({IS_VALID_SQL}) AS valid_rows,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS pct_of_file
    FROM (SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM {RAW_SQL})
    GROUP BY file_month, pickup_month"""


def held_back_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and invalid rows per vendor and store-and-forward status."""
    return raw_audits.held_back_rows(read_table(spark, data_dir))


HELD_BACK_ROWS_SQL = f"""
    SELECT vendorid,
           CASE WHEN upper(bare) IN ('Y', 'Ｙ') THEN 'held' WHEN upper(bare) IN ('N', 'Ｎ') THEN 'sent'
                WHEN coalesce(bare, '') = '' THEN 'missing' ELSE 'garbled' END AS forwarding,
           count(*) AS raw_rows,
           count(*) FILTER (upper(bare) IN ('Y', 'Ｙ', 'N', 'Ｎ') AND flag NOT IN ('Y', 'N')) AS respelled_rows,
           count(*) FILTER (tpep_pickup_datetime < date_trunc('month', file_month)) AS late_rows,
           count(*) FILTER (NOT {IS_VALID_SQL}) AS invalid_rows
    FROM (SELECT *, store_and_fwd_flag AS flag, trim(flag, ' \t\r\n\u3000') AS bare FROM {RAW_SQL})
    GROUP BY ALL"""


def clock_change_trips(
    spark: SparkSession, data_dir: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return trips whose duration is distorted by a DST transition, with the actual elapsed minutes."""
    return trip_audits.clock_change_trips(
        read_trips(spark, data_dir, KEY_ONLY), time_zone
    )


def _instant_sql(local_time: str) -> str:
    """Return SQL for the earliest instant matching a city-local timestamp, or null if it falls in a DST gap."""
    latest_instant = f"timezone('{CITY_TIME_ZONE}', {local_time})"
    return f"""list_min([instant FOR instant IN [{latest_instant} - INTERVAL 1 HOUR, {latest_instant}]
                         IF timezone('{CITY_TIME_ZONE}', instant) = {local_time}])"""


CLOCK_CHANGE_TRIPS_SQL = f"""
    SELECT trip_id, pickup_datetime, dropoff_datetime, trip_duration_minutes,
           (epoch_us(ended) - epoch_us(began)) / 1e6 / 60 AS elapsed_minutes,
           if(elapsed_minutes IS NULL, 'skipped_time', 'spans_change') AS fault
    FROM (SELECT *, {_instant_sql("pickup_datetime")} AS began, {_instant_sql("dropoff_datetime")} AS ended
          FROM {TRIPS_SQL})
    WHERE elapsed_minutes IS DISTINCT FROM trip_duration_minutes"""


def charge_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between trip totals and the sum of their component charges, per vendor."""
    return trip_audits.charge_mismatches(read_trips(spark, data_dir, ["vendor_id"]))


CHARGE_MISMATCH_AUDIT_SQL = f"""
    SELECT vendor_id, round(gap * 100)::BIGINT AS gap_cents, count(*) AS trip_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS pct_of_vendor_trips
    FROM (SELECT vendor_id, total_amount::DECIMAL(28, 6)
                 - {" - ".join(f"coalesce({name}, 0)::DECIMAL(28, 6)" for name in CHARGE_COLUMNS)} AS gap
          FROM {TRIPS_SQL})
    GROUP BY 1, 2 QUALIFY gap_cents <> 0"""


def surcharge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed and incorrectly charged airport fees and congestion surcharges, per vendor."""
    return trip_audits.surcharge_errors(
        read_trips(spark, data_dir, ["vendor_id"]),
        read_table(spark, data_dir, ZONES_TABLE),
    )


SURCHARGE_AUDIT_SQL = f"""
    WITH trips AS (SELECT trip.*, origin.service_area AS starts_in, destination.service_area AS ends_in
                   FROM {TRIPS_SQL} trip
                   LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
                   LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id)
    SELECT vendor_id, fee, count(*) AS trip_count, count(*) FILTER (due) AS owing_trips,
           count(*) FILTER (due AND paid <= 0) AS missed_trips,
           count(*) FILTER (paid > 0 AND NOT due) AS overcharged_trips,
           sum(if(paid > 0 AND NOT due, paid, 0)) AS overcharged_amount
    FROM (SELECT vendor_id, 'airport_fee' AS fee, airport_fee AS paid, starts_in = 'Airport' AS due FROM trips
          UNION ALL
          SELECT vendor_id, 'congestion_surcharge', congestion_surcharge, 'Centre' IN (starts_in, ends_in) FROM trips)
    WHERE paid IS NOT NULL AND due IS NOT NULL GROUP BY ALL"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours with no pickups in the loaded months, with the expected trip count per gap."""
    months = {
        day.replace(day=1)
        for day in profiling.collect_distinct_dates(
            read_table(spark, data_dir), "file_month"
        )
    }
    first_month = min(months, default=date.today())
    last_month = max(months, default=None)
    num_days = (
        (last_month - first_month).days
        + monthrange(last_month.year, last_month.month)[1]
        if last_month
        else 0
    )
    return demand.find_feed_gaps(
        read_trips(spark, data_dir, KEY_ONLY), first_month, num_days
    )


FEED_GAPS_SQL = f"""
    WITH calendar AS (
        SELECT unnest(range(date_trunc('month', min(file_month))::TIMESTAMP,
                            (last_day(max(file_month)) + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS moment
        FROM raw_taxi_trips),
    counted AS (
        SELECT moment, count(trip_id) AS pickups,
               sum(count(trip_id)) OVER every_week / (count(*) OVER every_week - 1) AS usual
        FROM calendar LEFT JOIN {TRIPS_SQL} ON date_trunc('hour', pickup_datetime) = moment
        GROUP BY moment WINDOW every_week AS (PARTITION BY dayofweek(moment), hour(moment)))
    SELECT min(moment) AS gap_start, max(moment) + INTERVAL 1 HOUR AS gap_end,
           count(*) AS empty_hours, sum(usual) AS expected_trips
    FROM (SELECT *, moment - to_hours(row_number() OVER (ORDER BY moment)) AS stretch FROM counted WHERE pickups = 0)
    GROUP BY stretch"""


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trips that deduplication misses because their timestamps differ slightly."""
    return trip_audits.near_duplicates(
        staging.valid_reports(read_table(spark, data_dir), KEY_ONLY)
    )


NEAR_DUPLICATE_TRIPS_SQL = f"""
    WITH trips AS (
        SELECT *, (pickup_location_id, dropoff_location_id, passenger_count, fare_amount, trip_distance) AS looks,
               coalesce(epoch_us(pickup_datetime) - epoch_us(lag(pickup_datetime) OVER (
                   PARTITION BY looks ORDER BY pickup_datetime)) > 60000000, true) AS starts_chain
        FROM {TRIPS_SQL})
    SELECT trip_id, pickup_datetime,
           first_value(trip_id) OVER (same_chain ORDER BY pickup_datetime, dropoff_datetime) AS first_trip_id,
           count(*) OVER same_chain AS group_size
    FROM (SELECT *, sum(starts_chain::INT) OVER (PARTITION BY looks ORDER BY pickup_datetime) AS chain_number
          FROM trips)
    WINDOW same_chain AS (PARTITION BY looks, chain_number)
    QUALIFY group_size > 1"""


def unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone IDs missing from the lookup table, with their trip counts and revenue."""
    return trip_audits.unknown_zones(
        read_trips(spark, data_dir, TOTAL_COLUMNS),
        read_table(spark, data_dir, ZONES_TABLE),
    )


UNKNOWN_ZONE_IDS_SQL = f"""
    WITH trips AS {TRIPS_SQL}
    SELECT trip_end, location_id, count(*) AS trip_count, {exact_sum_sql("total_amount")}::DOUBLE AS total_revenue,
           min(pickup_datetime)::DATE AS first_date, max(pickup_datetime)::DATE AS last_date
    FROM (SELECT *, 'pickup' AS trip_end, pickup_location_id AS location_id FROM trips
          UNION ALL SELECT *, 'dropoff', dropoff_location_id FROM trips)
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zones)
    GROUP BY ALL"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route under the 1.5 * IQR rule."""
    return trip_audits.fare_outliers(materialize_trips(spark, data_dir, KEY_ONLY))


ROUTE_FARE_OUTLIERS_SQL = f"""
    WITH trips AS (SELECT *, fare_amount::DECIMAL(18, 6) AS fare FROM {ROUTED_TRIPS_SQL}),
         quartiles AS (SELECT pickup_location_id, dropoff_location_id, list(fare ORDER BY fare) AS fares,
                              fares[(count(*) + 3) // 4] AS q1, fares[(3 * count(*) + 3) // 4] AS q3
                       FROM trips GROUP BY 1, 2 HAVING count(*) >= 10)
    SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount,
           q1::DOUBLE AS q1_fare, q3::DOUBLE AS q3_fare, if(fare > q3, 'high', 'low') AS direction
    FROM trips JOIN quartiles USING (pickup_location_id, dropoff_location_id)
    WHERE greatest(fare - q3, q1 - fare) > 1.5 * (q3 - q1)"""


def new_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the new month's distribution drift from history in fare, distance, duration, tip and total."""
    new_trips = staging.stage_trips(
        read_table(spark, data_dir, NEW_MONTH_TABLE), TOTAL_AND_TIP_COLUMNS
    )
    return profiling.distribution_drift(
        read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS), new_trips
    )


NEW_MONTH_DRIFT_SQL = (
    (
        f"""WITH trips AS (SELECT *, false AS is_new FROM {TRIPS_SQL}
                       UNION ALL SELECT *, true FROM {staged_trips_sql(raw_rows(NEW_MONTH_TABLE))}) """
    )
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS measure, count(*) FILTER (NOT is_new) AS history_count,
               count(*) FILTER (is_new) AS new_count, avg({name}) FILTER (NOT is_new) AS history_mean,
               avg({name}) FILTER (is_new) AS new_mean, max(abs(history_share - new_share)) AS ks_distance
        FROM (SELECT *, sum(1 - is_new::INT) OVER up_to / nullif(sum(1 - is_new::INT) OVER (), 0) AS history_share,
                     sum(is_new::INT) OVER up_to / nullif(sum(is_new::INT) OVER (), 0) AS new_share
              FROM trips WHERE {name} IS NOT NULL WINDOW up_to AS (ORDER BY {name}))"""
        for name in profiling.DRIFT_MEASURES
    )
)
