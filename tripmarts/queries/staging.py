"""Queries for the staged trips and for each individual staging step and derived column."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from tripmarts.functions import amounts, clock, labels
from tripmarts.operators import marts, staging
from tripmarts.operators.conform import align_columns, nan_to_null
from tripmarts.plans.warehouse import STAGED
from tripmarts.queries.inputs import (
    KEY_ONLY,
    PAYMENT_COLUMNS,
    TOTAL_AND_TIP_COLUMNS,
    read_table,
    read_trips,
)
from tripmarts.queries.sql_parts import (
    IS_VALID_SQL,
    PAYMENT_METHOD_SQL,
    RAW_SQL,
    ROUTED_TRIPS_SQL,
    TRIPS_SQL,
    round_sql,
)
from tripmarts.schema import CHARGE_COLUMNS, ROUTE_KEY, TRIP_KEY


def stg_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips with standard column names and a stable ID; register the ``stg_taxi_trips`` view."""
    trips = staging.stage_trips(read_table(spark, data_dir))
    trips.createOrReplaceTempView(STAGED)
    return trips


STG_TAXI_TRIPS_SQL = f"FROM {TRIPS_SQL}"


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass every validation rule, before deduplication."""
    return nan_to_null(staging.valid_rows(read_table(spark, data_dir)))


VALID_TRIPS_SQL = f"FROM {RAW_SQL} WHERE {IS_VALID_SQL}"


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 18 staging columns from all raw rows and rename them to their staged names."""
    return staging.standardize(align_columns(read_table(spark, data_dir)))


STANDARDIZE_COLUMNS_SQL = f"""
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           passenger_count, trip_distance, {", ".join(CHARGE_COLUMNS)}, total_amount,
           payment_type, vendorid AS vendor_id, ratecodeid AS rate_code_id
    FROM {RAW_SQL}"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records to one per trip, without adding derived columns."""
    return staging.validate_and_deduplicate(read_table(spark, data_dir))


DEDUPE_TRIPS_SQL = f"SELECT * EXCLUDE (trip_id, trip_duration_minutes, tip_percentage) FROM {TRIPS_SQL}"


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip ID with the key columns it hashes, for tracing an ID back to raw rows."""
    return read_trips(spark, data_dir, KEY_ONLY).select("trip_id", *TRIP_KEY)


SURROGATE_KEY_SQL = f"SELECT trip_id, {', '.join(TRIP_KEY)} FROM {TRIPS_SQL}"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's wall-clock duration in minutes."""
    trips = read_trips(spark, data_dir, KEY_ONLY)
    return trips.select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes"
    )


TRIP_DURATION_SQL = f"""
    SELECT trip_id, pickup_datetime, dropoff_datetime, trip_duration_minutes FROM {TRIPS_SQL}"""


def tip_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's tip as a percentage of its fare."""
    trips = read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS)
    return trips.select("trip_id", "fare_amount", "tip_amount", "tip_percentage")


TIP_PERCENTAGE_SQL = (
    f"SELECT trip_id, fare_amount, tip_amount, tip_percentage FROM {TRIPS_SQL}"
)


def load_timestamp(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Return trip IDs with a fixed load timestamp, so that reruns produce identical rows."""
    trips = staging.stage_trips(
        read_table(spark, data_dir), KEY_ONLY, loaded_at=loaded_at
    )
    return trips.select("trip_id", "loaded_at")


LOAD_TIMESTAMP_SQL = f"SELECT trip_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS loaded_at FROM {TRIPS_SQL}"


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup date, which the marts use as a grouping key."""
    return read_trips(spark, data_dir, KEY_ONLY).select(
        "trip_id", "pickup_datetime", marts.trip_date()
    )


TRIP_DATE_SQL = f"SELECT trip_id, pickup_datetime, pickup_datetime::DATE AS trip_date FROM {TRIPS_SQL}"


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup timestamp truncated to the day, as used by the ranking mart."""
    pickup_day = clock.truncate_to_day("pickup_datetime").alias("pickup_day")
    return read_trips(spark, data_dir, KEY_ONLY).select(
        "trip_id", "pickup_datetime", pickup_day
    )


DAY_BUCKET_SQL = f"""
    SELECT trip_id, pickup_datetime, pickup_datetime::DATE::TIMESTAMP AS pickup_day FROM {TRIPS_SQL}"""


def hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup hour and day of week (0 = Sunday)."""
    return read_trips(spark, data_dir, KEY_ONLY).select(
        "trip_id",
        hour("pickup_datetime").alias("hour_of_day"),
        clock.day_of_week("pickup_datetime").alias("day_of_week"),
    )


HOUR_AND_WEEKDAY_SQL = f"""
    SELECT trip_id, hour(pickup_datetime)::INT AS hour_of_day, dayofweek(pickup_datetime)::INT AS day_of_week
    FROM {TRIPS_SQL}"""


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance, duration and tip percentage, rounded as in the marts."""
    measures = ("trip_distance", "trip_duration_minutes", "tip_percentage")
    trips = read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS)
    return trips.select(
        "trip_id", *[amounts.round_two_places(name).alias(name) for name in measures]
    )


ROUND_MEASURES_SQL = f"""
    SELECT trip_id, {round_sql("trip_distance")} AS trip_distance,
           {round_sql("trip_duration_minutes")} AS trip_duration_minutes,
           {round_sql("tip_percentage")} AS tip_percentage
    FROM {TRIPS_SQL}"""


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's payment type code and its label."""
    label = labels.payment_label("payment_type").alias("payment_method")
    return read_trips(spark, data_dir, PAYMENT_COLUMNS).select(
        "trip_id", "payment_type", label
    )


PAYMENT_LABEL_SQL = f"SELECT trip_id, payment_type, {PAYMENT_METHOD_SQL} AS payment_method FROM {TRIPS_SQL}"


def inter_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips used for route metrics: those with different, non-null pickup and dropoff zones."""
    return marts.filter_inter_zone_trips(read_trips(spark, data_dir, KEY_ONLY)).select(
        "trip_id", *ROUTE_KEY
    )


INTER_ZONE_TRIPS_SQL = (
    f"SELECT trip_id, pickup_location_id, dropoff_location_id FROM {ROUTED_TRIPS_SQL}"
)
