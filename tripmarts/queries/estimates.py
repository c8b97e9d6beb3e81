"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import estimates
from tripmarts.queries.inputs import (
    KEY_ONLY,
    TOTAL_COLUMNS,
    read_table,
    read_trips,
    create_scratch_warehouse,
)
from tripmarts.queries.sql_parts import TRIPS_SQL
from tripmarts.schema import ROUTE_KEY
from tripmarts.session import materialize

_SAMPLE_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    *ROUTE_KEY,
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of fare, distance and duration per pickup zone in bounded memory."""
    return estimates.zone_quantiles(read_trips(spark, data_dir, KEY_ONLY))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the raw rows, then estimate distinct trips and routes from the sketches alone."""
    sketch_table = create_scratch_warehouse(spark)["daily_sketches"]
    sketch_table.replace(estimates.daily_sketches(read_table(spark, data_dir)))
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for more than 0.2% of the raw rows, before staging."""
    return estimates.frequent_routes(read_table(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of trips, stratified to cover every pickup zone."""
    return estimates.stratified_sample(
        materialize(read_trips(spark, data_dir, TOTAL_COLUMNS).select(*_SAMPLE_COLUMNS))
    )


STRATIFIED_TRIP_SAMPLE_SQL = f"""
    SELECT {", ".join(_SAMPLE_COLUMNS)},
           count(*) OVER one_zone / ceil(count(*) OVER one_zone / 100) AS sample_weight
    FROM {TRIPS_SQL}
    WINDOW one_zone AS (PARTITION BY pickup_location_id)
    QUALIFY row_number() OVER (one_zone ORDER BY trip_id) <= ceil(count(*) OVER one_zone / 100)"""
