"""Helpers for reading input tables from a data directory and creating scratch warehouses."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import staging
from tripmarts.operators.conform import align_columns, union_by_name
from tripmarts.plans.warehouse import Warehouse
from tripmarts.schema import TRIP_KEY
from tripmarts.session import materialize, create_scratch_dir
from tripmarts.sources.deliveries import scan_delivery
from tripmarts.sources.files import SharedPath

HISTORY_TABLE = "raw_taxi_trips"
NEW_MONTH_TABLE = "new_month_trips"
OLD_MONTH_TABLE = "old_month_trips"
REISSUE_TABLE = "reissued_trips"
ZONES_TABLE = "taxi_zones"

# Columns a query requires in addition to the trip key; see ``staging.stage_trips``.
KEY_ONLY = ()
TOTAL_COLUMNS = ("total_amount",)
TOTAL_AND_TIP_COLUMNS = ("total_amount", "tip_amount")
PAYMENT_COLUMNS = ("total_amount", "tip_amount", "payment_type")


def table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, data_dir) / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str = HISTORY_TABLE
) -> DataFrame:
    """Read an input table without transforming it."""
    return scan_delivery(table_path(spark, data_dir, name))


def read_and_union(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read several raw tables and union them by column name."""
    return union_by_name(
        align_columns(read_table(spark, data_dir, name)) for name in names
    )


def read_trips(spark: SparkSession, data_dir: str, needs: Collection[str]) -> DataFrame:
    """Read and stage the historical trips for a single-pass query."""
    return staging.stage_trips(read_table(spark, data_dir), needs)


def materialize_trips(
    spark: SparkSession, data_dir: str, needs: Collection[str]
) -> DataFrame:
    """Like ``read_trips``, but eagerly deduplicate and materialize to scratch storage for multi-pass queries."""
    deduplicated_trips = staging.validate_and_deduplicate(
        read_table(spark, data_dir), needs
    )
    return staging.add_derived_columns(
        materialize(deduplicated_trips.select(*TRIP_KEY, *needs))
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))
