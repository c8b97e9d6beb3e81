"""Data quality alerts for vendors with a high rate of staging validation failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tripmarts.functions.clock import date_of
from tripmarts.functions.columns import null_as_false, percent
from tripmarts.operators.staging import DEFAULT_RULES
from tripmarts.plans.warehouse import Warehouse
from tripmarts.streaming.landing import Batch, LandingZone, read_new_rows

ALERT_THRESHOLD_PERCENT = 10


def _with_alerts(counts_df: DataFrame) -> DataFrame:
    total_count = F.sum("raw_rows")
    invalid_count = F.sum("invalid_rows")
    return counts_df.groupBy("vendorid", "trip_date").agg(
        total_count.alias("raw_rows"),
        invalid_count.alias("invalid_rows"),
        percent(invalid_count, total_count).alias("invalid_pct"),
        (invalid_count * 100 > total_count * ALERT_THRESHOLD_PERCENT).alias("alert"),
    )


def vendor_quality(
    raw_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Count total and invalid rows per vendor and pickup date (null keys included), adding ``previous_df`` if given."""
    counts_df = raw_df.select(
        "vendorid",
        date_of("tpep_pickup_datetime").alias("trip_date"),
        lit(1).alias("raw_rows"),
        (~null_as_false(DEFAULT_RULES.accept())).cast("int").alias("invalid_rows"),
    )
    return _with_alerts(
        counts_df
        if previous_df is None
        else counts_df.union(previous_df.select(*counts_df.columns))
    )


def stream_quality_monitor(
    landing: LandingZone, warehouse: Warehouse
) -> StreamingQuery:
    """Incrementally update the ``vendor_quality`` table.

    The table is the job's only state (two counters per vendor and date), so late rows are always counted.
    """
    table = warehouse["vendor_quality"]

    def process_batch(batch: Batch) -> None:
        raw_df, commit_metadata = read_new_rows(table, batch)
        if raw_df is not None:
            table.replace(
                vendor_quality(raw_df, table.read() if table.exists() else None),
                **commit_metadata
            )

    return landing.start(warehouse, "vendor_quality", process_batch)
