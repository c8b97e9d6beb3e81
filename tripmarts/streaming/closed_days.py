"""Publish final daily totals exactly once.

The watermark is based on the file month rather than pickup timestamps, which clock errors could push
years ahead. A file may contain rows from a grace period before its month; older rows are late.
No date is closed while a delivery is pending ingestion, so results do not depend on batch size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_sub, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tripmarts.functions.amounts import amount_sum
from tripmarts.functions.clock import date_of
from tripmarts.operators.conform import nan_to_null
from tripmarts.operators.marts import trip_date
from tripmarts.operators.profiling import collect_distinct_dates
from tripmarts.operators.staging import keep_survivors, standardize, valid_rows
from tripmarts.plans.warehouse import Warehouse
from tripmarts.sources.deliveries import (
    align_deliveries,
    has_rows,
    list_deliveries,
    parse_file_month,
)
from tripmarts.streaming.landing import (
    Batch,
    LandingZone,
    append_idempotent,
    append_to_state,
    get_ingested_deliveries,
)

GRACE_DAYS = 2


def stream_closed_days(
    landing: LandingZone,
    warehouse: Warehouse,
    grace_days: int = GRACE_DAYS,
    first_month: date | None = None,
) -> StreamingQuery:
    """Append a date's totals to ``closed_days`` once the watermark passes it; route late rows to ``late_rows``.

    A row is late if its date was closed before it arrived. By default, files are expected in ``file_month``
    order: the watermark is the start of the latest month minus ``grace_days``, and a row that predates its own
    file's grace period is also late. With ``first_month``, files may arrive in any order. The watermark is then
    the start of the first missing month, from ``first_month`` onward, minus ``grace_days``.
    """
    state_table = warehouse["seen_for_closed_days"]
    grace_period = timedelta(days=grace_days)

    def compute_watermark(months: set[date]) -> date:
        if first_month:
            return _first_missing_month(first_month, months) - grace_period
        return max(months) - grace_period if months else date.min

    def process_batch(batch: Batch) -> None:
        cutoff = date_of(
            lit(max(_get_watermark(warehouse), compute_watermark(set())).isoformat())
        )
        if not first_month:
            cutoff = greatest(cutoff, date_sub("file_month", grace_days))
        is_late = date_of("tpep_pickup_datetime") < cutoff

        def stage_on_time_rows(raw_df: DataFrame) -> DataFrame:
            return standardize(valid_rows(raw_df).filter(~is_late), ["total_amount"])

        months = collect_distinct_dates(
            align_deliveries(warehouse.spark, batch), "file_month"
        )
        months |= set(
            map(date.fromisoformat, state_table.version().notes.get("months", []))
        )
        append_idempotent(
            warehouse["late_rows"],
            batch,
            lambda df: nan_to_null(valid_rows(df).filter(is_late)),
        )
        append_to_state(
            state_table,
            batch,
            stage_on_time_rows,
            keep_survivors,
            months=sorted(map(str, months)),
        )

        deliveries = list_deliveries(warehouse.spark, landing.folder)
        ingested = get_ingested_deliveries(state_table)
        pending = [delivery for delivery in deliveries if delivery.name not in ingested]
        months |= {parse_file_month(delivery.name) for delivery in pending} - {None}
        close_days(
            warehouse,
            date.min if any(map(has_rows, pending)) else compute_watermark(months),
        )

    return landing.start(warehouse, "closed_days", process_batch)


def _first_missing_month(month: date, received_months: set[date]) -> date:
    month, received_months = month.replace(day=1), {
        day.replace(day=1) for day in received_months
    }
    while month in received_months:
        month = (month + timedelta(days=31)).replace(day=1)
    return month


def close_days(warehouse: Warehouse, cutoff: date = date.max) -> None:
    """Publish open dates before ``cutoff`` and evict their state; omit it to close all dates once the stream ends."""
    state_table = warehouse["seen_for_closed_days"]
    closed_table = warehouse["closed_days"]
    watermark = _get_watermark(warehouse)
    if cutoff > watermark or not closed_table.exists():
        dates_to_close = [
            day for day in state_table.version().periods if watermark <= day < cutoff
        ]
        totals_df = (
            keep_survivors(state_table.read(dates_to_close))
            .groupBy(trip_date())
            .agg(
                count("*").alias("trip_count"),
                amount_sum("total_amount").alias("total_revenue"),
            )
        )
        closed_table.append(totals_df, closed_before=cutoff.isoformat())
    if expired_dates := [day for day in state_table.version().periods if day < cutoff]:
        state_table.replace_dates(state_table.read([]), expired_dates)


def read_closed_days(warehouse: Warehouse) -> DataFrame:
    """Return the published trip count and revenue for each date, along with its late row count."""
    late_counts_df = (
        warehouse["late_rows"]
        .read()
        .groupBy(date_of("tpep_pickup_datetime").alias("trip_date"))
        .agg(count("*").alias("late_rows"))
    )
    return (
        warehouse["closed_days"]
        .read()
        .join(late_counts_df, "trip_date", "full")
        .fillna(0)
    )


def _get_watermark(warehouse: Warehouse) -> date:
    closed_before = warehouse["closed_days"].version().notes.get("closed_before")
    return date.fromisoformat(closed_before) if closed_before else date.min
