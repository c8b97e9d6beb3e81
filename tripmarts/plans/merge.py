"""Upsert raw rows into the staging table, reading only the affected pickup dates.

A new month contains mostly new dates, so it is cheapest to restage the few existing ones in the same
pass. A small or replayed batch contains mostly existing dates. Its new trips are appended, and a date is
rewritten only if one of its trips is updated or it needs compaction.
"""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from tripmarts.functions.clock import date_of
from tripmarts.operators import staging
from tripmarts.operators.changes import label_merge_actions, select_upsert_records
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.gathering import deduplicate_by_date, trips_by_date
from tripmarts.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from tripmarts.operators.profiling import rows_per_date
from tripmarts.schema import TRIP_KEY
from tripmarts.session import checkpoint_with_metrics
from tripmarts.sources.tables import Table, TableVersion


def merge_trips(trips: Table, raw: DataFrame, **metadata: Any) -> set[date]:
    """Upsert raw rows into a table of staged trips and return the pickup dates of the valid rows.

    The result is equivalent to staging all merged batches at once: late-arriving rows are always accepted,
    and an existing trip is replaced only by a record that sorts strictly before it in ``DEDUP_ORDER``.
    The table's existing columns are preserved.
    """
    if not trips.exists():
        trips.replace(trips_by_date(raw), gathered=True, **metadata)
        return trips.version().periods

    current_version = trips.version()
    incoming = staging.valid_reports(raw, trips.read([]).columns)
    date_counts = rows_per_date(incoming, "pickup_datetime")
    existing_dates = date_counts.keys() & current_version.periods
    new_dates = date_counts.keys() - current_version.periods
    if len(new_dates) > len(existing_dates):
        _restage_dates(trips, incoming, existing_dates, **metadata)
    else:
        _apply_changes(
            trips, incoming, existing_dates, sum(date_counts.values()), **metadata
        )
    return set(date_counts)


def _restage_dates(
    trips: Table, incoming: DataFrame, dates: set[date], **metadata: Any
) -> None:
    existing = trips.read(dates)
    combined = existing.unionByName(
        staging.add_load_timestamp(incoming), allowMissingColumns=True
    )
    merged = staging.add_derived_columns(
        deduplicate_by_date(combined.select(*existing.columns))
    )
    trips.replace_dates(
        merged.select(*existing.columns), dates, gathered=True, **metadata
    )


def _apply_changes(
    trips: Table,
    incoming: DataFrame,
    dates: set[date],
    incoming_count: int,
    **metadata: Any
) -> None:
    match_candidates = prefilter_by_keys(
        trips.read(dates), incoming.select(*TRIP_KEY), incoming_count
    )
    upserts, update_metrics = checkpoint_with_metrics(
        select_upsert_records(match_candidates, incoming),
        trips=count_if("replaces"),
        dates=collect_set(when(col("replaces"), date_of("pickup_datetime"))),
    )
    dates_to_rewrite = set(update_metrics.dates) | trips.version().crowded_periods
    updated_keys = broadcast_if_small(
        upserts.filter("replaces").select(*TRIP_KEY), update_metrics.trips
    )
    unchanged = null_safe_join(
        trips.read(dates_to_rewrite), updated_keys, TRIP_KEY, "left_anti"
    )
    trips.replace_dates(
        unchanged.unionByName(staging.to_staged_rows(upserts, unchanged.columns)),
        dates_to_rewrite,
        **metadata
    )


def read_merge_actions(trips: Table, base_version: TableVersion) -> DataFrame:
    """Return all staged trips with their merge ``action`` since ``base_version``: inserted, updated or kept.

    Rows are compared only for rewritten dates. For other dates, the action is inferred from the data folder.
    """
    current_version = trips.version()
    rewritten_dates = trips.rewritten_periods(base_version, current_version)
    appended_folders = (
        current_version.folders
        - base_version.folders
        - current_version.folders_of(rewritten_dates)
    )
    return union_by_name(
        [
            label_merge_actions(
                trips.read(rewritten_dates, base_version),
                trips.read(rewritten_dates, current_version),
            ),
            trips.read_folders(current_version, appended_folders).withColumn(
                "action", lit("inserted")
            ),
            trips.read_folders(
                current_version, current_version.folders & base_version.folders
            ).withColumn("action", lit("kept")),
        ]
    )
