"""Incrementally refresh staging and the marts by recomputing only the pickup dates that changed.

All records of a trip share its pickup time, so dates can be staged independently. Each table records
the source version it was built from, so a partially failed refresh is completed by the next run.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tripmarts.functions.clock import on_dates
from tripmarts.operators import marts, staging
from tripmarts.operators.conform import conform, union_by_name
from tripmarts.operators.gathering import trips_by_date
from tripmarts.operators.profiling import collect_distinct_dates
from tripmarts.plans.build import (
    MARTS,
    build_staging,
    get_source_version,
    is_current,
    prepare_mart_inputs,
)
from tripmarts.plans.ingest import delivery_record
from tripmarts.plans.merge import merge_trips
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.session import run_concurrently
from tripmarts.sources.deliveries import read_delivery
from tripmarts.sources.files import SharedPath
from tripmarts.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]

# Marts with cross-date dependencies, each mapped to its intermediate table of daily totals, the
# transform from trips to those totals, and the transform from the totals to the mart.
_ACROSS_DATES: dict[str, tuple[str, Transform, Transform]] = {
    "top_routes": (
        "route_days",
        partial(marts.route_totals, per_date=True),
        marts.busiest_routes,
    ),
    "location_rankings": ("zone_days", marts.zone_day_metrics, marts.rank_zone_days),
}


def refresh_staging(warehouse: Warehouse) -> None:
    """Update the staging table with all raw table changes since it was last built."""
    raw, staged = warehouse[RAW], warehouse[STAGED]
    current_version = raw.version()
    since_version = get_source_version(staged)
    if since_version == current_version.number:
        return
    if since_version is None:
        build_staging(warehouse)
        return
    base_version = raw.version(since_version)
    added_rows = raw.read_folders(
        current_version, current_version.folders - base_version.folders
    )
    if base_version.folders <= current_version.folders:
        merge_trips(staged, added_rows, built_from=current_version.number)
        return
    # A deleted row may have a duplicate in any other file, so restage its date from all files containing that date.
    deleted_rows = raw.read_folders(
        base_version, base_version.folders - current_version.folders
    )
    dates = collect_distinct_dates(
        staging.valid_rows(union_by_name([added_rows, deleted_rows])),
        "tpep_pickup_datetime",
    )
    affected_rows = raw.read_folders(
        current_version, current_version.folders_holding(dates)
    ).filter(on_dates("tpep_pickup_datetime", dates))
    staged.replace_dates(
        trips_by_date(affected_rows),
        dates,
        gathered=True,
        built_from=current_version.number,
    )


@dataclass(frozen=True)
class ChangeSet:
    """The ``dates`` to recompute (None for all) and their input ``rows``, to bring a summary up to a trips ``version``."""

    version: int
    dates: set[date] | None
    rows: DataFrame


def _get_changes_since(trips: Table, since_version: int | None) -> ChangeSet:
    current_version = trips.version()
    dates = (
        None
        if since_version is None
        else trips.changed_periods(trips.version(since_version), current_version)
    )
    return ChangeSet(current_version.number, dates, trips.read(dates, current_version))


def refresh_dates(
    target: Table, trips: Table, summarize: Transform, changes: ChangeSet | None = None
) -> None:
    """Recompute a per-date summary for the dates that changed in ``trips``, or for all dates on the first run.

    Summaries built from the same version of ``trips`` can share the same ``changes``.
    """
    if is_current(target, trips.version()):
        return
    changes = changes or _get_changes_since(trips, get_source_version(target))
    if changes.dates is None:
        target.replace(summarize(changes.rows), built_from=changes.version)
    else:
        target.replace_dates(
            summarize(changes.rows), changes.dates, built_from=changes.version
        )


def _per_date_table(warehouse: Warehouse, name: str) -> Table:
    """Return the mart's table, or its intermediate table of daily totals if it has cross-date dependencies."""
    return warehouse[_ACROSS_DATES[name][0] if name in _ACROSS_DATES else name]


def _refresh_mart(warehouse: Warehouse, name: str, changes: ChangeSet) -> None:
    daily_table = _per_date_table(warehouse, name)
    staged = warehouse[STAGED]
    if name not in _ACROSS_DATES:
        refresh_dates(daily_table, staged, MARTS[name], changes)
    else:
        _, to_totals, to_mart = _ACROSS_DATES[name]
        refresh_dates(daily_table, staged, to_totals, changes)
        warehouse[name].replace(
            to_mart(daily_table.read()), built_from=get_source_version(daily_table)
        )


def refresh_marts(warehouse: Warehouse, names: Iterable[str] = MARTS) -> None:
    """Refresh the given marts from the staging table, reading only the dates that changed.

    Marts built from the same source version have the same dates to recompute, so they share one pass over them.
    """
    staged = warehouse[STAGED]
    stale_marts_by_version = defaultdict(list)
    current_version = staged.version()
    for name in names:
        if not is_current(warehouse[name], current_version):
            stale_marts_by_version[
                get_source_version(_per_date_table(warehouse, name))
            ].append(name)

    jobs = []
    for since_version, stale_marts in stale_marts_by_version.items():
        changes = _get_changes_since(staged, since_version)
        for name, df in prepare_mart_inputs(changes.rows, stale_marts).items():
            jobs.append(
                partial(_refresh_mart, warehouse, name, replace(changes, rows=df))
            )
    run_concurrently(warehouse.spark, jobs)


def refresh(warehouse: Warehouse) -> None:
    """Incrementally refresh staging and all marts from the raw table. The result matches a full build."""
    refresh_staging(warehouse)
    refresh_marts(warehouse)


def replace_reissued_months(
    warehouse: Warehouse, corrected_rows: DataFrame, **metadata: Any
) -> Collection[date]:
    """Overwrite the raw data for each ``file_month`` in ``corrected_rows``, then refresh downstream tables.

    Returns the months that were replaced.
    """
    corrected_rows = conform(corrected_rows)
    months = {
        row.file_month
        for row in corrected_rows.select("file_month").distinct().collect()
    }
    if None in months:
        raise ValueError(
            "Every row of a corrected edition needs the file_month that it replaces."
        )
    warehouse[RAW].replace_dates(corrected_rows, months, **metadata)
    refresh(warehouse)
    return months


def reissue_delivery(warehouse: Warehouse, delivery: SharedPath) -> Collection[date]:
    """Apply a delivery with ``replace_reissued_months`` and mark it as loaded."""
    return replace_reissued_months(
        warehouse, read_delivery(delivery), **delivery_record(warehouse, [delivery])
    )
