"""Incrementally update the raw table, staged trips and summary tables from a stream of raw rows.

A trip or its correction may arrive months late, and clock errors date some rows years ahead, so no
watermark can bound the state. Each job's state is therefore stored in a table partitioned by pickup
date, not in Spark's state store. A batch appends to it and reads only the affected partitions.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmarts.operators import demand, marts, revenue, staging
from tripmarts.plans.build import MART_REQUIRED_COLUMNS, get_source_version
from tripmarts.plans.ingest import load_deliveries
from tripmarts.plans.merge import merge_trips
from tripmarts.plans.refresh import Transform, refresh, refresh_dates
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.streaming.landing import (
    Batch,
    LandingZone,
    read_new_rows,
    append_to_state,
)


def _load_batch(warehouse: Warehouse, batch: Batch) -> None:
    load_deliveries(warehouse, batch, at_once=len(batch) or 1)


def stream_raw_load(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Append every landed row to the raw table exactly once, even if batch loads alternate with the stream."""
    return landing.start(warehouse, RAW, partial(_load_batch, warehouse))


def stream_warehouse(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Load raw rows as in ``stream_raw_load``, refreshing staging and all five marts after each batch."""

    def process_batch(batch: Batch) -> None:
        _load_batch(warehouse, batch)
        refresh(warehouse)

    return landing.start(warehouse, "warehouse", process_batch)


def stream_staged_trips(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Validate each batch and upsert it into the staged trips."""

    def process_batch(batch: Batch) -> None:
        raw_df, commit_metadata = read_new_rows(warehouse[STAGED], batch)
        if raw_df is not None:
            merge_trips(warehouse[STAGED], raw_df, **commit_metadata)

    return landing.start(warehouse, STAGED, process_batch)


def _stream_summary(
    landing: LandingZone,
    warehouse: Warehouse,
    table_name: str,
    aggregate: Transform,
    needs: Collection[str],
) -> StreamingQuery:
    """Deduplicate across batches, storing only the required columns as state, and recompute affected dates."""
    state_table = warehouse[f"seen_for_{table_name}"]

    def deduplicate_and_aggregate(state_df: DataFrame) -> DataFrame:
        return aggregate(staging.add_derived_columns(staging.keep_survivors(state_df)))

    def process_batch(batch: Batch) -> None:
        append_to_state(
            state_table,
            batch,
            partial(staging.valid_reports, needs=needs),
            staging.keep_survivors,
        )
        refresh_dates(warehouse[table_name], state_table, deduplicate_and_aggregate)

    return landing.start(warehouse, table_name, process_batch)


def stream_hourly_demand(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``live_hourly_demand`` as the hourly mart of all ingested rows, including updates to past hours."""
    return _stream_summary(
        landing,
        warehouse,
        "live_hourly_demand",
        marts.hourly_demand,
        MART_REQUIRED_COLUMNS["hourly_demand"],
    )


def stream_top_zones(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``top_zones``, the daily top ten pickup zones by revenue, removing zones that leave the top ten."""
    return _stream_summary(
        landing, warehouse, "top_zones", marts.top_zones, ["total_amount"]
    )


def stream_zone_demand(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Maintain ``quarter_hour_demand``, which ``read_sliding_demand`` rolls up into one-hour sliding windows."""
    return _stream_summary(
        landing, warehouse, "quarter_hour_demand", demand.quarter_hour_demand, []
    )


def read_sliding_demand(warehouse: Warehouse) -> DataFrame:
    """Return pickups and passengers per zone in one-hour windows sliding every 15 minutes, including the latest."""
    return demand.sliding_hour_demand(warehouse["quarter_hour_demand"].read())


def stream_reversal_matches(
    landing: LandingZone, warehouse: Warehouse
) -> StreamingQuery:
    """Append a trip to ``reversed_trips`` exactly once, as soon as both it and a matching reversal have arrived."""
    state_table = warehouse["seen_for_reversed_trips"]
    target_table = warehouse["reversed_trips"]

    def process_batch(batch: Batch) -> None:
        append_to_state(
            state_table, batch, revenue.trips_and_reversals, revenue.match_reversals
        )
        current_version = state_table.version()
        dates = state_table.changed_periods(
            state_table.version(get_source_version(target_table) or 0), current_version
        )
        matches_df = revenue.reversed_trips(state_table.read(dates, current_version))
        if target_table.exists():
            matches_df = matches_df.join(
                target_table.read(dates), "trip_id", "left_anti"
            )
        target_table.append(matches_df, built_from=current_version.number)

    return landing.start(warehouse, "reversed_trips", process_batch)
