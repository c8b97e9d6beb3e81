"""Full builds of the staging table and the marts."""

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripmarts.functions.amounts import amount_sum
from tripmarts.functions.columns import or_zero
from tripmarts.operators import marts
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.gathering import trips_by_date
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.schema import STAGED_COLUMNS
from tripmarts.session import checkpoint, run_concurrently
from tripmarts.sources.tables import Table, TableVersion

log = logging.getLogger(__name__)

MARTS = {
    "daily_trip_summary": marts.daily_trip_summary,
    "hourly_demand": marts.hourly_demand,
    "payment_analysis": marts.payment_analysis,
    "top_routes": marts.top_routes,
    "location_rankings": marts.location_rankings,
}

# Columns that each mart requires in addition to the trip key.
_MEASURES = ("total_amount", "tip_amount", "tip_percentage", "trip_duration_minutes")
MART_REQUIRED_COLUMNS = {
    "daily_trip_summary": _MEASURES,
    "hourly_demand": _MEASURES,
    "payment_analysis": (*_MEASURES, "payment_type"),
    "top_routes": _MEASURES,
    "location_rankings": ("total_amount",),
}

# Each table's trip count column (None if each row is one trip) and dollar amount column.
_TRIP_AND_AMOUNT_COLUMNS = {
    RAW: (None, "total_amount"),
    STAGED: (None, "total_amount"),
    "daily_trip_summary": ("total_trips", "total_revenue"),
    "hourly_demand": ("trip_count", "total_revenue"),
    "payment_analysis": ("trip_count", "total_revenue"),
    "top_routes": ("trip_count", "total_fare"),
    "location_rankings": ("daily_trips", "daily_revenue"),
}


def get_source_version(table: Table) -> int | None:
    """Return the source version that ``table`` was built from, as recorded in its commit metadata."""
    return table.version().notes.get("built_from")


def is_current(table: Table, source: TableVersion) -> bool:
    return get_source_version(table) == source.number


def build_staging(
    warehouse: Warehouse,
    source: DataFrame | None = None,
    needs: Collection[str] = STAGED_COLUMNS,
) -> None:
    """Rebuild the staging table from ``source``, which defaults to the warehouse's raw table.

    If the warehouse serves only some of the marts, use ``needs`` to store just the columns they require.
    """
    version = warehouse[RAW].version() if source is None else None
    raw = warehouse[RAW].read(version=version) if source is None else source
    trips = trips_by_date(raw, needs, known=version.date_counts() if version else None)
    warehouse[STAGED].replace(
        trips, gathered=True, built_from=version.number if version else None
    )


def prepare_mart_inputs(
    trips: DataFrame, mart_names: Collection[str]
) -> dict[str, DataFrame]:
    """Return each mart's input DataFrame. Marts grouped by pickup date share one eager pass over ``trips``.

    Routes are aggregated separately: they would add many groups per task, each holding every mart's metrics.
    """
    inputs = dict.fromkeys(mart_names, trips)
    daily_marts = [name for name in mart_names if name in marts.GRAINS]
    if len(daily_marts) > 1:
        inputs |= dict.fromkeys(
            daily_marts, checkpoint(marts.aggregate_daily_metrics(trips, daily_marts))
        )
    return inputs


def write_marts(
    trips: DataFrame,
    warehouse: Warehouse,
    mart_names: Collection[str] = MARTS,
    staged_version: int | None = None,
) -> None:
    """Build the given marts from ``trips`` and overwrite their tables concurrently."""

    def write_mart(name: str, df: DataFrame) -> None:
        warehouse[name].replace(MARTS[name](df), built_from=staged_version)

    run_concurrently(
        warehouse.spark,
        [
            partial(write_mart, name, df)
            for name, df in prepare_mart_inputs(trips, mart_names).items()
        ],
    )


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild all five marts from a single version of the staging table."""
    version = warehouse[STAGED].version()
    write_marts(
        warehouse[STAGED].read(version=version),
        warehouse,
        staged_version=version.number,
    )


def build_all(warehouse: Warehouse, source: DataFrame | None = None) -> None:
    """Build the staging table once, rebuild all marts and register the six tables as SQL views."""
    build_staging(warehouse, source)
    build_marts(warehouse)
    warehouse.register_views(STAGED, *MARTS)


def summarize_tables(
    warehouse: Warehouse, table_names: Iterable[str] = (STAGED, *MARTS)
) -> DataFrame:
    """Return each stored table's row count, trip count and dollar total. Defaults to staging and the marts."""
    return union_by_name(
        _summarize_table(name, warehouse[name].read()) for name in table_names
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    count_col, amount_col = _TRIP_AND_AMOUNT_COLUMNS[name]
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        (or_zero(F.sum(count_col)) if count_col else count("*")).alias("trip_count"),
        amount_sum(amount_col).alias("amount"),
    )


def rebuild_stale_tables(warehouse: Warehouse, run_id: int | None = None) -> list[str]:
    """Fully rebuild stale tables in dependency order and return their names.

    Each table's commit metadata records its source version and ``run_id``, so a retry after a failure
    resumes at the first table that was not rebuilt.
    """
    raw, staged = warehouse[RAW], warehouse[STAGED]
    version = raw.version()
    if stale_staging := _find_stale_tables(warehouse, [STAGED], version):
        trips = trips_by_date(raw.read(version=version), known=version.date_counts())
        staged.replace(trips, gathered=True, built_from=version.number, run=run_id)

    version = staged.version()
    if stale_marts := _find_stale_tables(warehouse, MARTS, version):
        for name, df in prepare_mart_inputs(
            staged.read(version=version), stale_marts
        ).items():
            warehouse[name].replace(
                MARTS[name](df), built_from=version.number, run=run_id
            )
    return stale_staging + stale_marts


def _find_stale_tables(
    warehouse: Warehouse, table_names: Collection[str], source: TableVersion
) -> list[str]:
    up_to_date = [name for name in table_names if is_current(warehouse[name], source)]
    for name in up_to_date:
        log.info("%s is finished; skipping it.", name)
    return [name for name in table_names if name not in up_to_date]


def rebuild_status(warehouse: Warehouse) -> DataFrame:
    """Return the current row count of staging and each mart, and the ``rebuild_stale_tables`` run that built it."""
    return union_by_name(
        warehouse[name]
        .read()
        .agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(warehouse[name].version().notes.get("run"))
            .cast("int")
            .alias("built_in_run"),
        )
        for name in (STAGED, *MARTS)
    )
