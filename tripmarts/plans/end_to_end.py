"""End-to-end pipeline from a folder of monthly files to validated marts and dashboard data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tripmarts.operators.conform import combine_single_rows
from tripmarts.operators.quality import DECLARED_CHECKS
from tripmarts.plans.build import build_marts
from tripmarts.plans.ingest import load_new_deliveries, verify_load
from tripmarts.plans.refresh import refresh_staging
from tripmarts.plans.serve import KPI_NAMES, check_tables, read_dashboard
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.session import run_concurrently
from tripmarts.sources.deliveries import list_deliveries

_DELIVERY_BATCH_SIZE = 12

_ROW_COUNT_TABLES = {
    "staged_rows": STAGED,
    "daily_rows": "daily_trip_summary",
    "hourly_rows": "hourly_demand",
    "payment_rows": "payment_analysis",
    "route_rows": "top_routes",
    "ranking_rows": "location_rankings",
}


def run_pipeline(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load, verify and stage deliveries, build the marts, run quality checks and write the dashboard values.

    Returns one row with each table's row count, the number of checks passed and the KPIs.
    Subsequent runs load and stage only new deliveries.
    """
    load_new_deliveries(warehouse, input_dir, at_once=_DELIVERY_BATCH_SIZE)
    run_concurrently(
        warehouse.spark,
        [
            lambda: verify_load(
                warehouse[RAW].read(), list_deliveries(warehouse.spark, input_dir)
            ).store(warehouse),
            lambda: refresh_staging(warehouse),
        ],
    )
    build_marts(warehouse)

    dashboard = read_dashboard(warehouse)
    dashboard.register_views()
    run_concurrently(
        warehouse.spark,
        [
            lambda: check_tables(warehouse),
            lambda: warehouse["dashboard_values"].replace(dashboard.charted_values()),
        ],
    )

    summary = combine_single_rows(
        [*_get_summary_counts(warehouse), dashboard.kpis.select(*KPI_NAMES)]
    )
    return summary.select("raw_rows", *_ROW_COUNT_TABLES, "checks_passed", *KPI_NAMES)


def _get_summary_counts(warehouse: Warehouse) -> list[DataFrame]:
    """Return table row counts and the number of checks passed, reusing this run's reports to avoid rescans."""
    reported_counts, scanned_counts = [], []
    for count_col, table in _ROW_COUNT_TABLES.items():
        if table in DECLARED_CHECKS:
            reported_counts.append(
                F.max(when(col("table_name") == table, col("rows_checked"))).alias(
                    count_col
                )
            )
        else:
            scanned_counts.append(
                warehouse[table].read().agg(count("*").alias(count_col))
            )
    return [
        warehouse["load_summary"].read().select(col("total_rows").alias("raw_rows")),
        warehouse["quality_report"]
        .read()
        .agg(count_if("passed").alias("checks_passed"), *reported_counts),
        *scanned_counts,
    ]
