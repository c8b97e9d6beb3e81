"""Serve data quality checks, dashboard data and trip lookups from the stored tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, initcap, lit

from tripmarts.functions.clock import within_dates
from tripmarts.operators import dashboard
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.quality import DECLARED_CHECKS, check_report
from tripmarts.plans.build import MARTS
from tripmarts.plans.warehouse import STAGED, Warehouse
from tripmarts.sources.database import Database
from tripmarts.sources.tables import MissingTableError

DASHBOARD_MARTS = (
    "daily_trip_summary",
    "hourly_demand",
    "top_routes",
    "payment_analysis",
)
KPI_NAMES = ("total_trips", "avg_fare", "total_revenue", "avg_distance")


def check_tables(warehouse: Warehouse) -> DataFrame:
    """Run the declared data quality checks on the stored tables, then write and return the report."""
    report_table = warehouse["quality_report"]
    report_table.replace(
        check_report({name: warehouse[name].read() for name in DECLARED_CHECKS})
    )
    return report_table.read()


@dataclass(frozen=True)
class Dashboard:
    """One DataFrame per chart and preview table, each small enough for a front end to collect."""

    kpis: DataFrame
    daily_volume: DataFrame
    heatmap: DataFrame
    payment_mix: DataFrame
    route_chart: DataFrame
    tips: DataFrame
    daily_preview: DataFrame
    route_preview: DataFrame
    payment_preview: DataFrame

    def register_views(self) -> None:
        """Register each DataFrame as a temporary view named ``dashboard_<field>``."""
        for name, df in vars(self).items():
            df.createOrReplaceTempView(f"dashboard_{name}")

    def charted_values(self) -> DataFrame:
        """Return all non-null chart values in long format: ``panel``, ``item`` and ``value``."""
        hour_label = format_string("%02d", "hour_of_day")
        kpi_values = self.kpis.unpivot([], list(KPI_NAMES), "figure", "value")
        heatmap_cells = self.heatmap.unpivot("hour_of_day", None, "weekday", "value")
        chart_values = union_by_name(
            [
                _to_panel_rows("kpi", kpi_values, "figure", "value"),
                _to_panel_rows(
                    "daily_volume",
                    self.daily_volume,
                    col("trip_date").cast("string"),
                    "total_trips",
                ),
                _to_panel_rows(
                    "heatmap",
                    heatmap_cells,
                    concat_ws(" ", initcap("weekday"), hour_label),
                    "value",
                ),
                _to_panel_rows(
                    "payment", self.payment_mix, "payment_method", "trip_count"
                ),
                _to_panel_rows("route", self.route_chart, "route", "trip_count"),
                _to_panel_rows("tip", self.tips, hour_label, "avg_tip_percentage"),
            ]
        )
        return chart_values.filter(col("value").isNotNull())


def _to_panel_rows(
    panel: str, df: DataFrame, item_col: Column | str, value_col: str
) -> DataFrame:
    return df.select(lit(panel), item_col, col(value_col).cast("double")).toDF(
        "panel", "item", "value"
    )


def read_dashboard(warehouse: Warehouse) -> Dashboard:
    """Read the dashboard data from its four source marts in the warehouse."""
    missing_marts = [name for name in DASHBOARD_MARTS if not warehouse[name].exists()]
    if missing_marts:
        raise MissingTableError(
            f"The dashboard needs {', '.join(missing_marts)}, which {warehouse.root} lacks. Build the marts first."
        )
    return _build_dashboard(*(warehouse[name].read() for name in DASHBOARD_MARTS))


def read_database_dashboard(database: Database, schema: str | None = None) -> Dashboard:
    """Read the dashboard data from the database tables written by ``export_marts``."""
    return _build_dashboard(
        *(
            database.query(f"SELECT * FROM {_qualify_table_name(name, schema)}")
            for name in DASHBOARD_MARTS
        )
    )


def _qualify_table_name(table: str, schema: str | None) -> str:
    return f"{schema}.{table}" if schema else table


def _build_dashboard(
    daily: DataFrame, hourly: DataFrame, routes: DataFrame, payments: DataFrame
) -> Dashboard:
    route_table = dashboard.route_table(routes)
    return Dashboard(
        kpis=dashboard.kpis(daily),
        daily_volume=dashboard.daily_volume(daily),
        heatmap=dashboard.demand_heatmap(hourly),
        payment_mix=dashboard.payment_distribution(payments),
        route_chart=route_table.filter("charted"),
        tips=dashboard.tip_by_hour(hourly),
        daily_preview=dashboard.recent_daily_summary(daily, dashboard.PREVIEW_ROWS),
        route_preview=route_table,
        payment_preview=dashboard.payment_feed(payments, dashboard.PREVIEW_ROWS),
    )


def export_marts(
    warehouse: Warehouse, database: Database, schema: str | None = None
) -> None:
    """Export the five marts to a database, optionally under ``schema``, overwriting existing tables."""
    for name in MARTS:
        database.replace(warehouse[name].read(), _qualify_table_name(name, schema))


def read_hourly_feed(
    database: Database, query: str = "SELECT * FROM hourly_demand"
) -> DataFrame:
    """Query the hourly mart from a database and number its rows in dashboard order."""
    return dashboard.hourly_feed(database.query(query))


def look_up_trips(
    warehouse: Warehouse, start: date, end: date, zone: int | None
) -> DataFrame:
    """Return the staged trips picked up in ``zone`` between ``start`` and ``end``, inclusive.

    Partition pruning and predicate pushdown limit the scan to these dates and the zone's Parquet pages.
    """
    dates = [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]
    trips = warehouse[STAGED].read(dates)
    return trips.filter(
        within_dates("pickup_datetime", start, end)
        & (col("pickup_location_id") == lit(zone))
    )
