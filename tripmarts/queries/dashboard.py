"""Queries for individual dashboard charts and tables, and for the full dashboard built from stored marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmarts.functions import labels
from tripmarts.operators import dashboard, marts
from tripmarts.operators.conform import union_by_name
from tripmarts.plans import build, serve
from tripmarts.queries.inputs import (
    PAYMENT_COLUMNS,
    TOTAL_AND_TIP_COLUMNS,
    read_trips,
    create_scratch_warehouse,
    materialize_trips,
)
from tripmarts.queries.marts import (
    HOURLY_DEMAND_SQL,
    TOP_ROUTES_SQL,
    daily_sql,
    hourly_demand,
    hourly_sql,
    payments_sql,
    routes_sql,
)
from tripmarts.queries.sql_parts import TRIPS_SQL, WEEKDAY_NAMES_SQL, exact_sum_sql
from tripmarts.schema import ROUTE_KEY
from tripmarts.sources.database import Database, embedded_database

_ROUTE_LABEL_SQL = (
    "format('Zone {} → Zone {}', pickup_location_id, dropoff_location_id)"
)


def _build_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_trip_summary(read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS))


def _build_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_demand(read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS))


def _build_payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.payment_analysis(read_trips(spark, data_dir, PAYMENT_COLUMNS))


def _build_route_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_routes(read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS))


def _recent_sql(trips: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY trip_date DESC, total_trips DESC, pickup_location_id) AS row_position,
           row_position <= 100 AS in_preview, *
    FROM ({daily_sql(trips)}) QUALIFY row_position <= 1000"""


def kpis_sql(trips: str) -> str:
    """Build the SQL that computes the four dashboard KPIs from the ``trips`` subquery."""
    return f"""
    SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips, avg(avg_fare) AS avg_fare,
           coalesce({exact_sum_sql("total_revenue")}, 0)::DOUBLE AS total_revenue, avg(avg_distance) AS avg_distance
    FROM ({_recent_sql(trips)})"""


def recent_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 rows of the daily mart, flagging the first 100 for the preview."""
    return dashboard.recent_daily_summary(_build_daily_mart(spark, data_dir))


RECENT_DAILY_SUMMARY_SQL = _recent_sql(TRIPS_SQL)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, average fare, revenue and average distance over the latest daily rows, with labels."""
    return dashboard.kpis(_build_daily_mart(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
    SELECT *, format('{{:,}}', total_trips) AS total_trips_label,
           format('${{:.2f}}', round_even(round(avg_fare * 100, 7), 0) / 100) AS avg_fare_label,
           format('${{:,}}', round_even(total_revenue, 0)::BIGINT) AS total_revenue_label,
           format('{{:.2f}} mi', round_even(round(avg_distance * 100, 7), 0) / 100) AS avg_distance_label
    FROM ({kpis_sql(TRIPS_SQL)})"""


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs formatted for display."""
    return dashboard_kpis(spark, data_dir).drop(*serve.KPI_NAMES)


KPI_LABELS_SQL = f"SELECT COLUMNS('_label$') FROM ({DASHBOARD_KPIS_SQL})"


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips and revenue per date over the latest daily rows for the volume chart."""
    return dashboard.daily_volume(_build_daily_mart(spark, data_dir))


DAILY_VOLUME_SQL = f"""
    SELECT trip_date, sum(total_trips)::BIGINT AS total_trips, {exact_sum_sql("total_revenue")}::DOUBLE AS total_revenue
    FROM ({RECENT_DAILY_SUMMARY_SQL}) GROUP BY ALL"""


def hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the hourly mart, numbered with the latest date first."""
    return dashboard.hourly_feed(_build_hourly_mart(spark, data_dir))


HOURLY_FEED_SQL = f"""
    SELECT row_number() OVER (ORDER BY trip_date DESC, hour_of_day) AS row_position, *
    FROM ({HOURLY_DEMAND_SQL})"""


def database_hourly_feed(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the hourly mart in a database (embedded by default) and read it back as the hourly feed."""
    database = database or embedded_database(spark)
    database.replace(hourly_demand(spark, data_dir), "hourly_demand")
    return serve.read_hourly_feed(database)


DATABASE_HOURLY_FEED_SQL = HOURLY_FEED_SQL


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip count by hour of day and weekday for the heatmap."""
    return dashboard.demand_heatmap(_build_hourly_mart(spark, data_dir))


DEMAND_HEATMAP_SQL = f"""
    PIVOT ({HOURLY_DEMAND_SQL})
    ON day_of_week IN (0 AS sun, 1 AS mon, 2 AS tue, 3 AS wed, 4 AS thu, 5 AS fri, 6 AS sat)
    USING avg(trip_count) GROUP BY hour_of_day"""


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts labelled with the weekday names used in the heatmap."""
    weekday_col = labels.weekday_name("day_of_week").alias("weekday")
    return _build_hourly_mart(spark, data_dir).select(
        "trip_date", "hour_of_day", weekday_col, "trip_count"
    )


WEEKDAY_NAME_SQL = f"""
    SELECT trip_date, hour_of_day, {WEEKDAY_NAMES_SQL}[day_of_week + 1] AS weekday, trip_count
    FROM ({HOURLY_DEMAND_SQL})"""


def hours_with_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the hourly mart to rows with a non-null average tip percentage for the tip chart."""
    return dashboard.filter_hours_with_tips(_build_hourly_mart(spark, data_dir))


HOURS_WITH_TIPS_SQL = (
    f"FROM ({hourly_sql(TRIPS_SQL)}) WHERE avg_tip_percentage IS NOT NULL"
)


def tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average tip percentage per hour of day across all payment types for the tip chart."""
    return dashboard.tip_by_hour(_build_hourly_mart(spark, data_dir))


TIP_BY_HOUR_SQL = f"""
    SELECT hour_of_day, avg(avg_tip_percentage) AS avg_tip_percentage
    FROM ({HOURS_WITH_TIPS_SQL}) GROUP BY ALL"""


def payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the payment mart, latest date first, flagging the first 100 for the preview."""
    return dashboard.payment_feed(_build_payment_mart(spark, data_dir))


PAYMENT_FEED_SQL = f"""
    SELECT row_number() OVER (ORDER BY trip_date DESC, trip_count DESC, payment_method, total_revenue,
               avg_total_amount, avg_fare_amount, avg_tip_amount, avg_tip_percentage) AS row_position,
           row_position <= 100 AS in_preview, *
    FROM ({payments_sql(TRIPS_SQL)})"""


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and trip share per payment method for the payment chart."""
    return dashboard.payment_distribution(_build_payment_mart(spark, data_dir))


PAYMENT_DISTRIBUTION_SQL = f"""
    SELECT *, 100 * trip_count / sum(trip_count) OVER () AS trip_share_pct
    FROM (SELECT payment_method, sum(trip_count)::BIGINT AS trip_count,
                 {exact_sum_sql("total_revenue")}::DOUBLE AS total_revenue
          FROM ({payments_sql(TRIPS_SQL)}) GROUP BY ALL)"""


def dashboard_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 busiest routes with labels for the route table, flagging the top 20 for the chart."""
    return dashboard.route_table(_build_route_mart(spark, data_dir))


DASHBOARD_ROUTES_SQL = f"""
    SELECT row_number() OVER (ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id) AS row_position,
           {_ROUTE_LABEL_SQL} AS route, row_position <= 20 AS charted, *
    FROM ({routes_sql(TRIPS_SQL)} LIMIT 50)"""


def top_20_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charted route's label, trip count (bar length) and average total amount (bar colour)."""
    charted_routes = dashboard.route_table(
        _build_route_mart(spark, data_dir), dashboard.CHARTED_ROUTES
    )
    return charted_routes.select(
        "row_position", "route", "trip_count", "avg_total_amount"
    )


TOP_20_ROUTES_SQL = f"""
    SELECT row_position, route, trip_count, avg_total_amount FROM ({DASHBOARD_ROUTES_SQL}) WHERE charted"""


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each route in the route mart."""
    return _build_route_mart(spark, data_dir).select(
        *ROUTE_KEY, labels.route_label(*ROUTE_KEY).alias("route")
    )


ROUTE_LABEL_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id, {_ROUTE_LABEL_SQL} AS route FROM ({TOP_ROUTES_SQL})"""


def _build_stored_dashboard(spark: SparkSession, data_dir: str) -> serve.Dashboard:
    warehouse = create_scratch_warehouse(spark)
    build.write_marts(
        materialize_trips(spark, data_dir, PAYMENT_COLUMNS),
        warehouse,
        serve.DASHBOARD_MARTS,
    )
    return serve.read_dashboard(warehouse)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart values from stored marts and register the charts and previews as ``dashboard_*`` views."""
    dashboard_data = _build_stored_dashboard(spark, data_dir)
    dashboard_data.register_views()
    return dashboard_data.charted_values()


DASHBOARD_REFRESH_SQL = f"""
    SELECT 'kpi' AS panel, item, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({kpis_sql(TRIPS_SQL)}))
          ON COLUMNS(*) INTO NAME item VALUE value)
    UNION ALL SELECT 'daily_volume', trip_date::VARCHAR, total_trips FROM ({DAILY_VOLUME_SQL})
    UNION ALL SELECT 'heatmap', format('{{}} {{:02d}}', weekday, hour_of_day), avg(trip_count)
              FROM ({WEEKDAY_NAME_SQL}) GROUP BY weekday, hour_of_day
    UNION ALL SELECT 'payment', payment_method, trip_count FROM ({PAYMENT_DISTRIBUTION_SQL})
    UNION ALL SELECT 'route', route, trip_count FROM ({TOP_20_ROUTES_SQL})
    UNION ALL SELECT 'tip', format('{{:02d}}', hour_of_day), avg_tip_percentage FROM ({TIP_BY_HOUR_SQL})"""


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 100-row previews of the daily and payment marts."""
    dashboard_data = _build_stored_dashboard(spark, data_dir)
    previews = {
        "daily_trip_summary": dashboard_data.daily_preview,
        "payment_analysis": dashboard_data.payment_preview,
    }
    return union_by_name(
        df.select(lit(name).alias("mart"), "*") for name, df in previews.items()
    )


MART_PREVIEW_SQL = f"""
    SELECT 'daily_trip_summary' AS mart, * FROM ({RECENT_DAILY_SUMMARY_SQL}) WHERE in_preview
    UNION ALL BY NAME
    SELECT 'payment_analysis' AS mart, * FROM ({PAYMENT_FEED_SQL}) WHERE in_preview"""
