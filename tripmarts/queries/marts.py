"""Queries for the five marts, the full build job, and the individual metrics of the ranking mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tripmarts.operators import demand, marts
from tripmarts.plans import build, serve
from tripmarts.plans.warehouse import STAGED
from tripmarts.queries.inputs import (
    PAYMENT_COLUMNS,
    TOTAL_COLUMNS,
    TOTAL_AND_TIP_COLUMNS,
    read_table,
    read_trips,
    create_scratch_warehouse,
)
from tripmarts.queries.sql_parts import (
    PAYMENT_METHOD_SQL,
    TRIPS_SQL,
    exact_sum_sql,
    round_sql,
)
from tripmarts.schema import ROUTE_KEY

# SQL aggregate expression for each mart measure, before rounding.
_MEASURES_SQL = {
    "avg_distance": "avg(trip_distance)",
    "min_distance": "min(trip_distance)",
    "max_distance": "max(trip_distance)",
    "avg_fare": "avg(fare_amount)",
    "avg_fare_amount": "avg(fare_amount)",
    "total_fare": exact_sum_sql("fare_amount"),
    "avg_tip": "avg(tip_amount)",
    "avg_tip_amount": "avg(tip_amount)",
    "avg_tip_percentage": "avg(tip_percentage)",
    "avg_total_amount": "avg(total_amount)",
    "total_revenue": exact_sum_sql("total_amount"),
    "avg_passengers": "avg(passenger_count)",
    "avg_duration_minutes": "avg(trip_duration_minutes)",
    "min_duration_minutes": "min(trip_duration_minutes)",
    "max_duration_minutes": "max(trip_duration_minutes)",
}


def _measures_sql(names: str) -> str:
    return ", ".join(
        f"{round_sql(_MEASURES_SQL[name])} AS {name}" for name in names.split()
    )


def daily_sql(trips: str) -> str:
    """Return SQL for the daily mart over the ``trips`` subquery."""
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, pickup_location_id, count(*) AS total_trips,
           {_measures_sql("avg_distance min_distance max_distance avg_fare total_fare avg_tip")},
           {_measures_sql("avg_tip_percentage total_revenue avg_passengers avg_duration_minutes")}
    FROM {trips} GROUP BY ALL"""


def hourly_sql(trips: str) -> str:
    """Return SQL for the hourly mart over the ``trips`` subquery."""
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, hour(pickup_datetime)::INT AS hour_of_day,
           dayofweek(pickup_datetime)::INT AS day_of_week, count(*) AS trip_count,
           {_measures_sql("avg_fare total_fare avg_tip_percentage avg_distance")},
           {_measures_sql("avg_duration_minutes avg_passengers total_revenue")}
    FROM {trips} GROUP BY ALL"""


def payments_sql(trips: str) -> str:
    """Return SQL for the payment mart over the ``trips`` subquery."""
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, {PAYMENT_METHOD_SQL} AS payment_method, count(*) AS trip_count,
           {_measures_sql("total_revenue avg_total_amount avg_fare_amount avg_tip_amount avg_tip_percentage")}
    FROM {trips} GROUP BY trip_date, payment_type"""


def routes_sql(trips: str) -> str:
    """Return SQL for the metrics of every route in the ``trips`` subquery, by descending trip count."""
    return f"""
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
           {_measures_sql("avg_distance min_distance max_distance avg_fare total_fare avg_tip_percentage")},
           {_measures_sql("avg_duration_minutes min_duration_minutes max_duration_minutes avg_total_amount")}
    FROM {trips} WHERE pickup_location_id <> dropoff_location_id GROUP BY ALL
    ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id"""


def _zone_days_sql(trips: str) -> str:
    """Return a subquery with all ranking mart metrics for every pickup zone and day."""
    return f"""(
    SELECT trip_date, pickup_location_id, daily_trips, dollars::DOUBLE AS daily_revenue, avg_distance,
           row_number() OVER (one_day ORDER BY dollars DESC, pickup_location_id) AS revenue_rank,
           rank() OVER (one_day ORDER BY daily_trips DESC) AS trip_volume_rank,
           {round_sql("dollars * 100 / sum(dollars) OVER one_day")} AS pct_of_daily_revenue,
           {round_sql("avg(daily_trips) OVER (one_zone ROWS 6 PRECEDING)")} AS trips_7day_avg,
           (lag(dollars) OVER one_zone)::DOUBLE AS prev_day_revenue,
           {round_sql("dollars - lag(dollars) OVER one_zone")} AS revenue_change,
           ['Decline', 'Stable', 'Growth'][2 + coalesce(sign(dollars - lag(dollars) OVER one_zone), 0)] AS trend
    FROM (SELECT pickup_datetime::DATE AS trip_date, pickup_location_id, count(*) AS daily_trips,
                 {exact_sum_sql("total_amount")} AS dollars, avg(trip_distance) AS avg_distance
          FROM {trips} GROUP BY ALL)
    WINDOW one_day AS (PARTITION BY trip_date),
           one_zone AS (PARTITION BY pickup_location_id ORDER BY trip_date))"""


def rankings_sql(trips: str) -> str:
    """Return SQL for the ranking mart over the ``trips`` subquery."""
    return f"""
    SELECT * EXCLUDE (avg_distance) REPLACE (trip_date::TIMESTAMP AS trip_date)
    FROM {_zone_days_sql(trips)} WHERE revenue_rank <= 10"""


def _build_stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = create_scratch_warehouse(spark)[name]
    table.replace(
        build.MARTS[name](
            read_trips(spark, data_dir, build.MART_REQUIRED_COLUMNS[name])
        )
    )
    return table.read()


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count, distance, fare, tip and revenue metrics per pickup date and zone."""
    return _build_stored_mart(spark, data_dir, "daily_trip_summary")


DAILY_TRIP_SUMMARY_SQL = daily_sql(TRIPS_SQL)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count, fare, tip and revenue metrics per pickup date and hour."""
    return _build_stored_mart(spark, data_dir, "hourly_demand")


HOURLY_DEMAND_SQL = hourly_sql(TRIPS_SQL)


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count, revenue and tip metrics per pickup date and payment type."""
    return _build_stored_mart(spark, data_dir, "payment_analysis")


PAYMENT_ANALYSIS_SQL = payments_sql(TRIPS_SQL)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 100 routes by trip count, with distance, fare and duration metrics."""
    return _build_stored_mart(spark, data_dir, "top_routes")


TOP_ROUTES_SQL = f"{routes_sql(TRIPS_SQL)} LIMIT 100"


def location_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each day's top 10 pickup zones by revenue, with share, moving average and trend."""
    return _build_stored_mart(spark, data_dir, "location_rankings")


LOCATION_RANKINGS_SQL = rankings_sql(TRIPS_SQL)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage historical trips, write all five marts and return row count, trip count and amount per table."""
    warehouse = create_scratch_warehouse(spark)
    build.build_all(warehouse, source=read_table(spark, data_dir))
    return build.summarize_tables(warehouse)


def table_summary_sql(staged_trips: str) -> str:
    """Return SQL for the row count, trip count and amount of the ``staged_trips`` subquery and each mart."""
    return f"WITH trips AS {staged_trips} " + " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, count(*) AS row_count, coalesce(sum({trip_count_expr}), 0)::BIGINT AS trip_count,
                   coalesce({exact_sum_sql(amount_column)}, 0)::DOUBLE AS amount FROM ({subquery})"""
        for table_name, trip_count_expr, amount_column, subquery in (
            ("stg_taxi_trips", "1", "total_amount", "FROM trips"),
            ("daily_trip_summary", "total_trips", "total_revenue", daily_sql("trips")),
            ("hourly_demand", "trip_count", "total_revenue", hourly_sql("trips")),
            ("payment_analysis", "trip_count", "total_revenue", payments_sql("trips")),
            (
                "top_routes",
                "trip_count",
                "total_fare",
                f"{routes_sql('trips')} LIMIT 100",
            ),
            (
                "location_rankings",
                "daily_trips",
                "daily_revenue",
                rankings_sql("trips"),
            ),
        )
    )


BUILD_MARTS_SQL = table_summary_sql(TRIPS_SQL)


def clustered_trip_lookup(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 5),
    last: date = date(2024, 2, 11),
    zone: int | None = None,
) -> DataFrame:
    """Write trips clustered by date and zone, then query a date range for one zone (default: the busiest)."""
    warehouse = create_scratch_warehouse(spark)
    build.build_staging(warehouse, source=read_table(spark, data_dir))
    if zone is None:
        zone_counts = (
            warehouse[STAGED].read().groupBy("pickup_location_id").count().dropna()
        )
        busiest_zone = zone_counts.orderBy(desc("count"), "pickup_location_id").first()
        zone = busiest_zone.pickup_location_id if busiest_zone else None
    return serve.look_up_trips(warehouse, first, last, zone).select(
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "fare_amount",
        "total_amount",
    )


CLUSTERED_TRIP_LOOKUP_SQL = f"""
    WITH trips AS {TRIPS_SQL}
    SELECT trip_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           trip_distance, fare_amount, total_amount
    FROM trips
    WHERE pickup_datetime::DATE BETWEEN '2024-02-05' AND '2024-02-11'
      AND pickup_location_id = (SELECT pickup_location_id FROM trips WHERE pickup_location_id IS NOT NULL
                                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route mart's metrics for every route, without the top-100 limit."""
    return marts.route_stats(read_trips(spark, data_dir, TOTAL_AND_TIP_COLUMNS))


ROUTE_STATS_SQL = routes_sql(TRIPS_SQL)


def conditional_tip_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded average tip percentage of positive-fare trips per payment type, across all dates."""
    trips = read_trips(spark, data_dir, PAYMENT_COLUMNS)
    return trips.groupBy("payment_type").agg(
        marts.paid_tip_percentage().alias("avg_tip_percentage")
    )


CONDITIONAL_TIP_AVERAGE_SQL = f"""
    SELECT payment_type, avg(tip_percentage) FILTER (fare_amount > 0) AS avg_tip_percentage
    FROM {TRIPS_SQL} GROUP BY ALL"""


def _select_zone_day_metrics(
    spark: SparkSession, data_dir: str, *figures: str
) -> DataFrame:
    """Select the given ranking mart metrics for every zone and day. Spark prunes unused window expressions."""
    return (
        marts.zone_day_metrics(read_trips(spark, data_dir, TOTAL_COLUMNS))
        .transform(marts.with_zone_history)
        .transform(marts.with_day_standing)
        .withColumns(
            {
                name: col(name).cast("double")
                for name in ("daily_revenue", "avg_distance")
            }
        )
        .select("trip_date", "pickup_location_id", *figures)
    )


def _zone_day_metrics_sql(figures: str) -> str:
    return f"SELECT trip_date, pickup_location_id, {figures} FROM {_zone_days_sql(TRIPS_SQL)}"


def zone_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average distance per pickup zone and day, without rounding."""
    return _select_zone_day_metrics(
        spark, data_dir, "daily_trips", "daily_revenue", "avg_distance"
    )


ZONE_DAY_METRICS_SQL = _zone_day_metrics_sql("daily_trips, daily_revenue, avg_distance")


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by revenue within each day, breaking ties by ascending zone ID."""
    return _select_zone_day_metrics(spark, data_dir, "daily_revenue", "revenue_rank")


REVENUE_RANK_SQL = _zone_day_metrics_sql("daily_revenue, revenue_rank")


def trip_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by trip count within each day; ties share a rank and leave a gap."""
    return _select_zone_day_metrics(spark, data_dir, "daily_trips", "trip_volume_rank")


TRIP_VOLUME_RANK_SQL = _zone_day_metrics_sql("daily_trips, trip_volume_rank")


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's percentage of total daily revenue."""
    return _select_zone_day_metrics(
        spark, data_dir, "daily_revenue", "pct_of_daily_revenue"
    )


REVENUE_SHARE_SQL = _zone_day_metrics_sql("daily_revenue, pct_of_daily_revenue")


def trips_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's moving average trip count over its last seven days with trips."""
    return _select_zone_day_metrics(spark, data_dir, "daily_trips", "trips_7day_avg")


TRIPS_MOVING_AVERAGE_SQL = _zone_day_metrics_sql("daily_trips, trips_7day_avg")


def revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's revenue change since its previous day with trips."""
    return _select_zone_day_metrics(
        spark, data_dir, "daily_revenue", "prev_day_revenue", "revenue_change"
    )


REVENUE_CHANGE_SQL = _zone_day_metrics_sql(
    "daily_revenue, prev_day_revenue, revenue_change"
)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each zone's revenue change since its previous day with trips as Growth, Decline or Stable."""
    return _select_zone_day_metrics(spark, data_dir, "revenue_change", "trend")


REVENUE_TREND_SQL = _zone_day_metrics_sql("revenue_change, trend")


def zone_day_distance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global dense rank of each (zone, day) pair by average trip distance."""
    return demand.distance_ranks(read_trips(spark, data_dir, TOTAL_COLUMNS))


ZONE_DAY_DISTANCE_RANK_SQL = f"""
    SELECT pickup_datetime::DATE::TIMESTAMP AS trip_date, pickup_location_id, count(*) AS daily_trips,
           {exact_sum_sql("total_amount")}::DOUBLE AS daily_revenue, avg(trip_distance) AS avg_distance,
           dense_rank() OVER (ORDER BY (sum((trip_distance * 1e9)::BIGINT) * 2 + count(*)) // (2 * count(*)) DESC)
               AS distance_rank
    FROM {TRIPS_SQL} GROUP BY 1, 2"""
