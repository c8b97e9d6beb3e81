"""The five marts, each computed from the staged trips.

Every mart aggregates partially before the shuffle, so skewed zones or dates add no extra cost.
Window functions run on daily zone aggregates, never on individual trips.

The daily marts also accept the output of ``aggregate_daily_metrics`` instead of trips, so they can share one scan.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    grouping,
    hour,
    lag,
    rank,
    row_number,
    try_divide,
    when,
)

from tripmarts.functions.amounts import (
    exact_difference,
    exact_mean,
    exact_sum,
    round_two_places,
)
from tripmarts.functions.clock import date_of, truncate_to_day, day_of_week
from tripmarts.functions.columns import alias_columns, percent
from tripmarts.functions.labels import payment_label, revenue_trend
from tripmarts.schema import ROUTE_KEY

TOP_ROUTES = 100
TOP_ZONES = 10

# The column each daily mart groups by in addition to the pickup date.
GRAINS = {
    "daily_trip_summary": "pickup_location_id",
    "hourly_demand": "hour_of_day",
    "payment_analysis": "payment_type",
    "location_rankings": "pickup_location_id",
}

# The metrics each daily mart needs from ``_build_aggregates``, in output column order.
_MART_METRICS = {
    "daily_trip_summary": (
        "avg_distance",
        "min_distance",
        "max_distance",
        "avg_fare",
        "total_fare",
        "avg_tip",
        "avg_tip_percentage",
        "total_revenue",
        "avg_passengers",
        "avg_duration_minutes",
    ),
    "hourly_demand": (
        "avg_fare",
        "total_fare",
        "avg_tip_percentage",
        "avg_distance",
        "avg_duration_minutes",
        "avg_passengers",
        "total_revenue",
    ),
    "payment_analysis": (
        "total_revenue",
        "avg_total_amount",
        "avg_fare",
        "avg_tip",
        "paid_tip_percentage",
    ),
    "location_rankings": ("total_revenue", "exact_avg_distance"),
}


def trip_date() -> Column:
    """Return the pickup date, aliased as ``trip_date``."""
    return date_of("pickup_datetime").alias("trip_date")


def _round_metrics(**metrics: Column) -> list[Column]:
    return [round_two_places(metric).alias(name) for name, metric in metrics.items()]


def _round_mart_metrics(mart: str) -> list[Column]:
    return _round_metrics(**{name: col(name) for name in _MART_METRICS[mart]})


def paid_tip_percentage() -> Column:
    """Return an aggregate expression for the mean tip percentage of trips with a positive fare."""
    return avg(when(col("fare_amount") > 0, col("tip_percentage")))


def _build_aggregates(marts: Collection[str]) -> list[Column]:
    """Build unrounded aggregate expressions for the trip count and each distinct metric the marts need."""
    metric_exprs = {
        "avg_distance": avg("trip_distance"),
        "exact_avg_distance": exact_mean("trip_distance"),
        "min_distance": F.min("trip_distance"),
        "max_distance": F.max("trip_distance"),
        "avg_fare": avg("fare_amount"),
        "total_fare": exact_sum("fare_amount"),
        "avg_tip": avg("tip_amount"),
        "avg_tip_percentage": avg("tip_percentage"),
        "paid_tip_percentage": paid_tip_percentage(),
        "avg_total_amount": avg("total_amount"),
        "total_revenue": exact_sum("total_amount"),
        "avg_passengers": avg("passenger_count"),
        "avg_duration_minutes": avg("trip_duration_minutes"),
    }
    return alias_columns(
        {"trip_count": count("*")}
        | {name: metric_exprs[name] for mart in marts for name in _MART_METRICS[mart]}
    )


def _with_date_and_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"trip_date": trip_date(), "hour_of_day": hour("pickup_datetime")}
    )


def aggregate_daily_metrics(
    trips: DataFrame, marts: Collection[str] = GRAINS
) -> DataFrame:
    """Compute the metrics for several daily marts in one scan, using grouping sets.

    ``day_grain`` names each row's grouping column. Nulls cannot identify it, as they may come from the source data.
    """
    grains = sorted({GRAINS[mart] for mart in marts})
    day_grain = coalesce(*[when(grouping(grain) == 0, grain) for grain in grains])
    return (
        _with_date_and_hour(trips)
        .groupingSets([["trip_date", grain] for grain in grains], "trip_date", *grains)
        .agg(day_grain.alias("day_grain"), *_build_aggregates(marts))
    )


def _get_mart_metrics(mart: str, trips: DataFrame) -> DataFrame:
    """Return one mart's unrounded metrics, given trips or the output of ``aggregate_daily_metrics``."""
    if "day_grain" in trips.columns:
        return trips.filter(col("day_grain") == GRAINS[mart])
    return (
        _with_date_and_hour(trips)
        .groupBy("trip_date", GRAINS[mart])
        .agg(*_build_aggregates([mart]))
    )


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trips, distance, fares, tips and revenue by pickup date and zone, including null zones."""
    return _get_mart_metrics("daily_trip_summary", trips).select(
        "trip_date",
        "pickup_location_id",
        col("trip_count").alias("total_trips"),
        *_round_mart_metrics("daily_trip_summary"),
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trips, fares, tips and revenue by pickup date and hour. Hours without trips are omitted."""
    return _get_mart_metrics("hourly_demand", trips).select(
        "trip_date",
        "hour_of_day",
        day_of_week("trip_date").alias("day_of_week"),
        "trip_count",
        *_round_mart_metrics("hourly_demand"),
    )


def payment_analysis(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by pickup date and payment code.

    The output contains only the code's label, so a date can have several 'Unknown' rows.
    """
    payment_metrics = _get_mart_metrics("payment_analysis", trips).select(
        "trip_date",
        payment_label("payment_type").alias("payment_method"),
        "trip_count",
        *_round_mart_metrics("payment_analysis"),
    )
    return payment_metrics.withColumnsRenamed(
        {
            "avg_fare": "avg_fare_amount",
            "avg_tip": "avg_tip_amount",
            "paid_tip_percentage": "avg_tip_percentage",
        }
    )


def filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff zones are non-null and different."""
    return trips.filter(col("pickup_location_id") != col("dropoff_location_id"))


def route_totals(trips: DataFrame, per_date: bool = False) -> DataFrame:
    """Compute partial aggregates (count, sum, min, max) per route that can be merged across dates."""
    group_keys = [trip_date(), *ROUTE_KEY] if per_date else ROUTE_KEY
    return (
        filter_inter_zone_trips(trips)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.min("trip_distance").alias("fewest_miles"),
            F.max("trip_distance").alias("most_miles"),
            exact_sum("fare_amount").alias("fares"),
            F.sum("tip_percentage").alias("tip_percentages"),
            count("tip_percentage").alias("known_tips"),
            F.sum("trip_duration_minutes").alias("minutes"),
            F.min("trip_duration_minutes").alias("fewest_minutes"),
            F.max("trip_duration_minutes").alias("most_minutes"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def compute_route_metrics(totals: DataFrame) -> DataFrame:
    """Compute distance, fare and duration metrics per route from the output of ``route_totals``."""
    trip_count = F.sum("trips")
    return totals.groupBy(*ROUTE_KEY).agg(
        trip_count.alias("trip_count"),
        *_round_metrics(
            avg_distance=F.sum("miles") / trip_count,
            min_distance=F.min("fewest_miles"),
            max_distance=F.max("most_miles"),
            avg_fare=exact_sum("fares") / trip_count,
            total_fare=exact_sum("fares"),
            avg_tip_percentage=try_divide(
                F.sum("tip_percentages"), F.sum("known_tips")
            ),
            avg_duration_minutes=F.sum("minutes") / trip_count,
            min_duration_minutes=F.min("fewest_minutes"),
            max_duration_minutes=F.max("most_minutes"),
            avg_total_amount=F.sum("revenue") / trip_count,
        ),
    )


def route_stats(trips: DataFrame) -> DataFrame:
    """Compute the route mart's metrics for every directed pair of zones."""
    return compute_route_metrics(route_totals(trips))


def route_sort_order() -> list[Column]:
    """Return sort keys for descending trip count. Zone IDs break ties to keep top-N results deterministic."""
    return [desc("trip_count"), *map(asc, ROUTE_KEY)]


def busiest_routes(totals: DataFrame, limit: int = TOP_ROUTES) -> DataFrame:
    """Build the route mart from the output of ``route_totals``."""
    return compute_route_metrics(totals).orderBy(*route_sort_order()).limit(limit)


def top_routes(trips: DataFrame, limit: int = TOP_ROUTES) -> DataFrame:
    """Return the top routes by trip count, with distance, fare and duration metrics."""
    return busiest_routes(route_totals(trips), limit)


def zone_day_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean distance per pickup date and zone, unrounded and deterministic."""
    return _get_mart_metrics("location_rankings", trips).select(
        "trip_date",
        "pickup_location_id",
        col("trip_count").alias("daily_trips"),
        col("total_revenue").alias("daily_revenue"),
        col("exact_avg_distance").alias("avg_distance"),
    )


def with_zone_history(zone_days: DataFrame, days: int = 7) -> DataFrame:
    """Add each zone's moving average of trips and day-over-day revenue change.

    Days without trips are skipped rather than counted as zero, so "previous day" may be a much earlier date.
    """
    zone_window = Window.partitionBy("pickup_location_id").orderBy("trip_date")
    prev_revenue = lag("daily_revenue").over(zone_window)
    revenue_change = exact_difference("daily_revenue", prev_revenue)
    return zone_days.withColumns(
        {
            "trips_7day_avg": round_two_places(
                avg("daily_trips").over(zone_window.rowsBetween(1 - days, 0))
            ),
            "prev_day_revenue": prev_revenue,
            "revenue_change": round_two_places(revenue_change),
            "trend": revenue_trend(revenue_change),
        }
    )


def with_day_standing(zone_days: DataFrame) -> DataFrame:
    """Add each zone's daily revenue rank, trip volume rank and revenue share."""
    date_window = Window.partitionBy("trip_date")
    revenue_window = date_window.orderBy(
        desc("daily_revenue"), asc_nulls_last("pickup_location_id")
    )
    return zone_days.withColumns(
        {
            "revenue_rank": row_number().over(revenue_window).cast("bigint"),
            "trip_volume_rank": rank()
            .over(date_window.orderBy(desc("daily_trips")))
            .cast("bigint"),
            "pct_of_daily_revenue": round_two_places(
                percent("daily_revenue", F.sum("daily_revenue").over(date_window))
            ),
        }
    )


def rank_zone_days(zone_days: DataFrame, top: int = TOP_ZONES) -> DataFrame:
    """Build the ranking mart from ``zone_day_metrics``. Window metrics are computed before the top-N filter."""
    return (
        zone_days.transform(with_zone_history)
        .transform(with_day_standing)
        .filter(col("revenue_rank") <= top)
        .select(
            truncate_to_day("trip_date").alias("trip_date"),
            "pickup_location_id",
            "daily_trips",
            "daily_revenue",
            "revenue_rank",
            "trip_volume_rank",
            "pct_of_daily_revenue",
            "trips_7day_avg",
            "prev_day_revenue",
            "revenue_change",
            "trend",
        )
    )


def location_rankings(trips: DataFrame, top: int = TOP_ZONES) -> DataFrame:
    """Return each day's top pickup zones by revenue, with revenue share, moving average and trend."""
    return rank_zone_days(zone_day_metrics(trips), top)


def top_zones(trips: DataFrame, top: int = TOP_ZONES) -> DataFrame:
    """Return each day's top pickup zones by revenue, omitting metrics that depend on other days."""
    return (
        with_day_standing(zone_day_metrics(trips))
        .filter(col("revenue_rank") <= top)
        .select(
            "trip_date",
            "pickup_location_id",
            "daily_trips",
            "daily_revenue",
            "revenue_rank",
        )
    )
