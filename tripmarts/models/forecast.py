"""Week-ahead forecast of hourly pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    hour,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tripmarts.functions.clock import (
    HOURS_PER_WEEK,
    hours_since,
    is_weekend,
    truncate_to_day,
)
from tripmarts.functions.columns import or_zero
from tripmarts.operators.demand import zone_hour_counts

_ZONE_COLUMN = "pickup_location_id"


def forecast_next_week(trips: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Train on ``weeks`` weeks from ``start_date`` and return forecasts and actuals for the following week.

    Hour-of-week means are noisy in low-volume zones. The forecast therefore starts from the citywide
    seasonality, then adds adjustments for the zone's daily and weekly seasonality, shrinking each
    according to its signal-to-noise ratio (James and Stein, 1961).
    """
    if weeks < 2:
        raise ValueError("It takes at least two weeks to tell a rhythm from noise.")
    zone_window = Window.partitionBy(_ZONE_COLUMN)
    zone_hour_window = Window.partitionBy(
        _ZONE_COLUMN, hour("hour_start"), is_weekend("hour_start")
    )
    mean = col("mean")
    city_total = col("city")
    noise = col("noise")

    def scale_city_profile(window: WindowSpec) -> Column:
        return or_zero(
            F.sum(mean).over(window)
            * try_divide(city_total, F.sum(city_total).over(window))
        )

    def shrink(adjustment: Column, variance: Column) -> Column:
        noise_ratio = try_divide(
            F.sum(variance).over(zone_window),
            F.sum(adjustment * adjustment).over(zone_window),
        )
        return adjustment * greatest(1 - noise_ratio, lit(0.0))

    baseline = col("coarse")
    daily = col("daily")
    num_days = col("days")
    forecast = (
        baseline
        + shrink(daily - baseline, noise / num_days)
        + shrink(mean - daily, noise * (1 - 1 / num_days))
    )
    return (
        _compute_hour_of_week_stats(trips, start_date, weeks)
        .withColumn("city", F.sum(mean).over(Window.partitionBy("hour_start")))
        .withColumn("coarse", scale_city_profile(zone_window))
        .withColumns(
            {
                "daily": scale_city_profile(zone_hour_window),
                "days": count("*").over(zone_hour_window),
            }
        )
        .select(
            _ZONE_COLUMN,
            "hour_start",
            "actual_trips",
            greatest(forecast, lit(0.0)).alias("forecast_trips"),
        )
    )


def _compute_hour_of_week_stats(
    trips: DataFrame, start_date: date, weeks: int
) -> DataFrame:
    """Compute the historical ``mean`` and its sampling variance (``noise``) per zone and hour of the forecast week.

    Zones with no trips in the training period are excluded.
    """
    hour_offset = hours_since(start_date, "hour_start")
    is_history = hour_offset < weeks * HOURS_PER_WEEK
    history_count = when(is_history, col("trip_count").cast("double"))
    sparse_stats = (
        zone_hour_counts(trips, start_date, weeks + 1)
        .groupBy(_ZONE_COLUMN, (hour_offset % HOURS_PER_WEEK).alias("slot"))
        .agg(
            struct(
                F.sum(history_count).alias("total"),
                F.sum(history_count * history_count).alias("squares"),
                F.sum(when(~is_history, col("trip_count"))).alias("actual"),
            ).alias("counts")
        )
    )
    dense_stats = (
        sparse_stats.groupBy(_ZONE_COLUMN)
        .agg(
            map_from_entries(collect_list(struct("slot", "counts"))).alias("slots"),
            F.sum("counts.total").alias("history"),
        )
        .filter(col("history") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumn("counts", try_element_at("slots", "slot"))
    )
    mean = or_zero("counts.total") / weeks
    forecast_start = truncate_to_day(lit(start_date + timedelta(weeks=weeks)))
    return dense_stats.select(
        _ZONE_COLUMN,
        (forecast_start + make_dt_interval(hours=col("slot"))).alias("hour_start"),
        or_zero("counts.actual").alias("actual_trips"),
        mean.alias("mean"),
        ((or_zero("counts.squares") / weeks - mean * mean) / (weeks - 1)).alias(
            "noise"
        ),
    )
