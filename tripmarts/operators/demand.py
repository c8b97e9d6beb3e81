"""Demand analysis of staged trips by zone and time: trends, flows, peaks and spikes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    hour,
    inline,
    lit,
    make_dt_interval,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    window,
)

from tripmarts.functions.clock import (
    HOURS_PER_WEEK,
    MINUTES_PER_DAY,
    date_of,
    hour_start,
    hours_since,
    truncate_to_day,
    epoch_minute,
    day_of_week,
    within_dates,
)
from tripmarts.functions.columns import or_zero
from tripmarts.functions.labels import revenue_trend
from tripmarts.operators.marts import zone_day_metrics
from tripmarts.operators.ordered import (
    value_bucket,
    with_dense_ranks,
    with_running_totals,
)
from tripmarts.session import checkpoint


def zone_hour_counts(trips: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Count pickups per non-null zone and hour over ``weeks`` weeks from ``start_date``, omitting empty hours."""
    in_period = within_dates(
        "pickup_datetime", start_date, start_date + timedelta(weeks=weeks, days=-1)
    )
    return (
        trips.filter(in_period & col("pickup_location_id").isNotNull())
        .groupBy(
            "pickup_location_id", hour_start("pickup_datetime").alias("hour_start")
        )
        .agg(count("*").alias("trip_count"))
    )


def distance_ranks(trips: DataFrame) -> DataFrame:
    """Assign each zone-day a global dense rank by mean distance, descending.

    Means are compared at nine decimal places. Ranking is bucketed to avoid a single-partition window.
    """
    # The first rounding removes floating-point error from the division, which could misround a halfway value.
    mean_distance = F.round(F.round("avg_distance", 13), 9)
    zone_days = zone_day_metrics(trips).withColumn(
        "slice", -value_bucket(mean_distance)
    )
    return with_dense_ranks(zone_days, "distance_rank", [mean_distance.desc()]).select(
        truncate_to_day("trip_date").alias("trip_date"),
        "pickup_location_id",
        "daily_trips",
        "daily_revenue",
        "avg_distance",
        "distance_rank",
    )


def calendar_trends(trips: DataFrame) -> DataFrame:
    """Compute each zone's seven-day moving average of trips and its revenue lagged by a day and a week.

    Days without trips count as zero.
    """
    zone_window = Window.partitionBy("pickup_location_id").orderBy(
        unix_date("trip_date")
    )

    def lag_revenue(days: int) -> Column:
        return or_zero(
            F.max("daily_revenue").over(zone_window.rangeBetween(-days, -days))
        )

    return zone_day_metrics(trips).select(
        "trip_date",
        "pickup_location_id",
        "daily_trips",
        "daily_revenue",
        (F.sum("daily_trips").over(zone_window.rangeBetween(-6, 0)) / 7).alias(
            "trips_7day_avg"
        ),
        lag_revenue(1).cast("double").alias("prev_day_revenue"),
        lag_revenue(7).cast("double").alias("prev_week_revenue"),
        revenue_trend(col("daily_revenue") - lag_revenue(1)).alias("trend"),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""
    events = [
        struct(
            col(f"{event_type}_location_id").alias("location_id"),
            hour_start(f"{event_type}_datetime").alias("hour_start"),
            lit(event_type == "pickup").alias("departs"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    zone_day_window = Window.partitionBy("location_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(inline(array(*events)))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", "hour_start")
        .agg(
            count_if("departs").alias("pickups"),
            count_if(~col("departs")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("net_inflow_today", F.sum("net_inflow").over(zone_day_window))
    )


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent trips, measured at pickups, and when that peak was first reached.

    Runs a sweep line over pickup and dropoff events, partitioned by minute. Trips in progress at the start
    of a minute are a constant offset within it, so they are added after finding the minute's local peak.
    """
    events = trips.select(
        posexplode(array("dropoff_datetime", "pickup_datetime")).alias("starts", "at")
    )
    deltas = events.groupBy("at").agg(
        F.sum("starts").alias("pickups"), F.sum(2 * col("starts") - 1).alias("change")
    )

    minute_window = (
        Window.partitionBy("minute")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The minimum of this struct selects the highest concurrency, breaking ties by earliest timestamp.
    peak_sort_key = struct((-col("level")).alias("negated"), "at")
    minute_stats = (
        deltas.withColumn("minute", epoch_minute("at"))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.min(when(col("pickups") > 0, peak_sort_key)).alias("peak"),
        )
        .withColumn("slice", floor(col("minute") / MINUTES_PER_DAY))
    )
    minute_stats = with_running_totals(
        checkpoint(minute_stats), ["change"], order=["minute"]
    )
    concurrency = col("change_so_far") - col("change") - col("peak.negated")
    return (
        minute_stats.filter(col("pickups") > 0)
        .select("pickups", "peak.at", concurrency.alias("level"))
        .groupBy(hour_start("at").alias("hour_start"))
        .agg(
            F.sum("pickups").alias("trip_count"),
            F.max("level").alias("peak_in_progress"),
            F.min(peak_sort_key)["at"].alias("peak_at"),
        )
    )


def demand_spikes(
    trips: DataFrame, start_date: date, weeks: int, threshold: float = 4.0
) -> DataFrame:
    """Find zone-hours with pickups far above the mean for that weekday and hour in the period's other weeks."""
    if weeks < 2:
        raise ValueError("Spikes need at least one other week to compare with.")
    baseline_window = Window.partitionBy(
        "pickup_location_id", day_of_week("hour_start"), hour("hour_start")
    )
    observed = col("trip_count")
    expected = col("expected_trips")
    return (
        zone_hour_counts(trips, start_date, weeks)
        .withColumn(
            "expected_trips",
            (F.sum(observed).over(baseline_window) - observed) / (weeks - 1),
        )
        .withColumn("spike_score", (observed - expected) / sqrt(expected + 1))
        .filter(col("spike_score") > threshold)
    )


def find_feed_gaps(trips: DataFrame, start_date: date, days: int) -> DataFrame:
    """Find runs of consecutive hours with no pickups in the ``days`` days from ``start_date``.

    The hourly mart has no rows for these hours. ``expected_trips`` is the average volume for the same
    hours of the week in the other weeks, which distinguishes an outage from low demand.
    """
    counts = trips.groupBy(
        hours_since(start_date, "pickup_datetime").alias("hour")
    ).count()
    hour_spine = (
        trips.sparkSession.range(24 * days).toDF("hour").join(counts, "hour", "left")
    )
    hour_of_week = Window.partitionBy(col("hour") % HOURS_PER_WEEK)
    expected = try_divide(
        or_zero(F.sum("count").over(hour_of_week)), count("*").over(hour_of_week) - 1
    )

    def offset_to_timestamp(hour_offset: Column) -> Column:
        return truncate_to_day(lit(start_date)) + make_dt_interval(
            hours=hour_offset.cast("int")
        )

    return (
        hour_spine.withColumn("expected", expected)
        .withColumn("busy_hours_before", count("count").over(Window.orderBy("hour")))
        .filter(col("count").isNull())
        .groupBy("busy_hours_before")
        .agg(
            offset_to_timestamp(F.min("hour")).alias("gap_start"),
            offset_to_timestamp(F.max("hour") + 1).alias("gap_end"),
            count("*").alias("empty_hours"),
            F.sum("expected").alias("expected_trips"),
        )
        .drop("busy_hours_before")
    )


def quarter_hour_demand(trips: DataFrame) -> DataFrame:
    """Count pickups and passengers per zone in 15-minute tumbling windows."""
    window_start = window("pickup_datetime", "15 minutes")["start"]
    return trips.groupBy(window_start.alias("quarter_start"), "pickup_location_id").agg(
        count("*").alias("trip_count"), F.sum("passenger_count").alias("passengers")
    )


def sliding_hour_demand(quarter_hour_counts: DataFrame) -> DataFrame:
    """Aggregate ``quarter_hour_demand`` into one-hour windows that slide every 15 minutes."""
    return (
        quarter_hour_counts.groupBy(
            window("quarter_start", "60 minutes", "15 minutes"), "pickup_location_id"
        )
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("passengers").alias("passengers"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
