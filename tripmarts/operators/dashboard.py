"""Dashboard datasets, rolled up from the marts.

Two caveats apply: the KPIs and the volume chart use only the most recent rows of the daily mart,
and averages are unweighted means of the marts' rounded means.
See ``tripmarts.operators.revenue`` for metrics over all trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    desc,
    row_number,
    unix_date,
    when,
)

from tripmarts.functions.amounts import amount_sum, exact_mean
from tripmarts.functions.columns import or_zero, percent
from tripmarts.functions.labels import WEEKDAYS, format_metric, route_label
from tripmarts.operators.marts import route_sort_order
from tripmarts.operators.ordered import with_row_numbers
from tripmarts.schema import ROUTE_KEY
from tripmarts.session import checkpoint

# Row limits for the dashboard's input, previews, route table and route chart.
RECENT_ROWS = 1000
PREVIEW_ROWS = 100
LISTED_ROUTES = 50
CHARTED_ROUTES = 20


def _take_top_rows(mart: DataFrame, order: list[Column], limit: int) -> DataFrame:
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    return mart.orderBy(*order).limit(limit).select(position.alias("row_position"), "*")


def _number_by_date_desc(
    mart: DataFrame, secondary_order: list[Column], limit: int | None = None
) -> DataFrame:
    order = [desc("trip_date"), *secondary_order]
    if limit is not None:
        return _take_top_rows(mart, order, limit)
    bucketed = mart.withColumn("slice", -unix_date("trip_date"))
    return with_row_numbers(checkpoint(bucketed), "row_position", order).orderBy(
        "row_position"
    )


def _mark_preview(numbered: DataFrame) -> DataFrame:
    in_preview = col("row_position") <= PREVIEW_ROWS
    return numbered.select(
        "row_position", in_preview.alias("in_preview"), *numbered.columns[1:]
    )


def recent_daily_summary(
    daily: DataFrame, limit: int | None = RECENT_ROWS
) -> DataFrame:
    """Return the most recent daily mart rows with row numbers, or all rows if ``limit`` is None.

    The limit may leave a date incomplete, and future dates caused by clock skew count as the most recent.
    """
    busiest_zone_first = [desc("total_trips"), asc_nulls_last("pickup_location_id")]
    return _mark_preview(_number_by_date_desc(daily, busiest_zone_first, limit))


def hourly_feed(hourly: DataFrame) -> DataFrame:
    """Number the hourly mart's rows by date descending, then hour ascending."""
    return _number_by_date_desc(hourly, [asc("hour_of_day")])


def payment_feed(payments: DataFrame, limit: int | None = None) -> DataFrame:
    """Number the payment mart's rows by date and trip count descending, breaking ties on the other columns."""
    tiebreakers = [
        asc_nulls_last(name)
        for name in payments.drop("trip_date", "trip_count").columns
    ]
    return _mark_preview(
        _number_by_date_desc(payments, [desc("trip_count"), *tiebreakers], limit)
    )


def route_table(routes: DataFrame, limit: int = LISTED_ROUTES) -> DataFrame:
    """Return the route mart's busiest routes with row numbers, labels and a flag for those in the chart."""
    return _take_top_rows(routes, route_sort_order(), limit).select(
        "row_position",
        route_label(*ROUTE_KEY).alias("route"),
        (col("row_position") <= CHARTED_ROUTES).alias("charted"),
        *routes.columns,
    )


def kpis(daily: DataFrame, limit: int | None = RECENT_ROWS) -> DataFrame:
    """Compute the four KPIs over the most recent daily mart rows, as numbers and formatted labels."""
    metrics = recent_daily_summary(daily, limit).agg(
        or_zero(F.sum("total_trips")).alias("total_trips"),
        exact_mean("avg_fare").alias("avg_fare"),
        amount_sum("total_revenue").alias("total_revenue"),
        exact_mean("avg_distance").alias("avg_distance"),
    )
    return metrics.select(
        "*",
        format_metric("total_trips", 0).alias("total_trips_label"),
        format_metric("avg_fare", 2, prefix="$", commas=False).alias("avg_fare_label"),
        format_metric("total_revenue", 0, prefix="$").alias("total_revenue_label"),
        format_metric("avg_distance", 2, suffix=" mi", commas=False).alias(
            "avg_distance_label"
        ),
    )


def daily_volume(daily: DataFrame, limit: int | None = RECENT_ROWS) -> DataFrame:
    """Sum trips and revenue per date over the most recent daily mart rows, oldest date first."""
    return (
        recent_daily_summary(daily, limit)
        .groupBy("trip_date")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            amount_sum("total_revenue").alias("total_revenue"),
        )
        .orderBy("trip_date")
    )


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Pivot mean trip counts by hour (rows) and weekday (columns), excluding hours without trips."""
    weekday_means = [
        avg(when(col("day_of_week") == weekday, col("trip_count"))).alias(name.lower())
        for weekday, name in enumerate(WEEKDAYS)
    ]
    return hourly.groupBy("hour_of_day").agg(*weekday_means).orderBy("hour_of_day")


def payment_distribution(payments: DataFrame) -> DataFrame:
    """Return trips, revenue and trip share for each of the five payment methods, by trip count descending."""
    return (
        payments.groupBy("payment_method")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            amount_sum("total_revenue").alias("total_revenue"),
        )
        .withColumn(
            "trip_share_pct",
            percent("trip_count", F.sum("trip_count").over(Window.partitionBy())),
        )
        .orderBy(desc("trip_count"), "payment_method")
    )


def filter_hours_with_tips(hourly: DataFrame) -> DataFrame:
    """Keep the hourly mart rows with a non-null average tip percentage."""
    return hourly.filter(col("avg_tip_percentage").isNotNull())


def tip_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute the mean tip percentage per hour of day, weighting dates equally and including cash trips."""
    return (
        filter_hours_with_tips(hourly)
        .groupBy("hour_of_day")
        .agg(exact_mean("avg_tip_percentage").alias("avg_tip_percentage"))
        .orderBy("hour_of_day")
    )
