"""Revenue and tip metrics over all trips, avoiding the dashboard's row limit and averages of averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
    year,
)

from tripmarts.functions.amounts import amount_sum, exact_sum
from tripmarts.functions.clock import month_of, format_month
from tripmarts.functions.columns import ColumnOrName, or_zero
from tripmarts.functions.keys import trip_id
from tripmarts.operators.conform import align_columns
from tripmarts.operators.joins import null_safe_join, prefilter_by_keys
from tripmarts.operators.marts import trip_date
from tripmarts.operators.ordered import count_values, median, quantiles_from_counts
from tripmarts.operators.staging import DEFAULT_RULES, ValidationRules, standardize
from tripmarts.schema import CARD_PAYMENT, ROUTE_KEY, TRIP_KEY


def _previous_month_value(column: ColumnOrName, *partition_cols: str) -> Column:
    """Return the previous calendar month's value in a monthly table, or null if that month has no row."""
    month_window = Window.partitionBy(*partition_cols).orderBy(
        year("trip_month") * 12 + month("trip_month")
    )
    return F.max(column).over(month_window.rangeBetween(-1, -1))


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Compute KPIs per pickup month and overall ('all'), weighting every trip equally.

    ``revenue_ratio`` is revenue relative to the previous calendar month, or null if that month had no trips.
    """
    monthly = trips.groupBy(month_of("pickup_datetime").alias("trip_month")).agg(
        count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_distance").alias("miles"),
    )
    totals = [or_zero(F.sum(name)).alias(name) for name in ("trips", "fares", "miles")]
    overall = monthly.agg(*totals, amount_sum("revenue").alias("revenue"))

    revenue = col("revenue")
    monthly = monthly.withColumns(
        {
            "report_period": format_month("trip_month"),
            "revenue_ratio": try_divide(revenue, _previous_month_value(revenue)),
        }
    )
    overall = overall.withColumn("report_period", lit("all"))
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "report_period",
        col("trips").alias("total_trips"),
        revenue.alias("total_revenue"),
        try_divide("fares", "trips").alias("avg_fare"),
        try_divide("miles", "trips").alias("avg_distance"),
        "revenue_ratio",
    )


def revenue_bridge(trips: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, price and mix effects.

    ``volume_effect`` is the change in trip count times the previous month's revenue per trip.
    ``price_effect`` is the revenue difference due to each route's change in revenue per trip.
    ``mix_effect`` is the residual, caused by trips shifting between cheaper and more expensive routes.
    A month is omitted if the previous calendar month had no trips.
    """
    trip_count = col("trip_count")
    revenue = col("total_revenue")
    prev_route_price = _previous_month_value(
        "total_revenue", *ROUTE_KEY
    ) / _previous_month_value("trip_count", *ROUTE_KEY)
    monthly = (
        trips.groupBy(month_of("pickup_datetime").alias("trip_month"), *ROUTE_KEY)
        .agg(
            count("*").alias("trip_count"),
            amount_sum("total_amount").alias("total_revenue"),
        )
        .withColumn("price_effect", revenue - trip_count * prev_route_price)
        .groupBy("trip_month")
        .agg(
            F.sum(trip_count).alias("trip_count"),
            amount_sum(revenue).alias("total_revenue"),
            or_zero(F.sum("price_effect")).alias("price_effect"),
        )
    )
    revenue_change = revenue - _previous_month_value("total_revenue")
    volume_effect = (
        trip_count / _previous_month_value("trip_count") - 1
    ) * _previous_month_value("total_revenue")
    return monthly.select(
        "trip_month",
        trip_count,
        revenue,
        revenue_change.alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        "price_effect",
        (revenue_change - volume_effect - col("price_effect")).alias("mix_effect"),
    ).dropna(subset="revenue_change")


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a non-null tip. Cash tips are rarely recorded."""
    return trips.filter(
        (col("payment_type") == CARD_PAYMENT) & col("tip_amount").isNotNull()
    )


def card_tips_by_hour(trips: DataFrame) -> DataFrame:
    """Compute tip frequency and the mean and exact median tip percentage for card trips by hour of day."""
    tip_pct = col("tip_percentage")
    row_count = col("rows")
    counts = count_values(
        filter_card_trips(trips),
        [hour("pickup_datetime").alias("hour_of_day")],
        "tip_percentage",
    )
    means = counts.groupBy("hour_of_day").agg(
        F.sum(row_count).alias("trip_count"),
        F.sum(when(tip_pct > 0, row_count).otherwise(0)).alias("tipped_trips"),
        (F.sum(tip_pct * row_count) / F.sum(row_count)).alias("avg_tip_percentage"),
    )
    medians = quantiles_from_counts(
        counts, ["hour_of_day"], "tip_percentage", {"median_tip_percentage": median}
    )
    return null_safe_join(means, medians.drop("value_count"), ["hour_of_day"])


def trips_and_reversals(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid records and reversals, normalized so that a reversal has the key of its original trip.

    A reversal is a copy of a trip with its fare negated. ``total_amount`` is preserved for valid records
    and set to null for reversals. Use ``match_reversals`` to pair them.
    """
    is_reversal = col("fare_amount") < 0
    rows = align_columns(raw).filter(
        rules.accept() | (is_reversal & isnotnull("tpep_pickup_datetime"))
    )
    return standardize(rows, ["total_amount"]).withColumns(
        {
            "fare_amount": F.abs("fare_amount"),
            "total_amount": when(~is_reversal, col("total_amount")),
            "reversed": is_reversal,
        }
    )


def match_reversals(rows: DataFrame) -> DataFrame:
    """Aggregate ``trips_and_reversals`` output by trip key. A null total indicates an unmatched reversal."""
    return rows.groupBy(*TRIP_KEY).agg(
        F.min("total_amount").alias("total_amount"),
        bool_or("reversed").alias("reversed"),
    )


def reversed_trips(rows: DataFrame) -> DataFrame:
    """Return the distinct trips in ``trips_and_reversals`` output that have a matching reversal."""
    reversal_keys = rows.filter("reversed").select(*TRIP_KEY)
    return (
        match_reversals(prefilter_by_keys(rows, reversal_keys, reversal_keys.count()))
        .filter(col("reversed") & col("total_amount").isNotNull())
        .select(
            trip_id().alias("trip_id"),
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE_KEY,
            "fare_amount"
        )
    )


def net_revenue(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Compute daily revenue, gross and net of reversed trips, in a single scan without a join."""
    is_reversed = col("reversed")

    def sum_revenue_if(condition: Column) -> Column:
        return amount_sum(when(condition, col("total_amount")))

    return (
        match_reversals(trips_and_reversals(raw, rules))
        .filter(col("total_amount").isNotNull())
        .groupBy(trip_date())
        .agg(
            count("*").alias("trip_count"),
            count_if(is_reversed).alias("reversed_trips"),
            amount_sum("total_amount").alias("gross_revenue"),
            sum_revenue_if(is_reversed).alias("reversed_revenue"),
            sum_revenue_if(~is_reversed).alias("net_revenue"),
        )
    )
