"""Audit staged trips for data quality issues that staging validation does not catch."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    count,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    signum,
    stack,
    struct,
    when,
)

from tripmarts.functions.amounts import amount_sum, to_millionths
from tripmarts.functions.clock import date_of, epoch_minute, minutes_between
from tripmarts.functions.columns import all_of, null_as_false, or_zero, percent
from tripmarts.functions.keys import trip_id
from tripmarts.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from tripmarts.operators.marts import filter_inter_zone_trips
from tripmarts.operators.ordered import (
    count_values,
    nearest_rank,
    quantiles_from_counts,
)
from tripmarts.schema import CHARGE_COLUMNS, CITY_TIME_ZONE, ROUTE_KEY, TRIP_KEY
from tripmarts.session import checkpoint, checkpoint_with_metrics

# Columns that must match for two records with slightly different timestamps to count as the same trip.
_NEAR_DUPLICATE_KEY = (*ROUTE_KEY, "passenger_count", "fare_amount", "trip_distance")


def charge_mismatches(trips: DataFrame) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, by vendor and difference in cents."""
    diff = to_millionths(
        col("total_amount") - reduce(add, map(or_zero, CHARGE_COLUMNS))
    )
    diff_cents = (signum(diff) * floor(F.abs(diff) / 10_000 + 0.5)).try_cast("bigint")
    vendor_trip_count = F.sum("trip_count").over(Window.partitionBy("vendor_id"))
    return (
        trips.groupBy("vendor_id", diff_cents.alias("gap_cents"))
        .agg(count("*").alias("trip_count"))
        .withColumn("pct_of_vendor_trips", percent("trip_count", vendor_trip_count))
        .filter(col("gap_cents") != 0)
    )


def surcharge_errors(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per vendor and fee where the fee was due, due but not charged, or charged but not due.

    The airport fee applies to pickups in the 'Airport' service area, and the congestion surcharge to
    pickups or dropoffs in 'Centre'. A trip is excluded for a fee if the amount or a required zone is unknown.
    """
    fee_rules = {
        "airport_fee": col("pickup_area") == "Airport",
        "congestion_surcharge": (col("pickup_area") == "Centre")
        | (col("dropoff_area") == "Centre"),
    }
    charges = trips.groupBy("vendor_id", *ROUTE_KEY, *fee_rules).count()
    for zone_col, area_col in zip(ROUTE_KEY, ("pickup_area", "dropoff_area")):
        charges = charges.join(
            zones.select("locationid", "service_area").toDF(zone_col, area_col),
            zone_col,
            "left",
        )
    fees = [
        struct(lit(fee).alias("fee"), col(fee).alias("paid"), is_due.alias("due"))
        for fee, is_due in fee_rules.items()
    ]
    is_due = col("due")
    is_charged = col("paid") > 0

    def count_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        charges.select("vendor_id", "count", inline(array(*fees)))
        .dropna(subset=["paid", "due"])
        .groupBy("vendor_id", "fee")
        .agg(
            F.sum("count").alias("trip_count"),
            count_trips_if(is_due).alias("owing_trips"),
            count_trips_if(is_due & ~is_charged).alias("missed_trips"),
            count_trips_if(is_charged & ~is_due).alias("overcharged_trips"),
            amount_sum(when(is_charged & ~is_due, col("paid") * col("count"))).alias(
                "overcharged_amount"
            ),
        )
    )


def unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone IDs referenced by trips but missing from the lookup, with their trip counts and revenue."""
    endpoints = stack(
        lit(2),
        lit("pickup"),
        "pickup_location_id",
        lit("dropoff"),
        "dropoff_location_id",
    )
    zone_usage = (
        trips.select(
            endpoints.alias("trip_end", "location_id"),
            "pickup_datetime",
            "total_amount",
        )
        .filter(col("location_id").isNotNull())
        .groupBy("trip_end", "location_id")
        .agg(
            count("*").alias("trip_count"),
            amount_sum("total_amount").alias("total_revenue"),
            date_of(F.min("pickup_datetime")).alias("first_date"),
            date_of(F.max("pickup_datetime")).alias("last_date"),
        )
    )
    return zone_usage.join(
        zones, zone_usage.location_id == zones.locationid, "left_anti"
    )


def clock_change_trips(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Find trips whose wall-clock duration is unreliable because of a daylight saving time transition.

    'spans_change' trips get their actual ``elapsed_minutes``; ambiguous times resolve to the first occurrence.
    'skipped_time' trips have a nonexistent local time, from a meter that missed the transition, so their
    ``elapsed_minutes`` is null.
    """
    local_tz, utc_tz = lit(time_zone), lit("UTC")
    timestamp_cols = ("pickup_datetime", "dropoff_datetime")
    utc_times = {
        name: convert_timezone(local_tz, utc_tz, name) for name in timestamp_cols
    }
    has_valid_times = all_of(
        convert_timezone(utc_tz, local_tz, ts) == col(name)
        for name, ts in utc_times.items()
    )
    elapsed = when(has_valid_times, minutes_between(*utc_times.values()))
    return trips.filter(~elapsed.eqNullSafe(col("trip_duration_minutes"))).select(
        "trip_id",
        *timestamp_cols,
        "trip_duration_minutes",
        elapsed.alias("elapsed_minutes"),
        when(has_valid_times, "spans_change").otherwise("skipped_time").alias("fault"),
    )


def near_duplicates(reports: DataFrame) -> DataFrame:
    """Find likely duplicate trips with shifted timestamps and label each with its group's first trip.

    Trips are linked if they match on zones, passenger count, fare and distance and their pickups are at most
    a minute apart; each group is a connected component. ``reports`` can be staged trips or valid records with
    staged column names. The input is scanned twice, and only the few candidate rows are deduplicated.
    """
    bucketed = reports.select(
        *TRIP_KEY, epoch_minute("pickup_datetime").alias("minute")
    )
    minute_groups, metrics = checkpoint_with_metrics(
        _group_near_duplicate_minutes(bucketed), minutes=count("*")
    )
    # Drop exact duplicates before the join, where a heavily duplicated trip would be a hot key.
    candidates = prefilter_by_keys(
        bucketed, minute_groups.select("minute", *_NEAR_DUPLICATE_KEY), metrics.minutes
    ).distinct()
    members = checkpoint(
        null_safe_join(
            candidates,
            broadcast_if_small(minute_groups, metrics.minutes),
            ["minute", *_NEAR_DUPLICATE_KEY],
        )
    )

    groups = (
        members.groupBy("group", *_NEAR_DUPLICATE_KEY)
        .agg(
            F.min(struct("pickup_datetime", "dropoff_datetime")).alias("first"),
            count("*").alias("group_size"),
        )
        .select("*", "first.*")
        .select(
            "group",
            *_NEAR_DUPLICATE_KEY,
            trip_id().alias("first_trip_id"),
            "group_size",
        )
    )
    return null_safe_join(
        members, broadcast_if_small(groups), ["group", *_NEAR_DUPLICATE_KEY]
    ).select(
        trip_id().alias("trip_id"), "pickup_datetime", "first_trip_id", "group_size"
    )


def _group_near_duplicate_minutes(bucketed: DataFrame) -> DataFrame:
    """Assign each minute bucket containing near-duplicates to a ``group``, identified by its first minute.

    Matching trips within a minute are always linked, so sessionization needs only one row per key and minute.
    This avoids pairwise comparisons and bounds each window partition by the time range, regardless of skew.
    """
    first_pickup = F.min("pickup_datetime")
    last_pickup = F.max("pickup_datetime")
    minute_buckets = bucketed.groupBy("minute", *_NEAR_DUPLICATE_KEY).agg(
        first_pickup.alias("first"),
        last_pickup.alias("last"),
        (
            (first_pickup < last_pickup)
            | (F.min("dropoff_datetime") < F.max("dropoff_datetime"))
        ).alias("several_trips"),
    )
    # Lead with a hash of the key: Spark sorts fastest when the first column has high cardinality.
    minute_window = Window.partitionBy("looks_hash", *_NEAR_DUPLICATE_KEY).orderBy(
        "minute"
    )
    max_gap = expr("INTERVAL 1 MINUTE")
    link_flags = {
        "linked_back": null_as_false(
            col("first") - lag("last").over(minute_window) <= max_gap
        ),
        "linked_on": null_as_false(
            lead("first").over(minute_window) - col("last") <= max_gap
        ),
    }
    group_id = F.max(when(~col("linked_back"), col("minute"))).over(minute_window)
    return (
        minute_buckets.withColumn("looks_hash", F.hash(*_NEAR_DUPLICATE_KEY))
        .withColumns(link_flags)
        .filter("several_trips OR linked_back OR linked_on")
        .select("minute", *_NEAR_DUPLICATE_KEY, group_id.alias("group"))
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 10, margin: float = 1.5
) -> DataFrame:
    """Find trips whose fare is more than ``margin`` interquartile ranges outside their route's quartiles.

    Scans ``trips`` twice. Routes with fewer than ``min_trips`` trips are skipped.
    """
    inter_zone_trips = filter_inter_zone_trips(trips)
    quantile_specs = {"q1_fare": nearest_rank(25), "q3_fare": nearest_rank(75)}
    quartiles = quantiles_from_counts(
        count_values(inter_zone_trips, ROUTE_KEY, "fare_amount"),
        ROUTE_KEY,
        "fare_amount",
        quantile_specs,
    )
    quartiles = broadcast_if_small(quartiles.filter(col("value_count") >= min_trips))

    def exceeds_margin(upper_col: str, lower_col: str) -> Column:
        iqr = to_millionths("q3_fare") - to_millionths("q1_fare")
        return to_millionths(upper_col) - to_millionths(lower_col) > margin * iqr

    is_high = exceeds_margin("fare_amount", "q3_fare")
    is_low = exceeds_margin("q1_fare", "fare_amount")
    return (
        inter_zone_trips.join(quartiles, list(ROUTE_KEY))
        .filter(is_high | is_low)
        .withColumn("direction", when(is_high, "high").otherwise("low"))
        .select("trip_id", *ROUTE_KEY, "fare_amount", *quantile_specs, "direction")
    )
