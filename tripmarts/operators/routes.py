"""Route metrics: top destinations, district flows and travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    grouping_id,
    hour,
    lit,
    row_number,
)

from tripmarts.functions.amounts import exact_sum
from tripmarts.functions.columns import percent
from tripmarts.functions.labels import UNKNOWN
from tripmarts.operators.marts import route_sort_order, filter_inter_zone_trips
from tripmarts.operators.ordered import exact_quantiles, nearest_rank
from tripmarts.schema import ROUTE_KEY


def top_destinations(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return each pickup zone's most frequent destinations, with their share of its inter-zone trips."""
    zone_window = Window.partitionBy("pickup_location_id")
    return (
        filter_inter_zone_trips(trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("trip_count"),
            avg("total_amount").alias("avg_total_amount"),
        )
        .select(
            *ROUTE_KEY,
            row_number()
            .over(zone_window.orderBy(*route_sort_order()))
            .cast("bigint")
            .alias("destination_rank"),
            "trip_count",
            percent("trip_count", F.sum("trip_count").over(zone_window)).alias(
                "pct_of_zone_trips"
            ),
            "avg_total_amount",
        )
        .filter(col("destination_rank") <= top)
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by district pair, with origin and destination subtotals and a grand total.

    Trips are pre-aggregated to one row per zone pair before joining the zone lookup.
    """
    flows = trips.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("miles"),
    )
    district_cols = ["pickup_district", "dropoff_district"]
    for zone_col, district_col in zip(ROUTE_KEY, district_cols):
        flows = flows.join(
            zones.select("locationid", "district").toDF(zone_col, district_col),
            zone_col,
            "left",
        )
    grain = get(lit(["pair", "pickup", "dropoff", "all"]), grouping_id().cast("int"))
    return (
        flows.fillna(UNKNOWN, district_cols)
        .cube(*district_cols)
        .agg(
            grain.alias("grain"),
            F.sum("trips").alias("trip_count"),
            exact_sum("revenue").alias("total_revenue"),
            (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
        )
        .select("grain", *district_cols, "trip_count", "total_revenue", "avg_distance")
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration and the median speed per route and hour of day."""
    trip_metrics = filter_inter_zone_trips(trips).select(
        *ROUTE_KEY,
        hour("pickup_datetime").alias("hour_of_day"),
        "trip_duration_minutes",
        (60 * col("trip_distance") / col("trip_duration_minutes")).alias("mph"),
    )
    quantile_specs = {
        "trip_duration_minutes": {
            "median_minutes": nearest_rank(50),
            "p90_minutes": nearest_rank(90),
        },
        "mph": {"median_mph": nearest_rank(50)},
    }
    return exact_quantiles(
        trip_metrics, [*ROUTE_KEY, "hour_of_day"], quantile_specs
    ).withColumnRenamed("value_count", "trip_count")
