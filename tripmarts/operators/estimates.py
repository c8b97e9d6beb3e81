"""Approximate aggregations with known accuracy, using bounded-size sketches and sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from tripmarts.functions.clock import format_month
from tripmarts.functions.columns import or_zero
from tripmarts.operators.joins import broadcast_if_small
from tripmarts.operators.marts import filter_inter_zone_trips, trip_date
from tripmarts.operators.ordered import (
    nearest_rank,
    compute_bucket_totals,
    with_running_totals,
)
from tripmarts.operators.staging import valid_reports
from tripmarts.schema import ROUTE_KEY, TRIP_KEY

QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def zone_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each measure per pickup zone.

    Each estimate is a value observed in the zone, with a rank off by at most ``rank_error * trip_count``.
    """
    accuracy = math.ceil(1 / rank_error)
    return (
        trips.groupBy("pickup_location_id")
        .agg(
            count("*").alias("trip_count"),
            *[
                percentile_approx(name, [0.5, 0.9, 0.99], accuracy).alias(name)
                for name in measures
            ],
        )
        .unpivot(
            ["pickup_location_id", "trip_count"], list(measures), "measure", "values"
        )
        .select(
            "pickup_location_id",
            "measure",
            "trip_count",
            *[
                col("values")[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def daily_sketches(raw: DataFrame) -> DataFrame:
    """Count valid rows and build HyperLogLog sketches of their trips and routes per pickup date."""
    pickup, dropoff = map(col, ROUTE_KEY)
    # xxhash64 skips nulls; the flag distinguishes a null pickup zone from a null dropoff zone.
    trip_hash = xxhash64(*TRIP_KEY, pickup.isNull())
    route_hash = when(pickup != dropoff, xxhash64(pickup, dropoff))
    return (
        valid_reports(raw, needs=())
        .groupBy(trip_date())
        .agg(
            count("*").alias("valid_rows"),
            hll_sketch_agg(trip_hash, _SKETCH_BITS).alias("trips"),
            hll_sketch_agg(route_hash, _SKETCH_BITS).alias("routes"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per day, per month and overall ('all') from ``daily_sketches``."""
    periods = array(
        col("trip_date").cast("string"), format_month("trip_date"), lit("all")
    )
    return (
        sketches.withColumn("report_period", explode(periods))
        .groupBy("report_period")
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            *[
                or_zero(hll_sketch_estimate(hll_union_agg(name))).alias(
                    f"approx_{name}"
                )
                for name in ("trips", "routes")
            ],
        )
    )


def frequent_routes(raw: DataFrame, share: float = 0.002) -> DataFrame:
    """Find routes with more than ``share`` of the valid raw rows in one pass, using a frequent-items sketch.

    Routes below half that share are never returned. A sketch with 16 / share counters has an error of at
    most 3.5 / 16 of the share, which leaves a margin on both sides of the 0.75 * share threshold.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    routes = filter_inter_zone_trips(valid_reports(raw, needs=())).select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        concat_ws(" ", *ROUTE_KEY).alias("route"),
    )
    sketch = (
        routes.groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(route, {num_counters})").alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would fail on it.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    zone_ids = split("item", " ").cast("array<bigint>")
    return (
        sketch.select(
            "total_rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") > 0.75 * share * col("total_rows"))
        .select(
            *[zone_ids[index].alias(name) for index, name in enumerate(ROUTE_KEY)],
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def stratified_sample(trips: DataFrame, percent: int = 1) -> DataFrame:
    """Sample ``percent`` of each pickup zone's trips, rounded up, with weights that sum to the zone's total.

    Selects the trips with the smallest ids. Ids are hashes, so the selection is deterministic and
    independent of other trip attributes. A first pass counts trips per id range, so that the second
    shuffles little more than the sample.
    """
    stratum_size = col("trips_overall")
    (sample_size,) = nearest_rank(percent)(stratum_size)
    strata = ["pickup_location_id"]
    id_bucket = conv(substring("trip_id", 1, 3), 16, 10).cast("int")
    bucketed = trips.withColumns({"trips": lit(1), "slice": id_bucket})
    low_buckets = compute_bucket_totals(bucketed, ["trips"], strata).filter(
        col("trips_before") < sample_size
    )
    numbered = with_running_totals(
        bucketed, ["trips"], ["trip_id"], strata, only=broadcast_if_small(low_buckets)
    )
    sampled = numbered.filter(col("trips_so_far") <= sample_size)
    return sampled.select(
        *trips.columns, (stratum_size / sample_size).alias("sample_weight")
    )
