"""Compare two table snapshots: two source versions, before and after a refresh, or marts and staging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tripmarts.functions.amounts import exact_difference, exact_sum
from tripmarts.functions.columns import all_of, null_as_false, or_zero
from tripmarts.functions.keys import trip_id
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.marts import TOP_ROUTES, route_sort_order, trip_date
from tripmarts.operators.ordered import value_bucket, with_row_numbers
from tripmarts.operators.staging import valid_reports
from tripmarts.schema import ROUTE_KEY, DEDUP_ORDER, TRIP_KEY

HALF_A_CENT = 0.005


def _join_old_and_new(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join two snapshots, exposing their columns as ``old.<name>`` and ``new.<name>``."""
    return old.alias("old").join(new.alias("new"), _columns_match(join_keys), how)


def _columns_match(columns: Sequence[str]) -> Column:
    return all_of(col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in columns)


def _pair_deduplicated_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    """Deduplicate both inputs and pair them by trip key as structs ``old`` and ``new``, in one shuffle.

    A struct is null if its input lacks the trip. The smaller struct ranks first in deduplication order.
    """
    order_columns = [name for name in DEDUP_ORDER if name in new.columns]
    # Structs compare field by field; the is-null flag before each value sorts nulls last.
    sort_key = struct(
        *[field for name in order_columns for field in (isnull(name), col(name))]
    )
    sides = {"old": old, "new": new}
    return (
        union_by_name(
            df.select(*TRIP_KEY, sort_key.alias(side)) for side, df in sides.items()
        )
        .groupBy(*TRIP_KEY)
        .agg(*[F.min(side).alias(side) for side in sides])
    )


def diff_trip_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the staged trips that were 'added', 'removed' or 'changed' between two raw data versions.

    A correction to a key column, such as the fare, appears as one removal and one addition.
    """
    paired = _pair_deduplicated_trips(valid_reports(old), valid_reports(new))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return paired.filter(~col("old").eqNullSafe(col("new"))).select(
        trip_id().alias("trip_id"),
        change_type.alias("change_type"),
        "pickup_datetime",
        "pickup_location_id",
        *[
            col(f"{version}.{name}").alias(f"{version}_{name}")
            for name in ("total_amount", "tip_amount", "payment_type")
            for version in ("old", "new")
        ],
    )


def select_upsert_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return deduplicated incoming records that are new or outrank the stored one (flagged by ``replaces``)."""
    return (
        _pair_deduplicated_trips(existing, incoming)
        .filter(isnull("old") | (col("new") < col("old")))
        .select(*TRIP_KEY, "new.*", isnotnull("old").alias("replaces"))
        .select(*incoming.columns, "replaces")
    )


def label_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each staged trip after a merge as 'inserted', 'updated' or 'kept'."""
    action = (
        when(col("old.trip_id").isNull(), "inserted")
        .when(_columns_match(DEDUP_ORDER), "kept")
        .otherwise("updated")
    )
    return _join_old_and_new(before, after, ["trip_id"], "right").select(
        "new.*", action.alias("action")
    )


def diff_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of the refreshed ranking mart as 'new', 'changed' or 'same'."""
    row_state = (
        when(col("old.trip_date").isNull(), "new")
        .when(_columns_match(after.columns), "same")
        .otherwise("changed")
    )
    joined = _join_old_and_new(
        before, after, ["trip_date", "pickup_location_id"], "right"
    )
    return joined.select("new.*", row_state.alias("row_state"))


def diff_top_routes(
    before: DataFrame, after: DataFrame, top: int = TOP_ROUTES
) -> DataFrame:
    """Find routes that 'entered', 'left' or 'stayed' in the route mart between two ``route_totals`` snapshots."""
    snapshots = {"before": before, "after": after}
    counts = (
        union_by_name(
            totals.withColumn("state", lit(state))
            for state, totals in snapshots.items()
        )
        .groupBy("state", *ROUTE_KEY)
        .agg(F.sum("trips").alias("trip_count"))
        .withColumn("slice", -value_bucket("trip_count"))
    )
    ranked = with_row_numbers(counts, "rank", route_sort_order(), by=["state"])

    def snapshot_value(state: str, column: str) -> Column:
        return F.max(when(col("state") == state, col(column)))

    was_top = null_as_false(col("rank_before") <= top)
    is_top = null_as_false(col("rank_after") <= top)
    return (
        ranked.groupBy(*ROUTE_KEY)
        .agg(
            *[
                or_zero(snapshot_value(state, "trip_count")).alias(f"trips_{state}")
                for state in snapshots
            ],
            *[
                snapshot_value(state, "rank").alias(f"rank_{state}")
                for state in snapshots
            ],
        )
        .filter(was_top | is_top)
        .withColumn(
            "movement",
            when(~was_top, "entered").when(~is_top, "left").otherwise("stayed"),
        )
    )


def reconcile_marts(
    trips: DataFrame, daily: DataFrame, hourly: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each mart's trip count and revenue against staging, per date.

    The status is 'missing' if no mart has the date, 'stale' if any mart differs from staging, else 'ok'.
    """
    sources = {
        "staged": trips.select(trip_date(), lit(1), "total_amount"),
        "daily": daily.select("trip_date", "total_trips", "total_revenue"),
        "hourly": hourly.select("trip_date", "trip_count", "total_revenue"),
        "payment": payments.select("trip_date", "trip_count", "total_revenue"),
    }
    totals = union_by_name(
        df.toDF("trip_date", "trips", "revenue")
        .groupBy("trip_date")
        .agg(
            F.sum("trips").alias(f"{name}_trips"),
            exact_sum("revenue").alias(f"{name}_revenue"),
        )
        for name, df in sources.items()
    )
    totals = totals.groupBy("trip_date").agg(
        *[or_zero(F.max(name)).alias(name) for name in totals.columns[1:]]
    )

    marts = ["daily", "hourly", "payment"]
    is_missing = all_of(col(f"{name}_trips") == 0 for name in marts)
    totals_match = all_of(
        (col(f"{name}_trips") == col("staged_trips"))
        & (F.abs(exact_difference(f"{name}_revenue", "staged_revenue")) < HALF_A_CENT)
        for name in marts
    )
    return totals.withColumn(
        "status",
        when(is_missing, "missing").when(totals_match, "ok").otherwise("stale"),
    )
