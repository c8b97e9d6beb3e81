"""Skew-resistant running totals, ranks and exact quantiles.

A window sorts each group in a single task, and Spark's exact percentiles hold each group in one
task's memory. Neither scales to a group with a third of all rows. This module instead splits groups
into range buckets, identified by a ``slice`` column that is non-decreasing in the sort order.
Buckets are sorted independently, and one row of totals per bucket provides its starting offset.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dense_rank,
    floor,
    lit,
    log1p,
    row_number,
    shiftright,
    signum,
    when,
)

from tripmarts.functions.columns import ColumnOrName, as_column, alias_columns, or_zero
from tripmarts.operators.conform import union_by_name
from tripmarts.operators.joins import broadcast_if_small, null_safe_join
from tripmarts.session import checkpoint, checkpoint_with_metrics

# Maps a group's size to the 1-based positions whose values are averaged.
Quantile = Callable[[Column], list[Column]]

# Groups up to this size are never worth bucketing.
_SMALL_GROUP_THRESHOLD = 1000


def value_bucket(value: ColumnOrName, fineness: int = 1000) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. Relative bucket width is about 1/fineness."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * fineness)


def compute_bucket_totals(
    bucketed: DataFrame, weight_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum each weight column per group and bucket.

    ``<weight>_before`` covers preceding buckets, ``<weight>_within`` this bucket and ``<weight>_overall`` the group.
    """
    group_window = Window.partitionBy(*by).orderBy("slice")
    prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*by, "slice")
        .agg(*[F.sum(name).alias(f"{name}_within") for name in weight_cols])
        .select(
            "*",
            *[
                or_zero(F.sum(f"{name}_within").over(prefix_window)).alias(
                    f"{name}_before"
                )
                for name in weight_cols
            ],
            *[
                F.sum(f"{name}_within").over(full_window).alias(f"{name}_overall")
                for name in weight_cols
            ],
        )
    )


def with_running_totals(
    bucketed: DataFrame,
    weight_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Add each group's inclusive running total ``<weight>_so_far`` and overall total ``<weight>_overall``.

    To process a subset of buckets, pass their rows from ``compute_bucket_totals`` as ``only``.
    """
    bucket_totals = (
        compute_bucket_totals(bucketed, weight_cols, by) if only is None else only
    )
    running_window = (
        Window.partitionBy("slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(bucketed, bucket_totals, ["slice", *by]).select(
        *bucketed.drop("slice").columns,
        *[
            (col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in weight_cols
        ],
        *[f"{name}_overall" for name in weight_cols],
    )


def with_row_numbers(
    bucketed: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Prepend a column of 1-based row numbers within each group, ordered by ``order``."""
    running_counts = with_running_totals(
        bucketed.withColumn("rows", lit(1)), ["rows"], order, by
    )
    return running_counts.select(
        col("rows_so_far").alias(output_col), *bucketed.drop("slice").columns
    )


def with_dense_ranks(
    bucketed: DataFrame, output_col: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Append a column of global 1-based dense ranks, ordered by ``order``. Ties share a rank and leave no gap."""
    ranked = checkpoint(
        bucketed.withColumn(
            output_col, dense_rank().over(Window.partitionBy("slice").orderBy(*order))
        )
    )
    bucket_totals = compute_bucket_totals(
        ranked.groupBy("slice").agg(F.max(output_col).alias("ranks")), ["ranks"]
    )
    return (
        ranked.join(bucket_totals, "slice")
        .withColumn(output_col, col("ranks_before") + col(output_col))
        .select(*ranked.drop("slice").columns)
    )


def nearest_rank(percentile: int) -> Quantile:
    """Return a nearest-rank quantile, which selects position ceil(percentile * n / 100)."""
    return lambda size: [call_function("div", size * percentile + 99, lit(100))]


def median(size: Column) -> list[Column]:
    """Return the two middle positions to average for the median. They are equal when ``size`` is odd."""
    return [shiftright(size + 1, 1), shiftright(size + 2, 1)]


def _quantile_agg(quantile: Quantile, value_col: str, cum_count_col: str) -> Column:
    """Build an aggregate expression that computes a quantile from each group's inclusive cumulative row counts."""
    positions = quantile(col("rows_overall"))
    return reduce(
        add,
        [F.min(when(col(cum_count_col) >= pos, col(value_col))) for pos in positions],
    ) / len(positions)


def count_values(
    df: DataFrame, by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Count the occurrences of each non-null value per group, as column ``rows``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
    )


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Compute ``value_count`` and each named quantile per group from the output of ``count_values``.

    Only buckets containing a quantile position are sorted. Best suited to low-cardinality values.
    """
    bucketed = counts.withColumn("slice", value_bucket(value_col))
    start = col("rows_before") + 1
    end = col("rows_before") + col("rows_within")
    in_bucket = [
        pos.between(start, end)
        for quantile in quantiles.values()
        for pos in quantile(col("rows_overall"))
    ]
    target_buckets = compute_bucket_totals(bucketed, ["rows"], by).filter(
        reduce(or_, in_bucket)
    )
    return (
        with_running_totals(bucketed, ["rows"], [value_col], by, only=target_buckets)
        .groupBy(*by)
        .agg(
            F.max("rows_overall").alias("value_count"),
            *alias_columns(
                {
                    name: _quantile_agg(quantile, value_col, "rows_so_far")
                    for name, quantile in quantiles.items()
                }
            ),
        )
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, Mapping[str, Quantile]]
) -> DataFrame:
    """Compute ``value_count`` and each column's named quantiles per group. Value columns must not contain nulls.

    Best suited to many groups with high-cardinality values. A first pass finds skewed groups, which exceed
    the average shuffle partition size and so are fewer than the partitions. Only these are bucketed.
    """
    group_sizes, metrics = checkpoint_with_metrics(
        df.groupBy(*by).count(), rows=F.sum("count"), most=F.max("count")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max((metrics.rows or 0) // num_partitions, _SMALL_GROUP_THRESHOLD)
    if (metrics.most or 0) <= skew_threshold:
        return _quantiles_of_small_groups(df, by, quantiles)

    skewed_keys = broadcast_if_small(
        group_sizes.filter(col("count") > skew_threshold), num_partitions
    )
    skewed_rows = null_safe_join(df, skewed_keys, by, "left_semi")
    skewed_quantiles = union_by_name(
        quantiles_from_counts(
            count_values(skewed_rows, by, value_col), by, value_col, col_quantiles
        )
        for value_col, col_quantiles in quantiles.items()
    )
    skewed_quantiles = skewed_quantiles.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in skewed_quantiles.drop(*by).columns]
    )
    return _quantiles_of_small_groups(
        null_safe_join(df, skewed_keys, by, "left_anti"), by, quantiles
    ).unionByName(skewed_quantiles)


def _quantiles_of_small_groups(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, Mapping[str, Quantile]]
) -> DataFrame:
    # Lead with a hash: Spark sorts fastest when the first sort key distinguishes most rows.
    group_keys = ["group_hash", *by]
    group_window = Window.partitionBy(*group_keys)
    numbered = df.withColumn("group_hash", F.hash(*by)).select(
        *group_keys,
        *quantiles,
        *[
            row_number()
            .over(group_window.orderBy(value_col))
            .alias(f"{value_col}_so_far")
            for value_col in quantiles
        ],
        count("*").over(group_window).alias("rows_overall"),
    )
    quantile_exprs = {
        name: _quantile_agg(quantile, value_col, f"{value_col}_so_far")
        for value_col, col_quantiles in quantiles.items()
        for name, quantile in col_quantiles.items()
    }
    return (
        numbered.groupBy(*group_keys)
        .agg(count("*").alias("value_count"), *alias_columns(quantile_exprs))
        .drop("group_hash")
    )
