"""Tests that bucketed running totals, ranks and quantiles match a full sort of each group."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc

from tests.compare import assert_same_rows
from tests.rows import values
from tripmarts.operators import ordered


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Generate skewed data: about half the keys are null and a third are 0. Values repeat and vary in sign and magnitude."""
    rng, num_rows = np.random.default_rng(5), 12_000
    keys = np.select(
        [rng.random(num_rows) < 0.5, rng.random(num_rows) < 0.66],
        [-1, 0],
        rng.integers(1, 900, num_rows),
    )
    return pd.DataFrame(
        {
            "row": range(num_rows),
            "key": pd.Series(keys, dtype="Int64").mask(keys < 0),
            "x": np.round(rng.standard_cauchy(num_rows) * 5, 1) + 0.0,
            "y": rng.lognormal(0, 4, num_rows),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, skewed):
    return spark.createDataFrame(pa.table(skewed))


def test_quantiles_are_exact_for_small_and_bucketed_groups(rows, skewed):
    quantile_specs = {
        "x": {"middle": ordered.median, "p1": ordered.nearest_rank(1)},
        "y": {"p90": ordered.nearest_rank(90)},
    }
    actual = {
        key: stats
        for key, *stats in values(
            ordered.exact_quantiles(rows, ["key"], quantile_specs)
        )
    }
    expected = {
        None if pd.isna(key) else key: [
            len(group),
            group.x.median(),
            sorted(group.x)[math.ceil(len(group) / 100) - 1],
            sorted(group.y)[math.ceil(len(group) * 90 / 100) - 1],
        ]
        for key, group in skewed.groupby("key", dropna=False)
    }
    assert actual == expected


def test_running_totals_match_window_function(rows):
    bucketed_df = rows.withColumn("slice", ordered.value_bucket("x", fineness=3))
    window = Window.partitionBy("key")
    expected_columns = {
        "row_so_far": F.sum("row").over(window.orderBy("x", "row")),
        "row_overall": F.sum("row").over(window),
    }
    assert_same_rows(
        ordered.with_running_totals(bucketed_df, ["row"], ["x", "row"], ["key"]),
        rows.withColumns(expected_columns),
    )


def test_dense_ranks_match_window_function(rows):
    ranked_df = ordered.with_dense_ranks(
        rows.withColumn("slice", -ordered.value_bucket("x", 3)), "rank", [desc("x")]
    )
    assert_same_rows(
        ranked_df,
        rows.withColumn(
            "rank", dense_rank().over(Window.orderBy(desc("x"))).cast("bigint")
        ),
    )
