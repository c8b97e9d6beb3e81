"""Test column expressions against hand-computed values and Python's exact arithmetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.rows import values
from tripmarts.functions import amounts, clock, keys, labels

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def column(spark, items):
    return spark.createDataFrame(pa.table({"x": items}))


def test_rounds_half_away_from_zero(spark):
    df = column(spark, [1.005, 1.0049999999999997, -1.005, 0.125, 1.00499, None])
    assert values(df.select(amounts.round_two_places("x"))) == [
        1.01,
        1.01,
        -1.01,
        0.13,
        1.0,
        None,
    ]


@few_examples
@given(
    st.lists(
        st.decimals(-(10**8), 10**8, places=6) | st.decimals(-999, 999, places=12),
        min_size=30,
        max_size=200,
    )
)
def test_sums_equal_decimal_arithmetic(spark, numbers):
    sums_df = column(spark, list(map(float, numbers))).agg(
        amounts.decimal_sum("x"), amounts.exact_sum("x")
    )
    assert values(sums_df) == [(sum(numbers), float(sum(numbers)))]


def test_decimal_sum_preserves_cents_beyond_double_precision(spark):
    df = spark.range(1_000_001).select(lit(999_999_999.01).alias("x"))
    assert values(df.agg(amounts.decimal_sum("x"))) == [
        Decimal("999999999.01") * 1_000_001
    ]


def test_exact_sum_is_null_for_empty_input_but_not_on_overflow(spark):
    for large_value in (2e18, 3e30, float("inf")):
        df = column(spark, [1.0, large_value])
        assert values(df.agg(amounts.round_two_places(amounts.exact_sum("x")))) == [
            large_value
        ]
    assert values(
        df.limit(0).agg(
            amounts.exact_sum("x").alias("a"), amounts.amount_sum("x").alias("b")
        )
    ) == [(None, 0)]


def test_tip_percentage(spark):
    df = spark.createDataFrame(
        [(2.0, 10.0), (-1.0, 10.0), (None, 10.0), (2.0, 0.0), (2.0, None)],
        ["tip", "fare"],
    )
    assert values(df.select(amounts.tip_percentage("tip", "fare"))) == [
        20,
        -10,
        None,
        0,
        0,
    ]


@few_examples
@given(
    st.lists(
        st.decimals(-(10**9), 10**9, places=5).map(float), min_size=50, max_size=200
    )
)
def test_format_plain_decimal_returns_shortest_representation(spark, numbers):
    numbers = [
        *numbers,
        10.0,
        100.0,
        2.5,
        0.001,
        0.0005,
        -0.00012,
        1.25e-30,
        0.1 + 0.2,
        1e7,
        12345678.5,
    ]
    expected = [
        format(Decimal(repr(number + 0.0)).normalize(), "f") for number in numbers
    ]
    assert (
        values(column(spark, numbers).select(keys.format_plain_decimal("x")))
        == expected
    )


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=30,
        max_size=100,
    )
)
def test_timestamp_parts_are_time_zone_independent(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 30),
    ]
    df = spark.createDataFrame(pa.table({"x": timestamps}), "x timestamp_ntz")
    parts_df = df.select(
        clock.hour_start("x"),
        clock.epoch_minute("x"),
        clock.day_of_week("x"),
        clock.format_month("x"),
    )
    assert values(parts_df) == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            (ts - datetime(1970, 1, 1)) // timedelta(minutes=1),
            ts.isoweekday() % 7,
            f"{ts:%Y-%m}",
        )
        for ts in timestamps
    ]


def test_codes_map_to_labels(spark):
    df = column(spark, [0, 1, 2, 3, 4, 6, None])
    payment_labels = [
        "Unknown",
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Unknown",
    ]
    assert values(df.select(labels.payment_label("x"))) == payment_labels
    assert values(df.select(labels.weekday_name("x"))) == [
        "Sun",
        "Mon",
        "Tue",
        "Wed",
        "Thu",
        "Sat",
        None,
    ]
    assert values(df.select(labels.route_label(lit(12), "x")))[1] == "Zone 12 → Zone 1"


def test_trend_labels(spark):
    trends_df = column(spark, [0.001, -0.001, 0.0, None]).select(
        labels.revenue_trend("x")
    )
    assert values(trends_df) == ["Growth", "Decline", "Stable", "Stable"]


def test_amount_sum_does_not_return_zero_on_overflow(spark):
    df = spark.sql(
        "VALUES (1, double('inf')), (1, 2.5), (2, 1e30), (3, NULL) AS amounts(day, x)"
    )
    sums_df = df.groupBy("day").agg(amounts.amount_sum("x").alias("sum")).orderBy("day")
    assert values(sums_df, "sum") == [float("inf"), 1e30, 0]
