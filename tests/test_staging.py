"""Tests for validation, deduplication and derived columns, using hand-calculated expected values."""

import hashlib
import random

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    make_edge_case_rows,
    make_raw_df,
    make_staged_df,
    trip,
    values,
)
from tripmarts.operators.raw_audits import rejected_rows
from tripmarts.operators.staging import ValidationRules, stage_trips, valid_rows
from tripmarts.queries.staging import stg_taxi_trips
from tripmarts.schema import STAGED_COLUMNS


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_derived_columns(spark):
    trips_df = make_staged_df(spark, [trip()])
    assert tuple(trips_df.columns) == STAGED_COLUMNS
    trip_id = md5("2024-01-07 08:00:00-2024-01-07 08:12:30-10-20-1-10-2.5-1")
    assert values(trips_df, "trip_id", "trip_duration_minutes", "tip_percentage") == [
        (trip_id, 12.5, 20)
    ]


def test_trip_id_serializes_fractional_seconds_small_decimals_and_nulls(spark):
    trips_df = make_staged_df(
        spark,
        [
            trip(
                "2024-01-07 08:00:00.120",
                minutes=1,
                zones=(None, 20),
                fare=100,
                miles=0.0005,
            )
        ],
    )
    hash_input = "2024-01-07 08:00:00.12-2024-01-07 08:01:00.12-_dbt_utils_surrogate_key_null_-20-1-100-0.0005-1"
    assert values(trips_df, "trip_id") == [md5(hash_input)]


@pytest.mark.parametrize(
    "row, reasons",
    [
        (trip(fare=999.99, miles=99.99, passenger_count=6), None),
        (trip("2009-01-01 00:00:00", minutes=9000, tip=-1, zones=(None, None)), None),
        (trip(fare=1000), "fare"),
        (trip(miles=100), "distance"),
        (trip(passenger_count=None), "passengers"),
        (trip(total=NAN), "total"),
        (trip(minutes=0), "time_order"),
        (
            trip(tpep_pickup_datetime=None, fare=NAN, passenger_count=7),
            "no_pickup,fare,passengers",
        ),
        (
            trip(tpep_dropoff_datetime=None, miles=0, total=0),
            "no_dropoff,distance,total",
        ),
    ],
)
def test_row_is_either_valid_or_rejected_with_all_reasons(spark, row, reasons):
    raw_df = make_raw_df(spark, [row])
    assert values(rejected_rows(raw_df), "reasons") == ([reasons] if reasons else [])
    assert valid_rows(raw_df).count() == (0 if reasons else 1)


def test_validation_thresholds_are_configurable(spark):
    raw_df = make_raw_df(spark, [trip(fare=1500), trip(miles=60)])
    assert values(
        stage_trips(raw_df, rules=ValidationRules(fare_below=2000, distance_below=50)),
        "fare_amount",
    ) == [1500]


def test_deduplication_keeps_lowest_valid_total(spark):
    assert values(
        make_staged_df(spark, [trip(total=16), trip(total=0), trip(total=15)]),
        "total_amount",
    ) == [15]


def test_deduplication_breaks_ties_on_next_column_with_nulls_and_nan_last(spark):
    rows = [
        trip(extra=NAN, tip=5),
        trip(extra=None, tip=None),
        trip(extra=None, tip=3, vendorid=2),
    ]
    assert values(make_staged_df(spark, rows), "extra", "tip_amount", "vendor_id") == [
        (None, 3, 2)
    ]
    assert values(make_staged_df(spark, [*rows, trip(extra=9, tip=9)]), "extra") == [9]


def test_durations_use_wall_clock_time_across_dst_transition(spark):
    rows = [
        trip("2024-03-10 01:50:00", minutes=80.5),
        trip("2024-03-10 02:30:00", minutes=40.5),
    ]
    assert sorted(values(make_staged_df(spark, rows), "trip_duration_minutes")) == [
        40.5,
        80.5,
    ]


def test_staging_is_unaffected_by_duplicates_and_row_order(spark):
    shuffled_rows = make_edge_case_rows() * 2
    random.Random(3).shuffle(shuffled_rows)
    assert_same_rows(
        make_staged_df(spark, shuffled_rows).drop("loaded_at"),
        make_staged_df(spark, make_edge_case_rows()).drop("loaded_at"),
    )


@pytest.mark.parametrize("needs", [[], ["total_amount"], ["tip_amount"], ["vendor_id"]])
def test_column_pruning_preserves_values(spark, needs):
    pruned_df = stage_trips(make_raw_df(spark, make_edge_case_rows()), needs).drop(
        "loaded_at"
    )
    assert set(needs) <= set(pruned_df.columns)
    assert_same_rows(
        pruned_df,
        make_staged_df(spark, make_edge_case_rows()).select(*pruned_df.columns),
    )


def test_staging_normalizes_source_column_names_and_integer_types(spark):
    raw_df = make_raw_df(spark, [trip()])
    source_df = raw_df.withColumn(
        "passenger_count", raw_df.passenger_count.cast("int")
    ).withColumnsRenamed(
        {
            "pulocationid": "PULocationID",
            "vendorid": "VendorID",
            "airport_fee": "Airport_fee",
        }
    )
    assert_same_rows(
        stage_trips(source_df).drop("loaded_at"), stage_trips(raw_df).drop("loaded_at")
    )


def test_staged_trips_share_one_load_timestamp_and_are_queryable_by_name(
    spark, odd_dir
):
    row_count = stg_taxi_trips(spark, odd_dir).count()
    assert values(
        spark.sql(
            "SELECT count(loaded_at), count(DISTINCT loaded_at) FROM stg_taxi_trips"
        )
    ) == [(row_count, 1)]
