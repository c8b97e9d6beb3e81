"""Tests for the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    write_landing_file,
    make_edge_case_rows,
    make_raw_df,
    make_trips,
    make_staged_df,
    trip,
)
from tripmarts.operators import joins, marts
from tripmarts.operators.gathering import trips_by_date
from tripmarts.plans.build import build_staging
from tripmarts.plans.warehouse import STAGED, Warehouse
from tripmarts.queries.catalog import discover_queries, get_reference_sql
from tripmarts.queries.inputs import TOTAL_COLUMNS, TOTAL_AND_TIP_COLUMNS, read_trips
from tripmarts.sources.deliveries import read_folder
from tripmarts.streaming.landing import LandingZone
from tripmarts.streaming.tables import stream_staged_trips

QUERIES = discover_queries()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_staging_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, odd_dir
):
    plan = get_query_plan(QUERIES["stg_taxi_trips"](spark, odd_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert (
        "LessThan(fare_amount,1000.0)" in plan
        and "GreaterThan(total_amount,0.0)" in plan
    )


def test_location_rankings_scan_is_pruned_to_eight_columns(spark, odd_dir):
    plan = get_query_plan(
        marts.location_rankings(read_trips(spark, odd_dir, TOTAL_COLUMNS))
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 8


def test_top_routes_uses_top_k_instead_of_global_sort(spark, odd_dir):
    plan = get_query_plan(
        marts.top_routes(read_trips(spark, odd_dir, TOTAL_AND_TIP_COLUMNS)), "simple"
    )
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "name, scans",
    [
        ("card_tip_by_hour", 1),
        ("monthly_weighted_kpis", 1),
        ("revenue_net_of_reversals", 1),
        ("new_month_drift", 2),
    ],
)
def test_query_branches_share_one_scan_per_table(spark, odd_dir, name, scans):
    result_df = QUERIES[name](spark, odd_dir)
    result_df.collect()
    executed_plan = get_query_plan(result_df, "simple").partition("== Initial Plan ==")[
        0
    ]
    assert executed_plan.count("FileScan") == scans
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", executed_plan)


@pytest.mark.parametrize(
    "name", ["near_duplicate_trips", "route_fare_outliers", "stratified_trip_sample"]
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = QUERIES[name](session, odd_dir)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), odd_dir)


@pytest.mark.parametrize("streamed", [False, True])
def test_skewed_date_is_written_by_multiple_tasks(spark, tmp_path, streamed):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    write_landing_file(landing_dir, "busy.parquet", make_trips(5000))
    if streamed:
        stream_staged_trips(LandingZone(str(landing_dir)), warehouse).awaitTermination()
    else:
        build_staging(warehouse, read_folder(session, str(landing_dir)))
    assert len(warehouse[STAGED].version().periods) == 1
    assert len(warehouse[STAGED].read().inputFiles()) >= 4


def test_trips_are_staged_and_written_with_one_shuffle(spark, warehouse, monkeypatch):
    raw_df = make_raw_df(spark, make_edge_case_rows())
    plans = []
    original_write = type(raw_df).write.fget
    monkeypatch.setattr(
        type(raw_df),
        "write",
        property(
            lambda df: plans.append(get_query_plan(df, "simple")) or original_write(df)
        ),
    )
    build_staging(warehouse, raw_df)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_hot_key_is_deduplicated_before_first_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    rows = make_trips(100) + [trip(total=total) for total in range(1, 2000)]
    trips_df = trips_by_date(make_raw_df(session, rows))
    operators = re.findall(r"^\(\d+\) (\w+)", get_query_plan(trips_df), re.MULTILINE)
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert_same_rows(
        trips_df.drop("loaded_at"), make_staged_df(spark, rows).drop("loaded_at")
    )
