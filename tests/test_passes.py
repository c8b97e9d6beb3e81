"""Tests that jobs share scans of the trip data without changing the resulting tables."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.failures import SimulatedCrash, killed_before_publishing
from tests.rows import (
    FEBRUARY,
    MARCH,
    write_landing_file,
    make_edge_case_rows,
    make_raw_df,
    make_trips,
    make_staged_df,
    trip,
    values,
)
from tests.task_memory import count_rows_read
from tripmarts.operators import marts
from tripmarts.plans import build, end_to_end, refresh
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.streaming.landing import LandingZone
from tripmarts.streaming.tables import stream_warehouse

TRIPS = 1000
EDGE_CASE_ROWS = [
    *make_edge_case_rows(),
    *[trip(fare=50 + i, payment_type=code) for i, code in enumerate((None, 0, 9))],
]


def assert_marts_match_staged_trips(warehouse: Warehouse) -> None:
    for name, build_mart in build.MARTS.items():
        assert_same_rows(warehouse[name].read(), build_mart(warehouse[STAGED].read()))


def test_five_marts_are_built_in_two_scans(spark, tmp_path, warehouse):
    build.build_staging(warehouse, make_raw_df(spark, make_trips(TRIPS)))
    assert (
        count_rows_read(spark, tmp_path / "log", lambda: build.build_marts(warehouse))
        == 2 * TRIPS
    )


def test_interrupted_rebuild_scans_once_per_run_for_date_partitioned_marts(
    spark, tmp_path, warehouse
):
    def run_interrupted_rebuild() -> None:
        with pytest.raises(SimulatedCrash), killed_before_publishing(
            "payment_analysis", version=1
        ):
            build.rebuild_stale_tables(warehouse)

    warehouse[RAW].append(make_raw_df(spark, make_trips(TRIPS)))
    build.build_staging(warehouse)
    assert (
        count_rows_read(spark, tmp_path / "stopped", run_interrupted_rebuild) == TRIPS
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert (
        count_rows_read(
            spark,
            tmp_path / "resumed",
            lambda: build.rebuild_stale_tables(reopened_warehouse),
        )
        == 2 * TRIPS
    )
    assert (
        count_rows_read(
            spark,
            tmp_path / "finished",
            lambda: build.rebuild_stale_tables(reopened_warehouse),
        )
        == 0
    )
    assert_marts_match_staged_trips(reopened_warehouse)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_marts_from_shared_scan_match_marts_built_separately(spark, rows):
    trips_df = make_staged_df(spark, rows)
    for name, mart_input in build.prepare_mart_inputs(trips_df, marts.GRAINS).items():
        assert_same_rows(build.MARTS[name](mart_input), build.MARTS[name](trips_df))


def test_null_grouping_keys_do_not_leak_between_marts(spark):
    rows = [*make_trips(2, zones=(None, 20)), *make_trips(3, payment_type=None)]
    daily_metrics = marts.aggregate_daily_metrics(make_staged_df(spark, rows * 2))
    daily_df = marts.daily_trip_summary(daily_metrics)
    payments_df = marts.payment_analysis(daily_metrics)
    assert values(
        daily_df.orderBy("total_trips"), "pickup_location_id", "total_trips"
    ) == [(None, 2), (10, 3)]
    assert sorted(values(payments_df, "payment_method", "trip_count")) == [
        ("Credit Card", 2),
        ("Unknown", 3),
    ]
    assert values(marts.hourly_demand(daily_metrics), "hour_of_day", "trip_count") == [
        (8, 5)
    ]


def test_refresh_makes_two_scans_of_changed_dates_only(spark, tmp_path, warehouse):
    for day in ("2024-01-07", "2024-01-08"):
        warehouse[RAW].append(make_raw_df(spark, make_trips(TRIPS, day)))
        refresh.refresh_staging(warehouse)
        assert (
            count_rows_read(
                spark, tmp_path / day, lambda: refresh.refresh_marts(warehouse)
            )
            // TRIPS
            == 2
        )
    assert (
        count_rows_read(
            spark, tmp_path / "current", lambda: refresh.refresh_marts(warehouse)
        )
        == 0
    )
    assert_marts_match_staged_trips(warehouse)


def test_refresh_tracks_stale_dates_per_mart(spark, warehouse):
    for rows, mart_names in [
        (
            EDGE_CASE_ROWS[::2],
            [
                "daily_trip_summary",
                "hourly_demand",
                "payment_analysis",
                "location_rankings",
            ],
        ),
        (EDGE_CASE_ROWS, ["daily_trip_summary", "payment_analysis"]),
        ([trip("2024-05-01")], build.MARTS),
    ]:
        warehouse[RAW].append(make_raw_df(spark, rows))
        refresh.refresh_staging(warehouse)
        refresh.refresh_marts(warehouse, mart_names)
    assert_marts_match_staged_trips(warehouse)


def test_stream_keeps_marts_current_after_batches_without_valid_trips(
    tmp_path, warehouse
):
    for i, rows in enumerate([[trip(fare=0)], EDGE_CASE_ROWS, [trip(fare=None)]]):
        write_landing_file(tmp_path / "landing", f"{i}.parquet", rows)
        stream_warehouse(
            LandingZone(str(tmp_path / "landing")), warehouse
        ).awaitTermination()
        assert all(
            build.is_current(warehouse[name], warehouse[STAGED].version())
            for name in build.MARTS
        )
    assert_marts_match_staged_trips(warehouse)


def test_pipeline_does_not_rescan_large_tables_for_row_counts(
    spark, tmp_path, warehouse
):
    def run() -> None:
        results.extend(
            values(end_to_end.run_pipeline(str(tmp_path / "landing"), warehouse))
        )

    results = []
    write_landing_file(tmp_path / "landing", "trips_2024_01.parquet", make_trips(TRIPS))
    # Five raw scans (load, dates, summary, sample, staging) and four staged scans (two each for marts and assertions).
    assert count_rows_read(spark, tmp_path / "log", run) // TRIPS == 5 + 4
    assert results == [(TRIPS, TRIPS, 1, 1, 1, 1, 1, 20, TRIPS, 10, 15 * TRIPS, 2.5)]


def test_pipeline_row_counts_match_tables_after_every_run(tmp_path, warehouse):
    for i, rows in enumerate([[], EDGE_CASE_ROWS]):
        write_landing_file(tmp_path / "landing", f"{i}.parquet", rows)
        summary = end_to_end.run_pipeline(str(tmp_path / "landing"), warehouse).first()
        assert list(summary)[:7] == [
            warehouse[name].read().count() for name in (RAW, STAGED, *build.MARTS)
        ]


def test_raw_date_counts_reflect_appends_and_partition_overwrites(spark, warehouse):
    raw_table, day = warehouse[RAW], date(2024, 1, 7)
    raw_table.append(
        make_raw_df(
            spark, [trip(), trip(), trip("2024-01-07 09:00:00"), trip(file_month=None)]
        )
    )
    raw_table.append(
        make_raw_df(
            spark,
            [
                trip(file_month=FEBRUARY),
                trip(file_month=MARCH, tpep_pickup_datetime=None),
            ],
        )
    )
    assert raw_table.version().date_counts() == {day: (5, 4)}
    raw_table.replace_dates(
        make_raw_df(spark, [trip("2024-02-01", file_month=FEBRUARY)]), [FEBRUARY]
    )
    assert raw_table.version().date_counts() == {day: (4, 3), FEBRUARY: (1, 1)}


@pytest.fixture
def small_tasks(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose session targets about 500 trips per shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return Warehouse(session, str(tmp_path / "warehouse"))


def test_skewed_raw_date_is_split_without_extra_count_scan(
    spark, tmp_path, small_tasks
):
    rows = [
        row
        for hour in range(24)
        for row in make_trips(200, str(datetime(2024, 1, 7, hour)))
    ]
    small_tasks[RAW].append(make_raw_df(small_tasks.spark, rows))
    assert count_rows_read(
        spark, tmp_path / "log", lambda: build.build_staging(small_tasks)
    ) == len(rows)
    assert len(small_tasks[STAGED].read().inputFiles()) >= 4


def test_hour_exceeding_partition_size_is_scanned_for_hot_keys(
    spark, tmp_path, small_tasks
):
    rows = make_trips(100) + [
        trip(zones=(None, 20), total=total) for total in range(1, 2000)
    ]
    small_tasks[RAW].append(make_raw_df(small_tasks.spark, rows))
    # Three scans: one to count keys, one for the hot key and one for the remaining trips.
    assert count_rows_read(
        spark, tmp_path / "log", lambda: build.build_staging(small_tasks)
    ) == 3 * len(rows)
    assert_same_rows(
        small_tasks[STAGED].read().drop("loaded_at"),
        make_staged_df(spark, rows).drop("loaded_at"),
    )


def test_staging_handles_raw_partitions_without_row_count_stats(spark, warehouse):
    raw_table = warehouse[RAW]
    raw_table.append(make_raw_df(spark, EDGE_CASE_ROWS))
    raw_table.publish(replace(raw_table.version(), number=2, noted_counts={}))
    raw_table.append(make_raw_df(spark, [trip()]))
    assert raw_table.version().date_counts() is None
    build.build_staging(warehouse)
    assert_same_rows(
        warehouse[STAGED].read().drop("loaded_at"),
        make_staged_df(spark, [*EDGE_CASE_ROWS, trip()]).drop("loaded_at"),
    )
