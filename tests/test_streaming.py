"""Tests that streaming jobs match batch results regardless of arrival order or crashes."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.failures import killed_before_publishing
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    write_landing_file,
    make_edge_case_rows,
    make_raw_df,
    make_raw_table,
    make_reversal,
    make_trips,
    make_staged_df,
    trip,
    values,
)
from tripmarts.operators import marts, staging
from tripmarts.operators.conform import conform
from tripmarts.plans import build
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.schema import RAW_SCHEMA, RAW_TRIP_KEY
from tripmarts.sources.deliveries import list_deliveries, read_folder
from tripmarts.streaming import closed_days, monitor, tables
from tripmarts.streaming.landing import LandingZone, append_idempotent, read_new_rows

# A far-future row arrives first, followed by a correction, a lower-priority duplicate and a very late trip.
FIRST_BATCH = [
    trip("2090-01-01 00:00:00"),
    trip(total=15, tip=2),
    trip(fare=20, total=25),
]
SECOND_BATCH = [
    trip(total=12, tip=None),
    trip(fare=20, total=30),
    trip("2003-01-01 00:00:00"),
    trip(fare=0),
]


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a helper that writes each batch to a landing file, then runs a job from saved state to completion."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batches_and_run(job, *batches) -> None:
        for batch in batches:
            write_landing_file(
                landing_dir, f"{len(list(landing_dir.iterdir()))}.parquet", batch
            )
        job(
            LandingZone(str(landing_dir), files_per_batch=1),
            Warehouse(spark, warehouse.root),
        ).awaitTermination()

    return write_batches_and_run


def run_batch_with_crash(feed, job, batch, table_name: str, version: int) -> None:
    with pytest.raises(StreamingQueryException), killed_before_publishing(
        table_name, version
    ):
        feed(job, batch)


def test_raw_rows_are_loaded_exactly_once(spark, warehouse, feed):
    feed(tables.stream_raw_load, make_edge_case_rows(), FIRST_BATCH)
    run_batch_with_crash(feed, tables.stream_raw_load, FIRST_BATCH, RAW, version=3)
    feed(tables.stream_raw_load, SECOND_BATCH)
    loaded_df = warehouse[RAW].read().drop("source_file")
    assert_same_rows(
        loaded_df,
        conform(
            make_raw_df(spark, make_edge_case_rows() + FIRST_BATCH * 2 + SECOND_BATCH)
        ),
    )


def test_file_month_is_parsed_from_file_name(tmp_path, warehouse):
    source_table = (
        make_raw_table([trip()])
        .drop_columns("file_month")
        .rename_columns({"pulocationid": "PULocationID"})
    )
    write_landing_file(
        tmp_path / "landing", "yellow_tripdata_2024_02.parquet", source_table
    )
    write_landing_file(
        tmp_path / "landing" / "yellow_tripdata_2024-03.parquet",
        "part-0.parquet",
        source_table,
    )
    write_landing_file(tmp_path / "landing", "undated.parquet", source_table)
    write_landing_file(
        tmp_path / "landing" / "archive", "ignored.parquet", source_table
    )
    tables.stream_raw_load(
        LandingZone(str(tmp_path / "landing")), warehouse
    ).awaitTermination()
    loaded_df = warehouse[RAW].read().orderBy("file_month")
    assert values(loaded_df, "file_month", "pulocationid") == [
        (None, 10),
        (FEBRUARY, 10),
        (MARCH, 10),
    ]


def test_append_idempotent_skips_loaded_deliveries(spark, tmp_path, warehouse):
    for name in ("a.parquet", "b.parquet"):
        write_landing_file(tmp_path, name, [trip()])
    first, second = list_deliveries(spark, str(tmp_path))
    for batch in ([first], [first], [first, second], [second]):
        append_idempotent(warehouse["late_rows"], batch, conform)
    assert warehouse["late_rows"].read().count() == 2


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (tables.stream_raw_load, RAW, "count(*)"),
        (monitor.stream_quality_monitor, "vendor_quality", "sum(raw_rows)"),
    ],
)
def test_checkpoint_reset_does_not_lose_or_duplicate_rows(
    warehouse, feed, monkeypatch, job, table, rows
):
    feed(job, FIRST_BATCH)
    original_start = LandingZone.start
    monkeypatch.setattr(
        LandingZone,
        "start",
        lambda landing, wh, _, batch_fn: original_start(landing, wh, "anew", batch_fn),
    )
    feed(job, SECOND_BATCH)
    assert values(warehouse[table].read().selectExpr(rows)) == [
        len(FIRST_BATCH + SECOND_BATCH)
    ]


def test_stream_warehouse_handles_schema_drift(spark, tmp_path, warehouse, feed):
    old = make_raw_table(FIRST_BATCH).drop_columns("airport_fee")
    new = make_raw_table(SECOND_BATCH)
    old = old.set_column(9, "payment_type", old["payment_type"].cast(pa.int32()))
    new = new.set_column(3, "passenger_count", new["passenger_count"].cast(pa.int64()))
    feed(tables.stream_warehouse, old)
    run_batch_with_crash(
        feed,
        tables.stream_warehouse,
        new.append_column("note", pa.array("abcd")),
        "hourly_demand",
        version=2,
    )
    feed(tables.stream_warehouse, make_trips(3))

    trips_df = staging.stage_trips(read_folder(spark, str(tmp_path / "landing")))
    assert set(values(warehouse[RAW].read(), "note")) == {None, *"abcd"}
    assert_same_rows(
        warehouse[STAGED].read().drop("loaded_at"), trips_df.drop("loaded_at")
    )
    for name, build_mart in build.MARTS.items():
        assert_same_rows(warehouse[name].read(), build_mart(trips_df))


@pytest.mark.parametrize(
    "batches", [(FIRST_BATCH, SECOND_BATCH), (SECOND_BATCH, FIRST_BATCH)]
)
def test_staged_trips_are_independent_of_arrival_order(spark, warehouse, feed, batches):
    for batch in batches:
        feed(tables.stream_staged_trips, batch)
    assert_same_rows(
        warehouse[STAGED].read().drop("loaded_at"),
        make_staged_df(spark, FIRST_BATCH + SECOND_BATCH).drop("loaded_at"),
    )


def test_hourly_demand_applies_corrections_after_crash_between_commits(
    spark, warehouse, feed
):
    feed(tables.stream_hourly_demand, FIRST_BATCH)
    assert_same_rows(
        warehouse["live_hourly_demand"].read(),
        marts.hourly_demand(make_staged_df(spark, FIRST_BATCH)),
    )
    run_batch_with_crash(
        feed, tables.stream_hourly_demand, SECOND_BATCH, "live_hourly_demand", version=2
    )
    feed(tables.stream_hourly_demand, [trip(fare=0)])
    assert_same_rows(
        warehouse["live_hourly_demand"].read(),
        marts.hourly_demand(make_staged_df(spark, FIRST_BATCH + SECOND_BATCH)),
    )


def test_correction_can_remove_zone_from_top_zones(warehouse, feed):
    feed(
        tables.stream_top_zones,
        [trip(zones=(zone, 1), total=100 - zone) for zone in range(1, 12)],
    )
    feed(tables.stream_top_zones, [trip(zones=(1, 1), total=5)])
    top_zones_df = warehouse["top_zones"].read().orderBy("revenue_rank")
    assert values(top_zones_df, "pickup_location_id") == list(range(2, 12))


def test_state_table_appends_until_compaction_threshold(warehouse, feed, monkeypatch):
    monkeypatch.setattr("tripmarts.sources.tables.CROWDED_FOLDERS", 3)
    state_table = warehouse["seen_for_top_zones"]
    feed(tables.stream_top_zones, [trip(total=15)], [trip(total=12)])
    assert sorted(values(state_table.read(), "total_amount")) == [12, 15]
    run_batch_with_crash(
        feed, tables.stream_top_zones, [trip(total=13)], "seen_for_top_zones", version=4
    )
    feed(tables.stream_top_zones)
    assert values(state_table.read(), "total_amount") == [12]
    assert values(warehouse["top_zones"].read(), "daily_trips", "daily_revenue") == [
        (1, 12)
    ]


def test_stream_prunes_columns_and_pushes_down_filters(
    spark, tmp_path, warehouse, capsys
):
    write_landing_file(tmp_path, "first.parquet", FIRST_BATCH)
    raw_df, _ = read_new_rows(
        warehouse["seen_for_top_zones"], list_deliveries(spark, str(tmp_path))
    )
    staging.valid_reports(raw_df, ["total_amount"]).explain()
    scan = capsys.readouterr().out.partition("FileScan parquet [")[2]
    scanned_columns = {
        name for name in RAW_SCHEMA.names if f"{name}#" in scan.partition("]")[0]
    }
    assert scanned_columns == {*RAW_TRIP_KEY, "total_amount"}
    assert "PushedFilters: [IsNotNull" in scan


def test_pickup_falls_in_four_sliding_windows_across_midnight(warehouse, feed):
    night_trip = trip("2024-01-08 00:15:00", passenger_count=2)
    feed(
        tables.stream_zone_demand,
        [night_trip],
        [night_trip, trip("2024-01-07 23:44:59")],
    )
    windows_df = tables.read_sliding_demand(warehouse).orderBy("window_start")
    assert values(windows_df, "passengers") == [1, 1, 1, 3, 2, 2, 2]
    assert values(windows_df)[3] == (
        datetime(2024, 1, 7, 23, 30),
        datetime(2024, 1, 8, 0, 30),
        10,
        2,
        3,
    )


def test_reversals_match_once_regardless_of_arrival_order(warehouse, feed):
    early = trip(fare=11, zones=(None, 2))
    late = trip(fare=12)
    invalid = trip(fare=13, total=0)
    feed(
        tables.stream_reversal_matches,
        [early, make_reversal(late), make_reversal(invalid)],
    )
    assert warehouse["reversed_trips"].read().isEmpty()
    run_batch_with_crash(
        feed,
        tables.stream_reversal_matches,
        [make_reversal(early), late, invalid],
        "reversed_trips",
        version=2,
    )
    feed(
        tables.stream_reversal_matches,
        [early, make_reversal(early), make_reversal(late)],
    )
    assert sorted(values(warehouse["reversed_trips"].read(), "fare_amount")) == [11, 12]


def test_quality_alert_fires_above_ten_percent_and_clears_at_threshold(warehouse, feed):
    feed(monitor.stream_quality_monitor, [trip(miles=0), *make_trips(8)])
    assert values(warehouse["vendor_quality"].read(), "raw_rows", "alert") == [
        (9, True)
    ]
    run_batch_with_crash(
        feed, monitor.stream_quality_monitor, [trip()], "vendor_quality", version=2
    )
    feed(monitor.stream_quality_monitor)
    assert values(
        warehouse["vendor_quality"].read(), "raw_rows", "invalid_pct", "alert"
    ) == [(10, 10, False)]


def test_closed_days_are_published_once_and_late_rows_tracked_separately(
    warehouse, feed
):
    def read_published_days() -> list:
        return sorted(values(warehouse["closed_days"].read()))

    job = closed_days.stream_closed_days
    late_trip = trip("2024-01-29 23:59:59", file_month=FEBRUARY)
    feed(
        job,
        [
            trip("2024-01-29 08:00:00"),
            trip("2024-01-30 08:00:00"),
            trip("2090-01-01 00:00:00"),
        ],
    )
    assert read_published_days() == []

    run_batch_with_crash(feed, job, [late_trip, late_trip], "closed_days", version=2)
    feed(job, [trip("2024-01-30 08:00:00", total=12, file_month=FEBRUARY)])
    assert read_published_days() == [(date(2024, 1, 29), 1, 15)]

    feed(job, [trip(fare=0, file_month=MARCH)])
    feed(job, [trip("2024-01-30 09:00:00", file_month=JANUARY)])
    for _ in range(2):
        closed_days.close_days(warehouse)
    assert sorted(values(closed_days.read_closed_days(warehouse))) == [
        (date(2024, 1, 29), 1, 15, 2),
        (date(2024, 1, 30), 1, 12, 1),
        (date(2090, 1, 1), 1, 15, 0),
    ]


def test_days_stay_open_while_earlier_month_is_unprocessed(warehouse, feed):
    feed(
        closed_days.stream_closed_days,
        [trip("2024-03-05", file_month=MARCH)],
        make_trips(3, "2024-01-10 08:00:00"),
    )
    assert values(closed_days.read_closed_days(warehouse)) == [
        (date(2024, 1, 10), 3, 45, 0)
    ]


def test_days_stay_open_until_missing_month_arrives(warehouse, feed):
    def start_job(landing, wh):
        return closed_days.stream_closed_days(landing, wh, first_month=JANUARY)

    feed(
        start_job,
        [trip(pickup) for pickup in ("2023-12-29", "2023-12-30", "2024-01-30")],
    )
    feed(
        start_job,
        [
            trip(pickup, fare=20, file_month=MARCH)
            for pickup in ("2024-01-29", "2024-01-30", "2024-03-30")
        ],
    )
    assert values(warehouse["closed_days"].read(), "trip_date") == [date(2023, 12, 30)]
    feed(start_job, [trip("2024-02-10", file_month=FEBRUARY)])
    assert sorted(values(closed_days.read_closed_days(warehouse))) == [
        (date(2023, 12, 29), 0, 0, 1),
        (date(2023, 12, 30), 1, 15, 0),
        (date(2024, 1, 29), 0, 0, 1),
        (date(2024, 1, 30), 2, 30, 0),
        (date(2024, 2, 10), 1, 15, 0),
    ]
