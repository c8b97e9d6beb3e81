"""Tests that builds, incremental refreshes and reissues produce the same tables as a full rebuild."""

import re
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.failures import SimulatedCrash, killed_before_publishing
from tests.rows import (
    FEBRUARY,
    MARCH,
    make_edge_case_rows,
    make_raw_df,
    make_trips,
    make_staged_df,
    trip,
    values,
)
from tripmarts.operators import joins
from tripmarts.operators.changes import label_merge_actions
from tripmarts.plans import build, merge, refresh, serve
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.schema import STAGED_COLUMNS
from tripmarts.sources import tables
from tripmarts.sources.tables import MissingTableError

UNCHANGED_DATE = date(2024, 1, 3)
DUPLICATE_TRIP = trip("2024-01-31 23:00:00")
HISTORY = [
    *make_trips(2, "2024-01-03 08:00:00", zones=(1, 2)),
    trip(total=15),
    trip(fare=20, total=25),
    DUPLICATE_TRIP,
    DUPLICATE_TRIP | {"file_month": FEBRUARY, "total_amount": 14.0},
    trip("2024-02-02 09:00:00", zones=(None, 3), file_month=FEBRUARY),
    trip("2003-01-01 00:00:00", zones=(8, 9), file_month=FEBRUARY),
]
NEXT_FILE = [
    trip(total=12, file_month=MARCH),
    trip(fare=20, total=26, file_month=MARCH),
    *make_trips(3, "2024-03-01 10:00:00", zones=(2, 1), file_month=MARCH),
    trip("2023-12-30 10:00:00", file_month=MARCH),
    trip("2024-01-03 10:00:00", fare=0, file_month=MARCH),
]


@pytest.fixture
def built(spark, warehouse) -> Warehouse:
    warehouse[RAW].append(make_raw_df(spark, HISTORY))
    build.build_all(warehouse)
    return warehouse


def assert_built_from(warehouse: Warehouse, rows: list[dict]) -> None:
    expected_df = make_staged_df(warehouse.spark, rows)
    assert_same_rows(
        warehouse[STAGED].read().drop("loaded_at"), expected_df.drop("loaded_at")
    )
    for name, build_mart in build.MARTS.items():
        assert_same_rows(warehouse[name].read(), build_mart(warehouse[STAGED].read()))


def get_table_versions(warehouse: Warehouse) -> list[int]:
    return [warehouse[name].version().number for name in (STAGED, *build.MARTS)]


def test_built_tables_support_sql_checks_dashboard_and_lookups(spark, built):
    assert values(spark.sql("SELECT sum(trip_count) FROM hourly_demand")) == [7]
    assert values(serve.check_tables(built), "passed") == [True] * 20

    dashboard = serve.read_dashboard(built)
    assert values(dashboard.daily_preview, "trip_date")[0] == date(2024, 2, 2)
    assert values(dashboard.route_chart, "route")[0] == "Zone 10 → Zone 20"

    result_df = serve.look_up_trips(built, date(2024, 1, 1), date(2024, 1, 7), zone=10)
    assert sorted(values(result_df, "fare_amount")) == [10, 20]
    assert len(result_df.inputFiles()) == 2 < len(built[STAGED].read().inputFiles())


def test_dashboard_error_lists_missing_marts(spark, warehouse):
    build.write_marts(
        make_staged_df(spark, [trip()]),
        warehouse,
        ["daily_trip_summary", "hourly_demand"],
    )
    with pytest.raises(MissingTableError, match="needs top_routes, payment_analysis"):
        serve.read_dashboard(warehouse)


def test_crashed_rebuild_keeps_tables_readable_and_resumes_stale_tables(spark, built):
    built[RAW].append(make_raw_df(spark, NEXT_FILE))
    with pytest.raises(SimulatedCrash), killed_before_publishing(
        "payment_analysis", version=2
    ):
        build.rebuild_stale_tables(built)
    assert sum(values(built["hourly_demand"].read(), "trip_count")) == 11
    assert sum(values(built["payment_analysis"].read(), "trip_count")) == 7

    restarted = Warehouse(spark, built.root)
    assert build.rebuild_stale_tables(restarted) == [
        "payment_analysis",
        "top_routes",
        "location_rankings",
    ]
    assert build.rebuild_stale_tables(restarted) == []
    assert_built_from(restarted, HISTORY + NEXT_FILE)


def test_merge_updates_only_from_higher_priority_records_and_is_idempotent(
    spark, warehouse
):
    build.build_staging(warehouse, make_raw_df(spark, HISTORY))
    before_df = warehouse[STAGED].read()
    affected_dates = merge.merge_trips(warehouse[STAGED], make_raw_df(spark, NEXT_FILE))
    after_df = warehouse[STAGED].read()
    assert affected_dates == {date(2023, 12, 30), date(2024, 1, 7), date(2024, 3, 1)}
    assert sorted(values(label_merge_actions(before_df, after_df), "action")) == [
        "inserted"
    ] * 4 + ["kept"] * 6 + ["updated"]

    merge.merge_trips(warehouse[STAGED], make_raw_df(spark, NEXT_FILE))
    assert_same_rows(warehouse[STAGED].read(), after_df)


def test_merge_rewrites_partition_only_when_existing_trip_is_updated(spark, warehouse):
    staged_table = warehouse[STAGED]
    merge.merge_trips(staged_table, make_raw_df(spark, HISTORY))
    previous_version = staged_table.version()
    late_trip = trip("2024-01-03 12:00:00")
    duplicate = DUPLICATE_TRIP
    correction = trip(total=12)
    merge.merge_trips(
        staged_table, make_raw_df(spark, [late_trip, duplicate, correction])
    )

    assert staged_table.changed_periods(previous_version, staged_table.version()) == {
        UNCHANGED_DATE,
        date(2024, 1, 7),
    }
    assert staged_table.rewritten_periods(previous_version, staged_table.version()) == {
        date(2024, 1, 7)
    }
    assert sorted(
        values(merge.read_merge_actions(staged_table, previous_version), "action")
    ) == ["inserted"] + ["kept"] * 6 + ["updated"]


@pytest.mark.parametrize(
    "needs, broadcast_rows", [(STAGED_COLUMNS, 0), (["total_amount"], 1000), ([], 1000)]
)
def test_merging_edge_case_rows_matches_full_staging(
    spark, warehouse, monkeypatch, needs, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    history = [
        row | {"total_amount": 99.0} for row in make_edge_case_rows()[::2]
    ] + make_edge_case_rows()[::3]
    build.build_staging(warehouse, make_raw_df(spark, history), needs)
    merge.merge_trips(warehouse[STAGED], make_raw_df(spark, make_edge_case_rows()))
    merged_df = warehouse[STAGED].read().drop("loaded_at")
    assert_same_rows(
        merged_df,
        make_staged_df(spark, history + make_edge_case_rows()).select(
            *merged_df.columns
        ),
    )


def test_merge_compacts_fragmented_partition(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", 2)
    folder_counts = []
    for row in make_trips(3):
        merge.merge_trips(warehouse[STAGED], make_raw_df(spark, [row]))
        folder_counts.append(len(warehouse[STAGED].version().folders))
    assert folder_counts == [1, 2, 1]
    assert warehouse[STAGED].read().count() == 3


def test_refresh_skips_unchanged_dates_and_recovers_from_crash(spark, built):
    unchanged_files = built[STAGED].read([UNCHANGED_DATE]).inputFiles()
    february_files = built["daily_trip_summary"].read([FEBRUARY]).inputFiles()
    built[RAW].append(make_raw_df(spark, NEXT_FILE[:3]))
    with pytest.raises(SimulatedCrash), killed_before_publishing(
        "daily_trip_summary", version=2
    ):
        refresh.refresh(built)
    built[RAW].append(make_raw_df(spark, NEXT_FILE[3:]))
    refresh.refresh(built)

    assert_built_from(built, HISTORY + NEXT_FILE)
    assert built[STAGED].read([UNCHANGED_DATE]).inputFiles() == unchanged_files
    assert built["daily_trip_summary"].read([FEBRUARY]).inputFiles() == february_files
    previous_versions = get_table_versions(built)
    refresh.refresh(built)
    assert get_table_versions(built) == previous_versions


def test_reissue_deletes_dates_and_falls_back_to_duplicates_in_other_files(
    spark, built
):
    reissued_rows = [
        trip("2024-02-02 09:00:00", zones=(None, 3), total=99, file_month=FEBRUARY)
    ]
    expected = [row for row in HISTORY if row["file_month"] != FEBRUARY] + reissued_rows
    with pytest.raises(SimulatedCrash), killed_before_publishing(STAGED, version=2):
        refresh.replace_reissued_months(built, make_raw_df(spark, reissued_rows))
    refresh.replace_reissued_months(built, make_raw_df(spark, reissued_rows))

    assert_same_rows(built[RAW].read(), make_raw_df(spark, expected))
    assert_built_from(built, expected)
    assert (
        min(values(built["daily_trip_summary"].read(), "trip_date")) == UNCHANGED_DATE
    )


def test_reissue_requires_file_month(spark, warehouse):
    with pytest.raises(ValueError, match="file_month"):
        refresh.replace_reissued_months(
            warehouse, make_raw_df(spark, [trip(file_month=None)])
        )


@pytest.mark.parametrize(
    "view, folder, rows",
    [
        (STAGED, "2024-01-07", 2),
        ("daily_trip_summary", FEBRUARY, 1),
        ("hourly_demand", MARCH, 1),
    ],
)
def test_view_lookup_prunes_partitions(spark, built, view, folder, rows):
    built[RAW].append(make_raw_df(spark, NEXT_FILE))
    refresh.refresh_staging(built)
    refresh.refresh_marts(built, {view} - {STAGED})
    built.register_views(view)
    result_df = spark.sql(f"SELECT * FROM {view} WHERE folder_date = '{folder}'")
    assert len(result_df.collect()) == rows
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value()
        == 1
        < len(spark.table(view).inputFiles())
    )
    built.register_views(view, months=[MARCH])
    assert len(spark.table(view).inputFiles()) == 1


def test_reissue_reads_only_raw_partitions_with_affected_dates(
    spark, warehouse, monkeypatch
):
    def make_delivery(month: int, *extra_pickups: str) -> list[dict]:
        pickups = (
            f"2024-{month:02d}-15 08:00:00",
            f"2003-01-{month:02d}",
            f"2090-01-{month:02d}",
            *extra_pickups,
        )
        return [trip(pickup, file_month=date(2024, month, 1)) for pickup in pickups]

    rows_by_month = {month: make_delivery(month) for month in range(1, 13)} | {
        9: make_delivery(9, "2024-06-15 09:00:00")
    }
    warehouse[RAW].append(make_raw_df(spark, sum(rows_by_month.values(), [])))
    build.build_staging(warehouse)
    input_dfs = []
    original_trips_by_date = refresh.trips_by_date
    monkeypatch.setattr(
        refresh,
        "trips_by_date",
        lambda raw_df: input_dfs.append(raw_df) or original_trips_by_date(raw_df),
    )
    rows_by_month[6] = rows_by_month[6][1:]
    refresh.replace_reissued_months(warehouse, make_raw_df(spark, rows_by_month[6]))

    assert set(
        re.findall(r"folder_date=2024-(..)", str(input_dfs[0].inputFiles()))
    ) == {"06", "09"}
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(tpep_pickup"
        in input_dfs[0]._jdf.queryExecution().toString()
    )
    assert_built_from(warehouse, sum(rows_by_month.values(), []))
