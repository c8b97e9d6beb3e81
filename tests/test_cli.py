"""End-to-end CLI tests for the monthly workflow."""

import pytest

from tests.rows import write_landing_file, make_raw_table, make_trips, values
from tripmarts.cli import main
from tripmarts.plans.warehouse import RAW


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_cli


def make_source_table(rows: list[dict]):
    return make_raw_table(rows).drop_columns("file_month")


def test_missing_table_is_reported_without_traceback(warehouse, run, caplog):
    run("dashboard", warehouse.root, status=2)
    assert "Build the marts first" in caplog.text


def test_streams_and_queries_run_by_name(spark, tmp_path, warehouse, odd_dir, run):
    write_landing_file(tmp_path / "landing", "first.parquet", make_trips(2))
    run("stream", tmp_path / "landing", warehouse.root, "raw-load")
    assert warehouse[RAW].read().count() == 2
    run("query", odd_dir, "staging_rule_impact", "--output", tmp_path / "impact")
    assert spark.read.parquet(str(tmp_path / "impact")).count() == 7


def test_exports_full_results_closes_days_and_lists_expired_partitions(
    spark, tmp_path, warehouse, run
):
    write_landing_file(tmp_path / "landing", "first.parquet", make_trips(150))
    run(
        "stream",
        tmp_path / "landing",
        warehouse.root,
        "closed-days",
        "--first-month",
        "2023-12",
    )
    run(
        "sql",
        warehouse.root,
        "SELECT * FROM seen_for_closed_days",
        "--output",
        tmp_path / "seen",
    )
    assert spark.read.parquet(str(tmp_path / "seen")).count() == 150
    run("close-days", warehouse.root)
    assert values(warehouse["closed_days"].read(), "trip_count") == [150]
    assert "folder_date=2024-01-07" in run(
        "expired", warehouse.root, "--versions-kept", 1
    )
