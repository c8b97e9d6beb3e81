"""Check that loads stream rows to their monthly partition files, so task memory does not grow with row count."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    write_landing_file,
    make_edge_case_rows,
    make_raw_df,
    trip,
)
from tests.task_memory import measure_peak_write_memory
from tripmarts.plans.warehouse import RAW
from tripmarts.sources.deliveries import month_range, read_folder
from tripmarts.streaming.landing import LandingZone
from tripmarts.streaming.tables import stream_raw_load


@pytest.fixture
def landing(tmp_path) -> str:
    """Create a landing directory with two files. The second interleaves several file months, including null."""
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "first.parquet", make_edge_case_rows())
    write_landing_file(
        landing_dir,
        "second.parquet",
        [trip(file_month=month) for month in (MARCH, None, JANUARY, FEBRUARY)] * 50,
    )
    return str(landing_dir)


def test_streaming_load_does_not_buffer_rows(spark, tmp_path, warehouse, landing):
    def drain_and_restart() -> None:
        stream_raw_load(LandingZone(landing), warehouse).awaitTermination()
        write_landing_file(tmp_path / "landing", "third.parquet", make_edge_case_rows())
        stream_raw_load(LandingZone(landing), warehouse).awaitTermination()

    assert measure_peak_write_memory(spark, tmp_path / "log", drain_and_restart) == 0
    assert_same_rows(warehouse[RAW].read(), read_folder(spark, landing))


def test_writes_all_rows_when_partitions_exceed_max_concurrent_writers(
    spark, warehouse
):
    months = month_range(date(2021, 1, 1), MARCH)
    raw_df = make_raw_df(
        spark, [trip(file_month=month) for month in months] * 3
    ).coalesce(1)
    warehouse[RAW].append(raw_df)
    assert_same_rows(
        warehouse[RAW].read_partitioned(),
        raw_df.withColumn("folder_date", raw_df.file_month),
    )
    assert len(warehouse[RAW].read().inputFiles()) == len(months)
