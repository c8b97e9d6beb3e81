"""Tests for reads of versioned tables during and after each kind of write."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.rows import values
from tripmarts.sources.files import SharedPath
from tripmarts.sources.tables import (
    PartitionLayout,
    MissingTableError,
    Table,
    TableVersion,
)

JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)


def days(spark, *rows):
    table = pa.table(
        {
            "day": pa.array([day for day, _ in rows], pa.date32()),
            "n": [n for _, n in rows],
        }
    )
    return spark.createDataFrame(table)


@pytest.fixture(params=["day", "month"])
def table(request, spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "table"),
        PartitionLayout("day", request.param, ("day", "n")),
    )
    table.replace(days(spark, (JAN_2, 2), (JAN_1, 1), (FEB_1, 3)))
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(MissingTableError, match="absent has not been built"):
        table.read()


def test_replace_dates_preserves_other_rows_and_partitions(spark, table):
    february_files = table.read([FEB_1]).inputFiles()
    table.replace_dates(days(spark, (JAN_1, 10), (JAN_1, 11)), [JAN_1])
    assert sorted(values(table.read(), "n")) == [2, 3, 10, 11]
    assert table.read([FEB_1]).inputFiles() == february_files


def test_replace_dates_with_empty_input_deletes_date(table):
    previous_version = table.version()
    table.replace_dates(table.read().limit(0), [FEB_1])
    assert sorted(values(table.read(), "n")) == [1, 2]
    assert table.changed_periods(previous_version, table.version()) == {FEB_1}


def test_read_by_date_prunes_partitions(table):
    assert values(table.read([JAN_2]), "n") == [2]
    assert len(table.read([JAN_2]).inputFiles()) == 1
    assert table.read([]).dtypes == table.read().dtypes


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(
        lit(JAN_1).alias("day"), expr("if(id = 3, raise_error('lost'), id) AS n")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, note="never")
    assert sorted(values(table.read(), "n")) == [1, 2, 3]
    assert table.version().notes == {}


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") * 10))
    assert sorted(values(snapshot_df, "n")) == [1, 2, 3]
    assert sorted(values(table.read(), "n")) == [10, 20, 30]


def test_append_supports_schema_evolution_and_null_dates(spark, table):
    table.append(days(spark, (None, 4.5)).withColumn("odd name", lit("x")), first=1)
    table.append(days(spark, (JAN_1, 1)), second=2)
    assert sorted(values(table.read(), "n", "odd name")) == [
        (1, None),
        (1, None),
        (2, None),
        (3, None),
        (4.5, "x"),
    ]
    assert table.version().notes == {"first": 1, "second": 2}


def test_publishing_existing_version_raises(table):
    with pytest.raises(FileExistsError):
        table.publish(TableVersion(number=1))


def test_files_are_sorted_for_lookups(spark, table):
    table.replace(
        spark.range(500).select(
            lit(JAN_1).alias("day"), (col("id") * 37 % 500).alias("n")
        )
    )
    (file,) = table.read().inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).read()["n"].to_pylist() == list(
        range(500)
    )


def test_unused_folders_are_listed_but_not_removed(spark, table):
    (old_file,) = table.read([FEB_1]).inputFiles()
    table.replace_dates(days(spark, (FEB_1, 30)), [FEB_1])
    assert table.unused_folders(versions_kept=2) == []
    (unused_folder,) = table.unused_folders(versions_kept=1)
    assert unused_folder in old_file and Path(unused_folder).exists()


def test_latest_version_lookup_makes_few_storage_calls(spark, table, monkeypatch):
    versions_dir = Path(str(table.path), "_versions")
    first_manifest = json.loads((versions_dir / "000000001.json").read_text())
    for number in range(2, 10_001):
        (versions_dir / f"{number:09d}.json").write_text(
            json.dumps(first_manifest | {"number": number})
        )
    exists_calls = []
    original_exists = SharedPath.exists
    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda path: exists_calls.append(path.name) or original_exists(path),
    )

    reopened = Table(spark, str(table.path), table.layout)
    assert reopened.version().number == 10_000 and len(exists_calls) <= 28
    exists_calls.clear()
    reopened.append(days(spark, (JAN_1, 4)))
    assert (
        reopened.version().number == 10_001
        and len(exists_calls) <= 6
        and "_versions" not in exists_calls
    )
