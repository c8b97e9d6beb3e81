"""Tests for ingestion: fetching source files, reading them and aligning their schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    write_landing_file,
    make_edge_case_rows,
    make_raw_df,
    make_raw_table,
    trip,
    values,
)
from tripmarts.operators import profiling
from tripmarts.operators.conform import align_columns
from tripmarts.operators.staging import stage_trips
from tripmarts.sources import deliveries
from tripmarts.sources.files import SharedPath


def list_relative_paths(directory) -> set:
    return {path.relative_to(directory) for path in directory.rglob("*")}


def test_fetch_skips_missing_months_is_idempotent_and_replaces_stale_files(
    spark, tmp_path
):
    source_dir = tmp_path / "origin"
    landing_dir = tmp_path / "new" / "landing"
    write_landing_file(
        source_dir, "yellow_tripdata_2024-01.parquet", make_edge_case_rows()
    )
    write_landing_file(
        source_dir / "yellow_tripdata_2024-03.parquet", "part.parquet", [trip()]
    )
    write_landing_file(source_dir, "yellow_tripdata_2024-04.parquet", [trip()])

    def fetch() -> list:
        return values(
            deliveries.fetch_months(
                spark, str(source_dir), str(landing_dir), [JANUARY, FEBRUARY, MARCH]
            )
        )

    report = fetch()
    assert report == [
        (
            JANUARY,
            "fetched",
            "yellow_tripdata_2024_01.parquet",
            len(make_edge_case_rows()),
        ),
        (FEBRUARY, "missing", None, 0),
        (MARCH, "fetched", "yellow_tripdata_2024_03.parquet", 1),
    ]
    assert len(list(landing_dir.iterdir())) == 2
    assert_same_rows(
        spark.read.parquet(str(landing_dir / report[0][2])),
        make_raw_df(spark, make_edge_case_rows()),
    )

    initial_paths = list_relative_paths(landing_dir)
    assert fetch() == report
    assert list_relative_paths(landing_dir) == initial_paths

    write_landing_file(source_dir, "yellow_tripdata_2024-01.parquet", [trip(), trip()])
    assert fetch()[0][-1] == 2
    assert deliveries.read_folder(spark, str(landing_dir)).count() == 3


def test_read_months_accepts_both_filename_formats(spark, tmp_path, caplog):
    write_landing_file(tmp_path, "yellow_tripdata_2024-01.parquet", [trip()])
    write_landing_file(tmp_path, "yellow_tripdata_2024_03.parquet", [trip(), trip()])
    assert (
        deliveries.read_months(
            spark, str(tmp_path), deliveries.month_range(JANUARY, MARCH)
        ).count()
        == 3
    )
    assert "2024-02" in caplog.text
    assert deliveries.read_months(spark, str(tmp_path), [APRIL]).isEmpty()
    with pytest.raises(FileNotFoundError):
        deliveries.read_folder(spark, str(tmp_path / "absent"))


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="only in case"):
        align_columns(
            spark.range(1).selectExpr("id AS airport_fee", "id AS Airport_fee")
        )


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema(
            field.with_type(types.get(field.name, field.type)) for field in table.schema
        )
    )


@pytest.mark.parametrize("ansi, zone", [(True, "UTC"), (False, "America/New_York")])
def test_trips_are_read_identically_across_parquet_encodings(
    spark, tmp_path, ansi, zone
):
    rows = [
        trip(at, payment_type=None)
        for at in ("2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.5")
    ]
    base_table = make_raw_table(rows)
    ts_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    source_dir = tmp_path / "origin"
    landing_dir = tmp_path / "landing"
    nanos_table = cast_columns(
        base_table, **dict.fromkeys(ts_columns, pa.timestamp("ns"))
    )
    pickup_nanos = pa.array(
        [ts.value + 999 for ts in nanos_table[ts_columns[0]]], pa.timestamp("ns")
    )
    write_landing_file(
        source_dir,
        "yellow_tripdata_2024-01.parquet",
        nanos_table.set_column(1, ts_columns[0], pickup_nanos),
    )
    utc_table = cast_columns(
        base_table, **dict.fromkeys(ts_columns, pa.timestamp("us", "UTC"))
    )
    write_landing_file(source_dir, "yellow_tripdata_2024-02.parquet", utc_table)
    write_landing_file(
        source_dir,
        "yellow_tripdata_2024-03.parquet",
        base_table.set_column(9, "payment_type", pa.array([NAN, NAN])),
    )
    pq.write_table(
        base_table,
        source_dir / "yellow_tripdata_2024-04.parquet",
        use_deprecated_int96_timestamps=True,
    )

    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", zone)
    deliveries.fetch_months(
        session, str(source_dir), str(landing_dir), [JANUARY, FEBRUARY, MARCH, APRIL]
    )
    for directory in (source_dir, landing_dir):
        assert_same_rows(
            deliveries.read_folder(session, str(directory)).drop("source_file"),
            make_raw_table(rows * 4),
        )
    aligned_df = deliveries.align_deliveries(
        session, deliveries.list_deliveries(session, str(source_dir))
    )
    assert_same_rows(
        stage_trips(aligned_df).select("trip_id"),
        stage_trips(make_raw_df(spark, rows)).select("trip_id"),
    )


def test_schema_drift_reports_stored_nullability(spark, tmp_path):
    schema = pa.schema(
        [pa.field("Month", pa.date32(), nullable=False), pa.field("note", pa.string())]
    )
    write_landing_file(
        tmp_path / "strict.parquet",
        "part.parquet",
        pa.table([[JANUARY], ["x"]], schema=schema),
    )
    stored_schema = deliveries.read_stored_schema(
        SharedPath(spark, str(tmp_path / "strict.parquet"))
    )
    expected_schema = (
        StructType().add("month", "date").add("note", "long").add("fare", "double")
    )
    assert values(
        profiling.schema_drift(spark, {"strict": stored_schema}, expected_schema)
    ) == [
        ("strict", "Month", 1, "date", "NO", "same"),
        ("strict", "note", 2, "string", "YES", "retyped"),
        ("strict", "fare", None, None, None, "missing"),
    ]
