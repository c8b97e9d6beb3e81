"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import TABLES
from tests.rows import make_edge_case_rows, make_raw_table
from tripmarts.plans.warehouse import Warehouse
from tripmarts.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def _inject_duplicates_and_nulls(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Duplicate 10% of the trips and set about 2% of the values in each nullable column to null."""
    if "file_month" in table.column_names:
        table = pa.concat_tables(
            [table, table.take(rng.integers(len(table), size=len(table) // 10))]
        )
    columns = [
        (
            column
            if name in ("file_month", "locationid")
            else pc.if_else(rng.random(len(table)) < 0.02, None, column)
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return pa.table(columns, names=table.column_names)


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 tables with added nulls, duplicates and synthetic edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = _inject_duplicates_and_nulls(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet"), rng
        )
        if name == "raw_taxi_trips":
            table = pa.concat_tables(
                [table, make_raw_table(make_edge_case_rows()).cast(table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of empty tables with the input schemas."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
