"""Compare Spark results with reference SQL run by DuckDB on the same Parquet tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_taxi_trips",
    "new_month_trips",
    "old_month_trips",
    "reissued_trips",
    "taxi_zones",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return "string" if "string" in str(data_type) else str(data_type)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first so that rounding errors cannot reorder rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    cast_fields = [
        (
            field.with_type(pa.int64())
            if _normalize_type_name(field.type) == "instant"
            else field
        )
        for field in table.schema
    ]
    return (
        table.cast(pa.schema(cast_fields))
        .sort_by([(field.name, "ascending") for field in sort_fields])
        .to_pandas()
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    schemas = [
        [(field.name, _normalize_type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def query_to_pandas(subquery: str, data_dir: str) -> pd.DataFrame:
    """Run a subquery in DuckDB and return its rows for brute-force checks that are independent of Spark."""
    return run_sql(f"FROM {subquery}", data_dir).to_pandas()
