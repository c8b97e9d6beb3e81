"""Conform trip files with different layouts to one schema, preserving all rows and values."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, unix_micros
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from tripmarts.functions.clock import from_micros
from tripmarts.functions.columns import quote_identifier
from tripmarts.schema import RAW_SCHEMA


def _cast_field(field: StructField, target_type: DataType) -> Column:
    value = col(field.name)
    if field.dataType == TimestampType():
        # A plain cast would interpret the timestamp in the session time zone.
        value = from_micros(unix_micros(value))
    elif (
        isinstance(field.dataType, FloatType | DoubleType)
        and target_type != DoubleType()
    ):
        value = nanvl(value, lit(None))
    return value.cast(target_type)


def align_columns(rows: DataFrame) -> DataFrame:
    """Align column names, types and order with the raw schema.

    Names match case-insensitively. Missing columns are filled with null, and extra columns are appended.
    Time-zone-aware timestamps, such as INT96, are read as UTC. NaN becomes null in code columns but is
    preserved in measures, so that filters on the result can still be pushed down to the Parquet scan.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    if len(source_fields) < len(rows.columns):
        raise ValueError(f"Some column names differ only in case: {rows.columns}")
    columns = []
    for target in RAW_SCHEMA:
        field = source_fields.pop(target.name, None)
        if field == target:
            columns.append(target.name)
        else:
            value = (
                _cast_field(field, target.dataType)
                if field
                else lit(None).cast(target.dataType)
            )
            columns.append(value.alias(target.name))
    extra_columns = [
        col(quote_identifier(field.name)).alias(name)
        for name, field in source_fields.items()
    ]
    return rows.select(*columns, *extra_columns)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark orders NaN above every number."""
    float_columns = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    return rows.withColumns(
        {name: nanvl(quote_identifier(name), lit(None)) for name in float_columns}
    )


def conform(rows: DataFrame) -> DataFrame:
    """Align source rows with the raw table schema and replace NaN with null."""
    return nan_to_null(align_columns(rows))


def combine_single_rows(single_row_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    batches = list(batches)
    types_by_column = defaultdict(set)
    for batch in batches:
        for field in batch.schema:
            types_by_column[field.name].add(field.dataType)
    # Spark widens numeric types automatically, but would try to parse strings unioned with another type.
    mixed_columns = [
        name
        for name, types in types_by_column.items()
        if len(types) > 1 and StringType() in types
    ]
    for name in mixed_columns:
        as_string = col(quote_identifier(name)).cast("string")
        batches = [
            batch.withColumn(name, as_string) if name in batch.columns else batch
            for batch in batches
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
