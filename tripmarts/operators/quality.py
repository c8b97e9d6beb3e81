"""Column-level data quality checks, with functions to count or list their failures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tripmarts.functions.columns import or_zero
from tripmarts.operators.conform import nan_to_null, union_by_name


@dataclass(frozen=True)
class NotNull:
    """Check that reports one failure per row in which the column is null."""

    name: ClassVar[str] = "not_null"
    column: str

    def fails(self) -> Column:
        return col(self.column).isNull()

    def failing_value(self) -> Column:
        return lit(None)


@dataclass(frozen=True)
class AcceptedRange:
    """Check that reports one failure per row with a value outside the inclusive bounds. Nulls pass."""

    name: ClassVar[str] = "accepted_range"
    column: str
    lowest: float
    highest: float

    def fails(self) -> Column:
        return ~col(self.column).between(self.lowest, self.highest)

    def failing_value(self) -> Column:
        return col(self.column)


@dataclass(frozen=True)
class Unique:
    """Check that reports one failure per non-null value that occurs in more than one row."""

    name: ClassVar[str] = "unique"
    column: str


RowCheck = NotNull | AcceptedRange
Check = RowCheck | Unique

# The 20 data quality checks for the staging and mart tables.
DECLARED_CHECKS: Mapping[str, Sequence[Check]] = {
    "stg_taxi_trips": (
        Unique("trip_id"),
        NotNull("trip_id"),
        NotNull("pickup_datetime"),
        NotNull("dropoff_datetime"),
        NotNull("trip_duration_minutes"),
        NotNull("passenger_count"),
        NotNull("trip_distance"),
        NotNull("fare_amount"),
        NotNull("total_amount"),
        AcceptedRange("trip_distance", 0, 100),
        AcceptedRange("fare_amount", 0, 1000),
    ),
    "daily_trip_summary": (NotNull("trip_date"), NotNull("total_trips")),
    "hourly_demand": (
        NotNull("trip_date"),
        NotNull("hour_of_day"),
        AcceptedRange("hour_of_day", 0, 23),
        AcceptedRange("day_of_week", 0, 6),
    ),
    "top_routes": (
        NotNull("pickup_location_id"),
        NotNull("dropoff_location_id"),
        NotNull("trip_count"),
    ),
}

# The row-level staging checks, applied to the corresponding raw columns.
RAW_CHECKS: Sequence[RowCheck] = (
    NotNull("tpep_pickup_datetime"),
    NotNull("tpep_dropoff_datetime"),
    NotNull("passenger_count"),
    NotNull("trip_distance"),
    NotNull("fare_amount"),
    NotNull("total_amount"),
    AcceptedRange("trip_distance", 0, 100),
    AcceptedRange("fare_amount", 0, 1000),
)


def list_failures(
    df: DataFrame, checks: Sequence[RowCheck], include_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, along with ``include_cols``. NaN is treated as null."""
    failure_exprs = [
        when(
            check.fails(),
            struct(
                *_describe(check),
                check.failing_value().cast("double").alias("failing_value"),
            ),
        )
        for check in checks
    ]
    return (
        nan_to_null(df)
        .filter(coalesce(*failure_exprs).isNotNull())
        .select(inline(array(*failure_exprs)), *include_cols)
        .filter(col("check_name").isNotNull())
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicated non-null values and their counts."""
    return _value_counts(df, column).filter(_is_duplicate(column))


def check_report(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]] = DECLARED_CHECKS,
) -> DataFrame:
    """Return one row per check with its row and failure counts. Failed checks do not raise.

    All row-level checks on a table share one scan; each uniqueness check requires one shuffle.
    """
    reports = []
    for table_name, table_checks in checks.items():
        df = tables[table_name]
        row_checks = [check for check in table_checks if not isinstance(check, Unique)]
        results = [
            _count_duplicates(df, check)
            for check in table_checks
            if isinstance(check, Unique)
        ]
        if row_checks:
            results.append(_count_failing_rows(df, row_checks))
        reports += [
            result.select(lit(table_name).alias("table_name"), "*")
            for result in results
        ]
    return union_by_name(reports).withColumn("passed", col("failures") == 0)


def _describe(check: Check) -> list[Column]:
    return [lit(check.name).alias("check_name"), lit(check.column).alias("column_name")]


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))


def _is_duplicate(column: str) -> Column:
    return col(column).isNotNull() & (col("n_records") > 1)


def _count_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    failure_counts = [
        struct(*_describe(check), count_if(check.fails()).alias("failures"))
        for check in checks
    ]
    return (
        df.agg(
            count("*").alias("rows_checked"), array(*failure_counts).alias("outcomes")
        )
        .select("rows_checked", inline("outcomes"))
        .select("column_name", "check_name", "rows_checked", "failures")
    )


def _count_duplicates(df: DataFrame, check: Unique) -> DataFrame:
    return (
        _value_counts(df, check.column)
        .agg(
            *_describe(check),
            or_zero(F.sum("n_records")).alias("rows_checked"),
            count_if(_is_duplicate(check.column)).alias("failures"),
        )
        .select("column_name", "check_name", "rows_checked", "failures")
    )
