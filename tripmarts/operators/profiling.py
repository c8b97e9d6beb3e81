"""Data profiling for raw tables: row counts, nulls, ranges, schemas and drift. NaN is treated as null throughout."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tripmarts.functions.clock import date_of
from tripmarts.functions.columns import alias_columns
from tripmarts.operators.conform import nan_to_null
from tripmarts.operators.ordered import value_bucket, with_running_totals
from tripmarts.session import literal_table

RAW_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
DRIFT_MEASURES = (
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "tip_amount",
    "total_amount",
)

_COLUMN_LIST_SCHEMA = (
    "column_name string, ordinal_position int, data_type string, is_nullable string"
)


class DateCount(NamedTuple):
    """Upper bounds on a date's row count, in total and for any single clock hour."""

    rows: int
    busiest_hour: int


def _null_counts() -> dict[str, Column]:
    return {
        "pickup_nulls": count_if(isnull("tpep_pickup_datetime")),
        "dropoff_nulls": count_if(isnull("tpep_dropoff_datetime")),
        "passenger_nulls": count_if(isnull("passenger_count")),
        "total_nulls": count_if(isnull("total_amount")),
    }


def _ranges() -> dict[str, Column]:
    return {
        "earliest_pickup": F.min("tpep_pickup_datetime"),
        "latest_pickup": F.max("tpep_pickup_datetime"),
        "min_fare": F.min("total_amount"),
        "max_fare": F.max("total_amount"),
        "avg_distance": avg("trip_distance"),
    }


def null_profile(raw: DataFrame) -> DataFrame:
    """Count nulls in pickup time, dropoff time, passenger count and total amount."""
    return nan_to_null(raw).agg(*alias_columns(_null_counts()))


def range_profile(raw: DataFrame) -> DataFrame:
    """Return the pickup time range, mean distance and ``total_amount`` range (as ``min_fare`` and ``max_fare``)."""
    return nan_to_null(raw).agg(*alias_columns(_ranges()))


def load_summary(raw: DataFrame) -> DataFrame:
    """Return the row count, ``null_profile`` and ``range_profile`` as one row, using a single scan."""
    return nan_to_null(raw).agg(
        count("*").alias("total_rows"), *alias_columns(_null_counts() | _ranges())
    )


def rows_per_date(df: DataFrame, column: str) -> dict[date, int]:
    """Collect row counts per date in ``column``. The result size is bounded by the number of dates, not rows."""
    return dict(df.groupBy(date_of(column).alias("day")).count().dropna().collect())


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct non-null dates in a column."""
    return set(rows_per_date(df, column))


def sample_rows(raw: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. This is not a random sample."""
    return nan_to_null(raw).limit(num_rows)


def list_columns(schema: StructType) -> list[tuple[str, int, str, str]]:
    """Return the name, position, type and nullability of each column."""
    return [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            "YES" if field.nullable else "NO",
        )
        for position, field in enumerate(schema, start=1)
    ]


def schema_profile(spark: SparkSession, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return the ``list_columns`` metadata of all given tables as one DataFrame."""
    rows = [
        (table_name, *column)
        for table_name, schema in schemas.items()
        for column in list_columns(schema)
    ]
    return literal_table(spark, rows, f"table_name string, {_COLUMN_LIST_SCHEMA}")


def schema_drift(
    spark: SparkSession, schemas: Mapping[str, StructType], expected_schema: StructType
) -> DataFrame:
    """Compare each table to the expected schema, marking columns 'same', 'retyped', 'extra' or 'missing'."""
    expected_types = {
        field.name.lower(): field.dataType.simpleString() for field in expected_schema
    }
    rows = []
    for table_name, schema in schemas.items():
        for name, position, data_type, nullable in list_columns(schema):
            expected_type = expected_types.get(name.lower())
            drift = (
                "extra"
                if expected_type is None
                else "same" if expected_type == data_type else "retyped"
            )
            rows.append((table_name, name, position, data_type, nullable, drift))
        actual_cols = set(map(str.lower, schema.names))
        missing_cols = [
            name for name in expected_schema.names if name.lower() not in actual_cols
        ]
        rows += [
            (table_name, name, None, None, None, "missing") for name in missing_cols
        ]
    return literal_table(
        spark, rows, f"table_name string, {_COLUMN_LIST_SCHEMA}, drift string"
    )


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot measures to (position, value) rows. An integer is much cheaper to group by than a column name."""
    return df.select(*id_cols, posexplode(array(*measures)).alias("position", "value"))


def _weighted_mean(weight_col: str) -> Column:
    weight = when(col("value").isNotNull(), col(weight_col))
    return try_divide(F.sum(when(weight > 0, col("value") * weight)), F.sum(weight))


def column_profile(raw: DataFrame, measures: Sequence[str] = RAW_MEASURES) -> DataFrame:
    """Compute null, zero, negative and distinct counts, plus min, max and mean, per file and measure."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _unpivot_measures(nan_to_null(raw), measures, "file_month")
        .groupBy("file_month", "position", "value")
        .count()
        .groupBy("file_month", "position")
        .agg(
            get(lit(list(measures)), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == 0).alias("zero_count"),
            count_rows_where(value < 0).alias("negative_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            _weighted_mean("count").alias("mean_value"),
        )
        .drop("position")
    )


def distribution_drift(
    baseline_trips: DataFrame,
    new_trips: DataFrame,
    measures: Sequence[str] = DRIFT_MEASURES,
) -> DataFrame:
    """Compare two sets of trips on each measure's count, mean and exact Kolmogorov-Smirnov distance."""
    unpivoted = _unpivot_measures(
        baseline_trips, measures, lit(False).alias("is_new")
    ).unionByName(_unpivot_measures(new_trips, measures, lit(True).alias("is_new")))
    counts = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("position", "value")
        .agg(count_if(~col("is_new")).alias("history"), count_if("is_new").alias("new"))
        .withColumn("slice", value_bucket("value"))
    )
    running_counts = with_running_totals(
        counts, ["history", "new"], order=["value"], by=["position"]
    )
    cdf_diff = try_divide("history_so_far", "history_overall") - try_divide(
        "new_so_far", "new_overall"
    )
    drift = running_counts.groupBy("position").agg(
        F.sum("history").alias("history_count"),
        F.sum("new").alias("new_count"),
        _weighted_mean("history").alias("history_mean"),
        _weighted_mean("new").alias("new_mean"),
        F.max(F.abs(cdf_diff)).alias("ks_distance"),
    )
    measure_names = baseline_trips.sparkSession.tvf.posexplode(
        lit(list(measures))
    ).toDF("position", "measure")
    return (
        measure_names.join(drift, "position", "left")
        .drop("position")
        .fillna(0, ["history_count", "new_count"])
    )
