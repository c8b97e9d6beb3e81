"""Shared DataFrame helpers for the corpus operators: row keys, skewed joins and top-k selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from tripmarts.functions.columns import ColumnOrName, as_column
from tripmarts.session import checkpoint

_NUM_SALTS = 1024
_QUANTILE_ERROR = 1e-4


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a non-null 128-bit hash of the given columns, for use as a join or grouping key."""
    return F.struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return fingerprint("doc_id", "text")


def explode_range(count: ColumnOrName) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0), as_column(count) - 1))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left-join a DataFrame with skewed join keys to a lookup table with few rows per key.

    ``df`` is salted by ``spread_by``, and each lookup row is replicated only for the salts that occur with its key.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], "left").drop("salt")


def top_rows(df: DataFrame, limit: int, score_col: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``limit`` rows by score. An approximate quantile prefilter keeps the final merge small."""
    df = checkpoint(df)
    n_rows = df.count()
    if n_rows <= limit:
        return df
    [min_score] = df.approxQuantile(
        score_col, [max(0.0, 1 - limit / n_rows - _QUANTILE_ERROR)], _QUANTILE_ERROR
    )
    return (
        df.filter(col(score_col) >= min_score)
        .orderBy(desc(score_col), *tiebreakers)
        .limit(limit)
    )


def normalize_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are dropped, and conflicts resolve to 1."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    return (
        valid_labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
