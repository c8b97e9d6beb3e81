"""Null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tripmarts.functions.columns import all_of
from tripmarts.session import checkpoint

MAX_BROADCAST_ROWS = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame within the row limit; otherwise its joins shuffle as usual.

    Unless the caller passes an upper bound as ``row_count``, the DataFrame is checkpointed and counted.
    """
    if row_count is None:
        rows = checkpoint(rows)
        row_count = rows.count()
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` to reduce a later shuffle, if ``keys`` is small enough to broadcast.

    Only hashes are compared, and the filter is skipped if there are too many keys. Unmatched rows may
    therefore remain, and the caller's result must not depend on them.
    """
    if key_count > MAX_BROADCAST_ROWS:
        return rows
    key_hash = xxhash64(*keys.columns)
    return rows.join(
        broadcast(keys.select(key_hash.alias("wanted"))),
        key_hash == col("wanted"),
        "left_semi",
    )
