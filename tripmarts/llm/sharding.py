"""Size-balanced sharding that keeps groups together, using the Karmarkar-Karp largest differencing method.

Each group starts as a partial partition, with the group in one subset and the other subsets empty. The two partial
partitions with the largest spread are merged repeatedly, pairing the largest subset of one with the smallest of
the other.

Groups are hashed into blocks of bounded size, which are processed in parallel. The few groups too large to balance
within a block are assigned first, recursively. Each block then includes its proportional share of the resulting
shard loads as an extra partial partition, which compensates for those large groups.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tripmarts.functions.columns import or_zero
from tripmarts.llm.frames import fingerprint, salted_left_join
from tripmarts.session import materialize

# A group is heavy if this many groups of its size would exceed the average bytes per shard in a block.
_HEAVY_PER_SUBSET = 16
_SLICE_ROWS = 1024


def difference(sizes: Sequence[int], initial_loads: Sequence[int]) -> np.ndarray:
    """Return a shard index for each item in ``sizes``, balancing the shards on top of their ``initial_loads``."""
    n_items, n_shards = len(sizes), len(initial_loads)
    # Each subset is a (sum, representative) pair. Indices from ``n_items`` onward represent the shards.
    parent = np.arange(n_items + n_shards)

    def make_heap_entry(subsets: list[tuple[int, int]], tiebreaker: int) -> tuple:
        subsets = sorted(subsets)
        return subsets[0][0] - subsets[-1][0], tiebreaker, subsets

    def merge_subsets(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        child, root = sorted((left[1], right[1]))
        if child >= 0:
            parent[child] = root
        return left[0] + right[0], root

    heap = [
        make_heap_entry([(0, -1)] * (n_shards - 1) + [(size, item)], item)
        for item, size in enumerate(sizes)
    ]
    heap.append(
        make_heap_entry(
            [(load, n_items + shard) for shard, load in enumerate(initial_loads)],
            n_items,
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        heapq.heappush(
            heap,
            make_heap_entry(
                list(map(merge_subsets, first, reversed(second))), tiebreaker
            ),
        )
    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return parent[:n_items] - n_items


def assign_groups_to_shards(
    groups_df: DataFrame, n_shards: int, block_groups: int = 4096
) -> DataFrame:
    """Assign a ``shard`` to each distinct ``group`` with positive ``bytes``, in blocks of about ``block_groups``."""
    n_groups, total_bytes = groups_df.agg(count("*"), or_zero(F.sum("bytes"))).first()
    # The minimum block size guarantees that fewer than half of the groups are heavy.
    n_blocks = (
        math.ceil(n_groups / max(block_groups, 4 * _HEAVY_PER_SUBSET * n_shards)) or 1
    )
    is_heavy = col("bytes") > total_bytes / (n_blocks * n_shards * _HEAVY_PER_SUBSET)
    heavy_df = groups_df.withColumn("shard", lit(0)).limit(0)
    loads = [0] * n_shards
    if n_blocks > 1:
        heavy_df = assign_groups_to_shards(
            groups_df.filter(is_heavy), n_shards, block_groups
        )
        groups_df = groups_df.filter(~is_heavy)
        for shard, load in heavy_df.groupBy("shard").agg(F.sum("bytes")).collect():
            loads[shard] = load

    def assign_block_shards(block: pa.Table) -> pa.Table:
        block = block.take(
            block["group"].combine_chunks().field("high").to_numpy().argsort()
        )
        sizes = block["bytes"].to_pylist()
        # Rotate the shard order per block so that residual imbalance does not accumulate in one shard.
        rotation = block["block"][0].as_py() % n_shards
        block_loads = [
            load * sum(sizes) // (total_bytes - sum(loads))
            for load in loads[rotation:] + loads[:rotation]
        ]
        shard_ids = pa.array(
            (difference(sizes, block_loads) + rotation) % n_shards, pa.int32()
        )
        return block.select(["group", "bytes"]).append_column("shard", shard_ids)

    blocks = groups_df.withColumn(
        "block", pmod(xxhash64("group"), lit(n_blocks))
    ).groupBy("block")
    return materialize(
        blocks.applyInArrow(assign_block_shards, heavy_df.schema).union(heavy_df)
    )


def _with_slots(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``slot``, the row index within a shard, ordered by slice and then hash so no task sorts a whole shard."""
    n_slices = math.ceil(df.count() / (n_shards * _SLICE_ROWS)) or 1
    df = df.withColumn("slice", pmod("order", lit(n_slices)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    offsets_df = (
        df.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", (running_total - col("count")).alias("start"))
    )
    index_in_slice = (
        row_number().over(Window.partitionBy("shard", "slice").orderBy("order")) - 1
    )
    indexed_df = df.withColumn("place", index_in_slice).join(
        offsets_df, ["shard", "slice"]
    )
    return indexed_df.withColumn("slot", col("start") + col("place"))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_col: str,
    size_col: str,
    block_groups: int = 4096,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, to every row.

    Rows with the same ``group_col`` value share a shard, and the per-shard totals of ``size_col`` are balanced as
    evenly as the groups allow. A group larger than the average shard size gets its own shard. All columns are
    shuffled, so pass only keys and sizes when the text is not needed.

    Nulls in ``group_col`` form one group. Sizes that are null or below 1 count as 1. Ties are broken by hash, so the
    result is independent of input order; duplicate rows get distinct slots. With fewer groups than shards, some
    shards stay empty, and empty input yields empty output. Existing ``shard`` and ``slot`` columns are overwritten;
    all other columns pass through unchanged, including nulls.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = df.select(
        struct("*").alias("row"),
        fingerprint(group_col).alias("group"),
        greatest(col(size_col).cast("long"), lit(1)).alias("bytes"),
    )
    keyed_df = materialize(
        keyed_df.withColumn("order", xxhash64(col("row").cast("string")))
    )
    groups_df = materialize(
        keyed_df.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    )
    sharded_df = salted_left_join(
        keyed_df,
        assign_groups_to_shards(groups_df, n_shards, block_groups).drop("bytes"),
        "group",
        spread_by="order",
    )
    indexed_df = _with_slots(
        materialize(sharded_df.select("row", "order", "shard")), n_shards
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return indexed_df.select(output_row.alias("row")).select("row.*")


def shard_manifest(documents: DataFrame, n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per document, without shuffling text.

    Identical texts share a shard. ``size`` is the uncapped UTF-8 byte length plus one byte for a separator; null text
    is treated as an empty string. Other columns are ignored. See ``assign_shards`` for the remaining edge cases.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata_df = documents.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        fingerprint(text_bytes).alias("text_key"),
    )
    return assign_shards(metadata_df, n_shards, "text_key", "size").drop("text_key")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with consecutive slots per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
