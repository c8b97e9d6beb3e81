"""Tests for the largest differencing method (Karmarkar-Karp) and shard load balancing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sort_rows, table
from tripmarts.llm.sharding import (
    assign_shards,
    difference,
    shard_manifest,
    write_shards,
)


def make_sized_rows(spark, rows):
    return table(spark, rows, group=pa.int64(), bytes=pa.int64())


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_balances_better_than_greedy_partitioning():
    # Greedily assigning the largest item to the least-loaded shard gives loads of 17 and 13.
    assert sorted(
        np.bincount(difference([8, 7, 6, 5, 4], [0, 0]), [8, 7, 6, 5, 4])
    ) == [14, 16]


def test_differencing_accounts_for_initial_loads():
    assert difference([5, 3, 4], [9, 0, 6]).tolist() == [1, 2, 1]


@pytest.mark.parametrize("giant_copies", [700, 9000])
def test_block_assignment_compensates_for_skewed_groups(spark, giant_copies):
    rng = random.Random(0)
    rows = [(group, int(rng.lognormvariate(6, 1)) + 1) for group in range(6000)]
    rows += [(-1, 1000)] * giant_copies + [(-2, 300_000), (-3, 40_000)]
    assigned = assign_shards(
        make_sized_rows(spark, rows), 4, "group", "bytes", block_groups=500
    ).collect()
    loads = sorted(
        np.bincount([row.shard for row in assigned], [row.bytes for row in assigned])
    )
    assert Counter((row.group, row.bytes) for row in assigned) == Counter(rows)
    assert len({(row.group, row.shard) for row in assigned}) == 6003
    assert loads[2] - loads[0] < 500
    assert loads[3] == 1000 * giant_copies or loads[3] - loads[0] < 500
    assert_contiguous_slots(assigned)


def test_assignment_of_tied_and_null_sizes_is_order_independent(spark):
    rows = [(group, 1) for group in range(29)] + [(None, None), (40, -5), (41, 0)]
    forward, backward = (
        sort_rows(
            assign_shards(make_sized_rows(spark, input_rows), 4, "group", "bytes")
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and Counter(row[2] for row in forward) == dict.fromkeys(
        range(4), 8
    )


def test_manifest_assigns_duplicate_texts_to_same_shard(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (99, "long " * 400_000),
    ]
    manifest = shard_manifest(
        make_documents(spark, rows).withColumn("size", lit("old")), 16
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    assert (
        len({(row.text_crc32, row.shard) for row in manifest})
        == len({row.shard for row in manifest})
        == len(EDGE_CASE_TEXTS)
    )
    assert_contiguous_slots(manifest)


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    df = make_sized_rows(spark, [(group, 5) for group in range(40)])
    sharded_df = assign_shards(
        df.withColumns(dict.fromkeys(["row", "a.b", "slot"], lit("x"))),
        2,
        "group",
        "bytes",
    )
    assert sorted(sharded_df.columns) == [
        "a.b",
        "bytes",
        "group",
        "row",
        "shard",
        "slot",
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(20))
