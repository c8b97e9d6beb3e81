"""Test connected components, salted joins, top-k selection and the array helpers."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, when

from tests.llm.corpus import find_component_roots, sort_rows, table
from tripmarts.llm import components as contraction
from tripmarts.llm.arrays import WHITE_SPACE, TextBuffer, slice_by_bytes
from tripmarts.llm.components import connected_components
from tripmarts.llm.frames import normalize_binary_labels, salted_left_join, top_rows


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(40)] + [
        (50, node) for node in range(51, 150)
    ]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    actual = dict(
        connected_components(
            table(spark, edges + [(7, 7), (8, None)], a=pa.int64(), b=pa.int64())
        ).collect()
    )
    expected = find_component_roots(400, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[root] == expected[node] and root == actual[expected[node]]
        for node, root in actual.items()
    )


@pytest.mark.parametrize(("centre", "rounds"), [(0, 1), (4000, 2)])
def test_star_graph_converges_in_constant_rounds(spark, centre, rounds):
    edges_df = spark.range(5000).select(lit(centre).alias("a"), col("id").alias("b"))
    with mock.patch.object(
        contraction, "_picks", wraps=contraction._picks
    ) as picks_spy:
        component_sizes_df = connected_components(edges_df).groupBy("root").count()
    assert (
        sort_rows(component_sizes_df) == [(0, 5000)] and picks_spy.call_count == rounds
    )


def test_salted_left_join_preserves_all_rows_of_hot_key(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") > 0, greatest(col("id") - 2997, lit(0)))
    )
    lookup_df = table(
        spark, [(0, "hot"), (1, "cold")], key=pa.int64(), name=pa.string()
    )
    counts_df = (
        salted_left_join(skewed_df, lookup_df, "key", spread_by="id")
        .groupBy("name")
        .count()
    )
    assert dict(counts_df.collect()) == {"hot": 2997, "cold": 1, None: 2}


def test_top_rows_are_exact_despite_ties(spark):
    df = spark.range(50_000).withColumn("score", col("id") % 1000)
    assert sorted(row.id for row in top_rows(df, 52, "score", "id").collect())[:4] == [
        998,
        999,
        1998,
        1999,
    ]


def test_labels_are_normalized_to_one_per_document(spark):
    rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    assert sort_rows(
        normalize_binary_labels(
            table(spark, rows, doc_id=pa.int64(), toxic=pa.int32()), "toxic"
        )
    ) == [(1, 1), (2, 0)]


@given(st.lists(st.none() | st.text("ab\0é \n", max_size=30), max_size=8))
def test_word_hashes_match_iff_words_are_equal(strings):
    text_buffer = TextBuffer.of(pa.array(["skipped", *strings], pa.string())[1:])
    expected = [word for text in strings for word in (text or "").split()]
    hashes = text_buffer.hashes(*text_buffer.runs(~WHITE_SPACE)).tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.integers(0, 40), max_size=30))
def test_slices_cover_all_rows_within_byte_limit(sizes):
    slices = list(
        slice_by_bytes(pa.array(["x" * size for size in sizes], pa.string()), 25)
    )
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(
        np.sum(sizes[row_slice]) <= 25 or len(sizes[row_slice]) == 1
        for row_slice in slices
    )
