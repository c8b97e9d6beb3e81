"""Test cross-polytope LSH deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import find_component_roots, sort_rows, table
from tripmarts.llm import embedding_dedup
from tripmarts.llm.embedding_dedup import deduplicate_embeddings, hadamard_transform


def make_embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    ).repartition(3)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(rng, count, dim):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hadamard_transform_matches_sylvester_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = random_unit_vectors(rng, 30, 48)
    vectors = make_vectors_at_cosine(
        rng, centroids[np.minimum(rng.geometric(0.3, 500), 29)], 0.96
    )
    vectors = np.concatenate(
        [vectors, vectors[:40], vectors[:5] * 3, random_unit_vectors(rng, 200, 48)]
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_component_roots(len(vectors), np.argwhere(np.triu(adjacency, 1)))
    embeddings_df = make_embeddings(
        spark, list(zip(range(len(vectors)), vectors, labels))
    )
    result_df = deduplicate_embeddings(
        embeddings_df, within="label", recall=1 - 1e-9, block_vectors=20
    )
    assert sort_rows(result_df) == sort_rows(
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            roots[vec_id],
            roots[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    )


@pytest.mark.parametrize("bucket_load", [64, 0.01])
def test_recall_just_above_threshold_with_one_or_three_hashes(
    spark, monkeypatch, bucket_load
):
    monkeypatch.setattr(embedding_dedup, "_BUCKET_LOAD", bucket_load)
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(rng, 600, 64)
    vectors = np.concatenate(
        [
            originals,
            make_vectors_at_cosine(rng, originals[:500], 0.9301),
            make_vectors_at_cosine(rng, originals[500:], 0.9299),
        ]
    )
    result_df = deduplicate_embeddings(
        make_embeddings(
            spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
        )
    )
    link_counts = [row.n_links for row in sorted(result_df.collect())]
    assert (
        sum(link_counts[:500]) >= 495
        and max(link_counts) == 1
        and not any(link_counts[500:600])
    )


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2)]
    )
    rows = [(vec_id, *entry) for vec_id, entry in enumerate(singletons)]
    rows += [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (51, [1e-300, 2e-300], 1),
    ]
    conflicting_cols_df = make_embeddings(spark, rows).withColumns(
        dict.fromkeys(["key", "scope", "kept"], lit("mine"))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [
        (50, 3, 50, True),
        (50, 3, 50, True),
        (None, 3, 50, False),
        (51, 3, 50, False),
    ]
    assert sort_rows(
        deduplicate_embeddings(conflicting_cols_df, within="label")
    ) == sort_rows(expected)
