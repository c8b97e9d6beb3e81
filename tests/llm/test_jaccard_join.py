"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_component_roots,
    make_documents,
    sort_rows,
    make_documents_from_texts,
    words,
)
from tripmarts.llm.arrays import sizes_to_offsets
from tripmarts.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tripmarts.llm.partenum import PartEnum
from tripmarts.llm.shingles import ShingleSets


def brute_force_similarity_classes(texts, width, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    return sort_rows(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            find_component_roots(len(texts), edges),
        )
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for word in words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def generate_near_duplicates(rng):
    """Generate copies above and below the threshold, a chain of edits, shared boilerplate and a very long pair."""
    token_lists = []
    for length, num_copies in [(3, 3), (12, 8), (40, 20), (150, 90), (600, 15)]:
        original = words(rng, length)
        token_lists += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 35))
            for _ in range(num_copies)
        ]
        token_lists += [
            original[:end] for end in range(length * 3 // 4, length, 1 + length // 20)
        ]
    token_lists.append(words(rng, 120))
    for _ in range(30):
        token_lists.append(apply_random_edits(rng, token_lists[-1], 1))
    boilerplate = words(rng, 80)
    long_doc = words(rng, 60_000)
    token_lists += [words(rng, rng.randint(4, 30)) + boilerplate for _ in range(60)]
    texts = [
        " ".join(tokens)
        for tokens in [*token_lists, long_doc, apply_random_edits(rng, long_doc, 700)]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[40].upper().replace(" ", "\t\n"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"), [(4, 0.85, 8 << 20), (5, 0.8, 6000)]
)
def test_similarity_classes_match_brute_force(spark, width, threshold, block_bytes):
    texts = generate_near_duplicates(random.Random(width))
    result_df = similarity_classes(
        make_documents_from_texts(spark, texts), width, threshold, block_bytes
    )
    assert sort_rows(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == brute_force_similarity_classes(texts, width, threshold)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 400),
    st.integers(50, 97),
    st.floats(0, 1),
    st.sampled_from([(3, 1), (4, 2)]),
    st.integers(0),
)
def test_sets_at_max_allowed_distance_meet_signature_quorum(
    num_shared, threshold_pct, split_ratio, scheme_params, seed
):
    num_differences = num_shared * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(seed).integers(
        1, 2**64, num_shared + num_differences, np.uint64
    )
    split_index = round(num_differences * split_ratio)
    pair = [np.sort(hashes[: num_shared + split_index]), np.sort(hashes[split_index:])]
    shingle_sets = ShingleSets(
        np.concatenate(pair), sizes_to_offsets(list(map(len, pair)))
    )
    scheme = PartEnum(Fraction(threshold_pct, 100), *scheme_params)
    set_ids, signatures = scheme.signatures(shingle_sets)
    matches_per_band = np.bincount(
        np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]) & 1,
        minlength=2,
    )
    assert (
        not num_differences
        or matches_per_band.max() >= scheme.quorums(shingle_sets).max() >= 1
    )


def test_links_pair_at_exact_threshold_and_handles_duplicate_or_null_ids(spark):
    letters = "abcdefghijklmnopqrst"
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (letters, letters[:17], letters[4:])
    )
    rows = [
        (5, full_text),
        (5, full_text),
        (9, at_threshold),
        (None, full_text),
        (9, below_threshold),
        (None, None),
    ]
    result_df = similarity_classes(make_documents(spark, rows), 1, 0.85).drop("row_key")
    assert sort_rows(result_df) == sort_rows(
        [(5, 20, 5, True)] * 2
        + [
            (9, 17, 5, False),
            (None, 20, 5, False),
            (9, 16, 9, True),
            (None, 0, None, True),
        ]
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = make_documents(
        spark,
        [(3, "a b c"), (2, "A  b c"), (2, "A  b c"), (7, None), (8, None), (None, "d")],
    )
    conflicting_cols = dict.fromkeys(["row_key", "kept", "node", "salt"], lit("mine"))
    deduplicated_df = drop_near_duplicates(docs.withColumns(conflicting_cols))
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_cols]
    assert sort_rows(deduplicated_df.select("doc_id", "row_key")) == sort_rows(
        (doc_id, "mine") for doc_id in (2, 7, 8, None)
    )
