"""Test winnowing-based decontamination against a brute-force sliding window search."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_documents_from_texts,
    table,
    words,
)
from tripmarts.llm.decontamination import drop_contaminated, find_contamination


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    doc_words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("window", [10, 7])
def test_contamination_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [words(rng, length) for length in (10, 11, 25, 60, 60)]
    # A two-word vocabulary produces tied hashes and many overlapping matches.
    passages += [rng.choices("xy", k=40), ["ha"] * 12, ["middle"], ["what", "we", "ll"]]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[2],
        (3, " ".join(passages[4][20:])),
        (None, "1234 5678"),
        (20, None),
        (21, "?!"),
        (22, "É É İ"),
    ]
    texts = [*EDGE_CASE_TEXTS, "é é İ", " ".join(words(rng, 40_000) + passages[0])]
    texts += [" ".join(rng.choices("xy", k=150)) for _ in range(20)]
    for _ in range(150):
        passage = rng.choice(passages[:5])
        start = rng.randrange(len(passage) - 8)
        excerpt = ", ".join(passage[start : start + rng.randint(6, 16)]).upper()
        texts.append(
            " ".join(
                [
                    *words(rng, rng.randint(0, 9)),
                    excerpt,
                    *words(rng, rng.randint(0, 3)),
                ]
                * 2
            )
        )
    result_df = find_contamination(
        make_documents_from_texts(spark, texts), make_benchmark(spark, items), window
    ).drop("spans")
    assert sort_rows(result_df) == sort_rows(
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    )


def test_rows_with_duplicate_or_null_ids_are_matched_independently(spark):
    benchmark_df = make_benchmark(spark, [(1, "b c d")])
    docs = make_documents(
        spark,
        [
            (1, "a b c d b c d e B-C-D"),
            (1, "clean"),
            (1, "clean"),
            (None, "b c d"),
            (None, None),
        ],
    )
    docs = docs.withColumns(dict.fromkeys(["row_key", "words", "spans"], lit("mine")))
    spans = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_contamination(docs, benchmark_df).collect()
    ]
    assert sort_rows(spans) == sort_rows(
        [(1, [(1, 7), (8, 11)]), (1, []), (1, []), (None, [(0, 3)]), (None, [])]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("text", "row_key")) == sort_rows(
        [("clean", "mine")] * 2 + [(None, "mine")]
    )


def test_empty_benchmark_has_no_matches_and_plan_has_no_python_udfs(spark):
    result_df = find_contamination(
        make_documents_from_texts(spark, ["a b c"]), make_benchmark(spark, [])
    )
    assert sort_rows(result_df) == [(0, 3, [], 0, [], False)]
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
