"""Test the quality, toxicity and language models against hand-computed values, brute force and held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_documents_from_texts,
    generate_prose,
    table,
    words,
)
from tripmarts.llm import language_id, quality, toxicity
from tripmarts.llm.arrays import TextBuffer

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": "ka lo mi ren tu sa",
    "bb": "ka lo mi ért ön sa",
    "cc": "ro ti na sel mu ka",
}


def make_labels(spark, label_col, values):
    return table(
        spark, list(enumerate(values)), doc_id=pa.int64(), **{label_col: pa.int32()}
    )


def generate_low_quality_text(rng):
    """Generate deliberately low-quality text with repeated words, menu separators or symbol noise."""
    add_noise = rng.choice(
        [
            lambda word: f"{word} " * 9,
            lambda word: f"{word} | ",
            lambda word: f"{word}### ",
        ]
    )
    return generate_prose(rng, 1) + "".join(map(add_noise, words(rng, 40)))


def test_isotonic_regression_pools_violators_by_weight():
    assert quality.fit_isotonic(
        np.array([0, 3, 1, 2]), np.array([2, 4, 4, 2])
    ).tolist() == [0, 0.5, 0.5, 1]


def test_statistics_match_hand_computed_values(spark):
    [values] = column(
        quality.with_statistics(
            make_documents_from_texts(spark, ["Go go 42 ##\nGo go 42 ##"])
        ),
        "statistics",
    )
    ratios = dict(zip(quality.STATISTICS[3:], np.square(values[3:])))
    assert np.expm1(values[:3]) == pytest.approx([8, 2, 4])
    assert list(ratios.values()) == pytest.approx(
        [2 / 23, 4 / 23, 0, 4 / 23, 1, 4 / 8, 2 / 8, 5 / 8, 3 / 8, 1 / 2]
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = quality.FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(
        points
    )[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-np.square(points[:, None] - points).sum(2) / 2), abs=0.03
    )


def test_quality_model_is_accurate_and_independent_of_partitioning(spark, monkeypatch):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    texts = [
        (
            generate_prose(rng, rng.randint(2, 30))
            if is_good
            else generate_low_quality_text(rng)
        )
        for is_good in labels
    ]
    docs = make_documents_from_texts(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_prose(rng, 20_000), texts[0]]
    )
    stats_df = quality.with_statistics(
        docs.withColumns(dict.fromkeys(["label", "quality_score"], lit("mine")))
    )
    labels_df = make_labels(spark, "quality", [*labels[:300], None])
    scored_df = quality.score_quality(
        stats_df, quality.train_quality_model(stats_df, labels_df)
    )
    scores = column(scored_df, "quality_score")
    assert np.mean((np.array(scores[300:400]) >= 0.3) == labels[300:]) >= 0.97
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[400] == scores[401]
        and scores[0] == scores[-1]
    )
    assert set(column(scored_df, "label")) == {"mine"}

    monkeypatch.setattr(quality, "_SUM_FAN_IN", 3)
    examples_df = stats_df.selectExpr(
        "statistics", "doc_id % 2 AS label", "doc_id % 5 AS fold"
    )
    features = quality.FourierFeatures(
        np.zeros(len(quality.STATISTICS)), np.ones((len(quality.STATISTICS), 2))
    )
    gram_matrices = [
        quality._compute_gram_matrices(
            examples_df.repartition(num_partitions), features
        )
        for num_partitions in (1, 7)
    ]
    assert gram_matrices[0] == pytest.approx(gram_matrices[1]) and gram_matrices[0][
        :, -2, -2
    ].sum() == len(scores)


@pytest.mark.parametrize(("values", "score"), [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_quality_score_is_constant_without_both_classes(spark, values, score):
    stats_df = quality.with_statistics(
        make_documents_from_texts(spark, ["one", "two words", None])
    )
    model = quality.train_quality_model(stats_df, make_labels(spark, "quality", values))
    assert (
        column(quality.score_quality(stats_df, model), "quality_score") == [score] * 3
    )


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(1)

    def make_toxic_sentence(suffix):
        # "Grobz" is a made-up insult.
        return f" {' '.join(words(rng, 5))} Grobz{suffix}, {' '.join(words(rng, 3))}!"

    labels = [int(rng.random() < 0.2) for _ in range(500)]
    texts = [
        generate_prose(rng, 6)
        + make_toxic_sentence(*words(rng, 1)) * is_toxic
        + " "
        + generate_prose(rng, 4)
        for is_toxic in labels
    ]
    prefix = "Ünï 🙂. " + generate_prose(rng, 20_000)
    sentence = make_toxic_sentence("ique")
    docs = make_documents_from_texts(
        spark, [*texts, *EDGE_CASE_TEXTS, prefix, prefix + sentence]
    ).withColumn("toxicity", lit("old"))
    scored_df = toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity(docs, make_labels(spark, "toxic", labels[:400]), 200),
    )
    scores = column(scored_df, "toxicity")
    toxic_sentences = column(scored_df, "toxic_sentences")
    assert [int(score >= 0.5) for score in scores[400:]] == labels[400:] + [0] * len(
        EDGE_CASE_TEXTS
    ) + [0, 1]
    assert [(span.start, span.sentence) for span in toxic_sentences[-1]] == [
        (len(prefix), sentence)
    ]
    assert 1 - scores[-1] == pytest.approx(
        (1 - scores[-2]) * (1 - toxic_sentences[-1][0].score)
    )
    assert scores[500] == scores[501] and toxic_sentences[500] == []


def test_frequent_toxic_cue_is_learned_without_collecting_occurrences(
    spark, monkeypatch
):
    # "Zug" and "vok" are made-up insults. "Vok" has too many occurrences to collect to the driver.
    docs = make_documents_from_texts(
        spark,
        [f"zug {'vok ' * 50}{i}" for i in range(20)] + [f"ka {i}" for i in range(60)],
    )
    single_cue_rows = [
        (80 + i, f"{insult} {i}") for i, insult in enumerate(["zug", "vok"] * 20)
    ]
    docs = docs.union(make_documents(spark, single_cue_rows))
    labels_df = make_labels(spark, "toxic", [1] * 20 + [0] * 60 + [1] * 40)
    driver_model = toxicity.train_toxicity(docs, labels_df)

    monkeypatch.delattr(toxicity, "_collected_gradient")
    model = toxicity.train_toxicity(docs, labels_df, max_occurrences=100)
    scores = column(
        toxicity.score_toxicity(
            make_documents_from_texts(spark, ["zug", "vok", "ka"]), model
        ),
        "toxicity",
    )
    assert len(model.cues) == 2 and min(scores[:2]) > 0.5 > scores[2]
    assert model.cues.tolist() == driver_model.cues.tolist()
    assert [*model.weights, model.leak_hazard] == pytest.approx(
        [*driver_model.weights, driver_model.leak_hazard], rel=1e-4
    )


@pytest.mark.parametrize("values", [[], [0, 0, None]])
def test_toxicity_scores_are_low_without_positive_labels(spark, values):
    docs = make_documents_from_texts(spark, ["one", "two words", None])
    model = toxicity.train_toxicity(docs, make_labels(spark, "toxic", values))
    assert all(
        0 <= score < 0.05
        for score in column(toxicity.score_toxicity(docs, model), "toxicity")
    )


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using prediction by partial matching (PPM-C with exclusion)."""

    def get_context_byte_pairs(string):
        data = b"\xff" * order + (string or "").encode()
        return [
            ([data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for string in training_texts for pair in get_context_byte_pairs(string)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for context in contexts:
            symbol_counts = {
                symbol: count
                for symbol, count in counts[context].items()
                if symbol not in excluded
            }
            if symbol_counts:
                bits -= math.log2(
                    symbol_counts.get(byte, len(symbol_counts))
                    / (sum(symbol_counts.values()) + len(symbol_counts))
                )
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_texts(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string()).repartition(3)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    rng = random.Random(order)
    training_texts = [
        generate_prose(rng, 5),
        None,
        *EDGE_CASE_TEXTS[:8],
        generate_prose(rng, 2),
    ]
    texts = [generate_prose(rng, 3), *EDGE_CASE_TEXTS]
    model = language_id.train_language_model(
        make_labelled_texts(spark, [("aa", text) for text in training_texts]), order
    )
    actual = model.code_lengths(TextBuffer.of(pa.array(texts)))[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


def test_distributed_context_trees_give_exact_complete_codes_and_identify_languages(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "_CODES_PER_BLOCK", 500)
    rng = random.Random(2)
    rows = [
        (lang, generate_prose(rng, 3, syllables=LANGUAGES[lang]))
        for lang in rng.choices(list(LANGUAGES), k=300)
    ]
    training_df = make_labelled_texts(spark, [*rows[:200], (None, "zzz"), ("dd", None)])
    model = language_id.train_language_model(training_df, max_nodes=400)
    texts = [rows[200][1], rows[200][1], "Ka", *EDGE_CASE_TEXTS[6:]]
    training_sets = [
        [text for lang, text in rows[:200] if lang == language]
        for language in LANGUAGES
    ]
    bits = np.array(
        [
            [reference_code_length(examples, text, 3) for examples in training_sets]
            for text in texts
        ]
    )
    result_df = language_id.identify_languages(
        make_documents_from_texts(spark, texts).withColumn("key", lit("mine")), model
    )
    assert column(result_df, "bits_per_byte") == pytest.approx(
        bits.min(1) / [len(text.encode()) for text in texts]
    )
    assert column(result_df, "lang_score") == pytest.approx(
        1 / np.exp2(bits.min(1)[:, None] - bits).sum(1)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "key",
        "lang_pred",
        "lang_score",
        "bits_per_byte",
    ]

    assert 0 < model.frequent.bits.size <= 400
    ngrams_df = spark.range(256).select(
        (col("id") + int.from_bytes(b" ka\0")).alias("gram")
    )
    codes = language_id._compute_code_lengths(
        ngrams_df, model.nodes, model.languages, model.order
    ).collect()
    assert np.exp2(-np.array([code.bits for code in codes])).sum(0) == pytest.approx(
        [1, 1, 1]
    )

    rows = [*rows[200:], ("bb", generate_prose(rng, 20_000, syllables=LANGUAGES["bb"]))]
    rows += [("und", text) for text in (None, "", "12 + 3 🙂")]
    held_out_df = make_documents_from_texts(
        spark, [text for _, text in rows]
    ).withColumn("lang_pred", lit(1))
    result_df = language_id.identify_languages(held_out_df, model)
    assert column(result_df, "lang_pred") == [lang for lang, _ in rows]
    assert column(result_df, "lang_score")[-4:] == [1, 0, 0, 0]


@pytest.mark.parametrize("max_nodes", [1, 1000])
def test_baseline_bits_per_byte_matches_training_texts(spark, max_nodes):
    texts = {"aa": "Kalo mi kalo ren.", "bb": "Roti ön."}
    model = language_id.train_language_model(
        make_labelled_texts(spark, list(texts.items())), max_nodes=max_nodes
    )
    expected = {
        lang: reference_code_length([text], text, 3) / len(text.encode())
        for lang, text in texts.items()
    }
    assert model.usual_bits_per_byte() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([("bb", "same"), ("aa", "same")], ("aa", 0.5)), ([], ("und", 0))],
)
def test_language_id_handles_ties_and_empty_training_data(spark, rows, expected):
    model = language_id.train_language_model(make_labelled_texts(spark, rows))
    result_df = language_id.identify_languages(
        make_documents_from_texts(spark, ["some"]), model
    )
    assert tuple(result_df.select("lang_pred", "lang_score").first()) == expected
