"""Test the predefined corpus queries and the pipeline on stored and empty tables."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import sort_rows, generate_prose, table
from tripmarts.llm import queries
from tripmarts.queries.inputs import read_table

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = [
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.quality_scores,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.document_languages,
    queries.balanced_shards,
    queries.embedding_duplicates,
    queries.license_findings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    sf_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{sf_dir / name}.parquet'")
        assert_same_rows(query(spark, str(sf_dir)), pa.table(connection.sql(sql)))


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "accuracy"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.95),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.92),
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, data_dir, query, truth, is_right, accuracy
):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, truth), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= accuracy


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, data_root, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_sets_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(corpus_pipeline.ARROW_BATCH_SETTING, "32m")
    for session, expected in ((default_session, "4m"), (configured_session, "32m")):
        corpus_pipeline.configure_arrow_batch_size(session)
        assert session.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == expected


def test_pipeline_drops_gibberish_and_unseen_languages(spark):
    rng = random.Random(3)
    # The languages and the gibberish are synthetic test data.
    syllables_by_lang = {"aa": "ka lo mi ren tu sa", "bb": "ro ti na sel mu ön"}
    valid_rows = [
        (lang, generate_prose(rng, 8, syllables=syllables_by_lang[lang]))
        for lang in list(syllables_by_lang) * 40
    ]
    valid_rows += [("bb", "Roti selmu naön. " * 20)] * 500 + [(None, "Ka.")]
    valid_rows += [
        (None, generate_prose(rng, size, syllables=syllables))
        for syllables in syllables_by_lang.values()
        for size in (1, 5, 500)
    ]
    gibberish = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400))
    unseen_lang_texts = [
        generate_prose(rng, 8, syllables=syllables)
        for syllables in ("pe dro qui va sen to", "жу ба ги до")
    ]
    docs = table(
        spark,
        valid_rows + [(None, text) for text in [gibberish, *unseen_lang_texts]],
        lang=pa.string(),
        text=pa.string(),
    )
    assert sort_rows(corpus_pipeline.drop_unidentified(spark, docs, "")) == sort_rows(
        valid_rows
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 12) for _ in range(100)] + [
        generate_prose(rng, 8000)
    ]
    benchmark_text = generate_prose(rng, 3)
    rejects_by_stage = {
        # "Grobz" is a made-up insult.
        "toxicity": [
            f"{generate_prose(rng, 5)} You grobz! {generate_prose(rng, 5)}"
            for _ in range(20)
        ],
        "language_id": [None, "", "12 34"],
        "near_duplicates": [clean_texts[0], clean_texts[1] + " Tuka."],
        "decontamination": [f"{generate_prose(rng, 9)} {benchmark_text}"],
    }
    rows = [(None, text) for text in clean_texts] + [
        (stage, text) for stage, texts in rejects_by_stage.items() for text in texts
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "aa", "fate": drop_stage}
        for doc_id, (drop_stage, text) in enumerate(rows)
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row["fate"] == "toxicity")}
        for row in rows
    ]
    rows += [
        {"doc_id": None, "text": generate_prose(rng, 4), "lang": None, "fate": None}
    ]
    conflicting_cols = dict.fromkeys(
        ["row", "toxicity", "lang_score", "row_key", "fields", "token_ids"], "mine"
    )
    tables = {
        "documents": [row | conflicting_cols for row in [*rows, rows[5]]],
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    docs = read_table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        rows = [row for row in rows if row["fate"] != name]
        assert {row.doc_id for row in docs.collect()} == {row["doc_id"] for row in rows}
        assert (
            name not in rejects_by_stage
            or docs.exceptAll(input_df).isEmpty()
            and docs.schema == input_df.schema
        )
    assert docs.filter("n_tokens > 0").count() == len(rows)
