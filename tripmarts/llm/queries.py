"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table with its production settings.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables as Parquet. The tokenizer
file is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from tripmarts.functions.columns import null_as_false
from tripmarts.llm import bpe, language_id, quality, toxicity
from tripmarts.llm.decontamination import find_contamination
from tripmarts.llm.embedding_dedup import deduplicate_embeddings
from tripmarts.llm.jaccard_join import similarity_classes
from tripmarts.llm.licenses import scan_licenses
from tripmarts.llm.sharding import shard_manifest
from tripmarts.llm.token_counts import count_tokens
from tripmarts.queries.inputs import read_table
from tripmarts.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out evaluation fold. A null ``doc_id`` is never held out."""
    return null_as_false(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out(5, 0).alias("held_out"),
        col(score_col).alias("score"),
        predicted,
        *extra_cols
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING)
               AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM words)
    QUALIFY place <= greatest(n_words - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).drop("row_key")


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT side, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, start, string_agg(word, ' ') OVER (
               PARTITION BY side, id, width ORDER BY start ROWS BETWEEN 0 PRECEDING AND width - 1 FOLLOWING) AS wording
    FROM (SELECT side, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    JOIN widths ON side = 'document' OR width = least(n_words, 10)
    QUALIFY start + width <= n_words
), hits AS (
    SELECT d.id, i.id::varchar AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (wording) WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'document' GROUP BY id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of documents from training."""
    stats_df = quality.with_statistics(read_table(spark, data_dir, "documents"))
    stats_df = materialize(stats_df.select("doc_id", "statistics"))
    model = quality.train_quality_model(
        stats_df, _read_training_labels(spark, data_dir)
    )
    return _select_predictions(
        quality.score_quality(stats_df, model), "quality_score", MIN_QUALITY
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of the token IDs and the decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path(), also_decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic sentences, holding out 20% of documents from training."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents,
        toxicity.train_toxicity(documents, _read_training_labels(spark, data_dir)),
    )
    return _select_predictions(scored_df, "toxicity", MIN_TOXICITY, "toxic_sentences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(4, 2)
    scored_df = language_id.identify_languages(
        documents, language_id.train_language_model(documents.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "bits_per_byte",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    return shard_manifest(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's edges and connected component within its label, at a cosine similarity threshold of 0.93."""
    return deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, reporting where each occurs and how closely its text matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_findings"
    )
