"""Preprocess raw documents into token IDs for training: filter, deduplicate, decontaminate and tokenize.

    spark-submit --py-files tripmarts.zip corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage is materialized in the
shared scratch directory, so losing an executor only reruns tasks from the current stage. All stages except the last
preserve the input columns, regardless of their names. All stages process texts without truncation and return an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    isnull,
    lit,
    nullif,
    octet_length,
    struct,
)

from tripmarts.llm import bpe, decontamination, jaccard_join, language_id, toxicity
from tripmarts.llm.queries import MIN_TOXICITY, tokenizer_path
from tripmarts.queries.inputs import read_table
from tripmarts.session import build_session, materialize

MIN_LANGUAGE_SCORE = 0.5
# Limit a text's bits per byte to a multiple of its language's baseline. The baseline has a floor because duplicates
# make training texts compress better than unseen text. The spare bits allow for an unusual word in a very short text.
MAX_COST_RATIO = 2.0
MIN_USUAL_BITS_PER_BYTE = 2.0
SPARE_BITS = 32.0

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a batch size is already configured.

    Spark's default 64 MB batches are copied several times off-heap, and the operators process one batch at a time.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "4m")


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select(struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5, using a model trained on the labelled subset.

    Scores depend only on the text, so duplicates get the same result. Null and empty texts are kept. If there are no
    labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored_df = toxicity.score_toxicity(_pack_row_struct(docs), model)
    return scored_df.filter(
        (col("toxicity") < MIN_TOXICITY) | isnull(nullif("text", lit("")))
    ).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified.

    A document is dropped if its text is null or has no letters, if its best language score is below 0.5, or if it
    needs far more bits per byte than the training texts of its predicted language, which indicates gibberish or an
    unseen language.

    The model is trained on rows with a non-null ``lang``, so scores are biased in favour of those rows. If there are
    none, every text containing a letter is kept. Scores depend only on the text, so duplicates get the same result.
    """
    configure_arrow_batch_size(spark)
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_languages(_pack_row_struct(docs), model)
    baseline_by_lang = create_map(
        *(
            lit(value)
            for entry in model.usual_bits_per_byte().items()
            for value in entry
        )
    )
    max_bits_per_byte = MAX_COST_RATIO * greatest(
        baseline_by_lang[col("lang_pred")], lit(MIN_USUAL_BITS_PER_BYTE)
    )
    excess_bits = (col("bits_per_byte") - max_bits_per_byte) * octet_length("text")
    return scored_df.filter(
        (col("lang_score") >= MIN_LANGUAGE_SCORE) & (excess_bits <= SPARE_BITS)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID (nulls last) in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Duplicate rows are
    kept once. Null texts and texts without words are not clustered and are always kept.
    """
    configure_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the entire item if it is shorter.

    Matching depends only on the text, so duplicates get the same result. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded`` for each row, treating null text as empty."""
    configure_arrow_batch_size(spark)
    return bpe.encode(docs, tokenizer_path(), also_decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
