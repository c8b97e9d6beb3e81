"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Synthetic edge cases for tokenization, normalization and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 5678",
    "It's  what we'll   SAY,\n\n\n  isn't it?!  ",
    "Ünïcode: É é İ ΟΔΟΣ. ß K     　x 日本語の文章です。 🙂🙂",
    "<|endoftext|> a<|startoftext|>. <|ENDOFTEXT|>",
    "nul\x00 in\x1f the \x85 middle ▁ mark▁ a",
    "a" * 3000,
    "ha " * 2000,
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ren tu sa vo ne pi dar"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int, **word_options: str) -> str:
    sentences = (
        words(rng, rng.randint(4, 14), **word_options) for _ in range(num_sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions to exercise duplicates both within and across tasks."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(3)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def column(rows: DataFrame, name: str) -> list:
    return [row[name] for row in sorted(rows.select("doc_id", name).collect())]


def find_component_roots(count: int, edges) -> list[int]:
    """Return the smallest node ID in the connected component of each of the ``count`` nodes."""
    labels = list(range(count))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
