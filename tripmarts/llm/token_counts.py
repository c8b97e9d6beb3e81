"""Token counts for budgeting a corpus and finding documents that exceed a context window."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from tripmarts.functions.columns import or_zero
from tripmarts.llm.arrays import map_in_batches, segment_sums
from tripmarts.llm.frames import sanitize_text
from tripmarts.llm.vocabulary import PieceEncoder, load_vocabulary


def count_tokens(documents: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``. Token counts exactly match the tokenizer library's for each full ``text``.

    No shuffle is needed. An Arrow UDF splits texts at safe boundaries, encodes the pieces in batches of similar byte
    size and returns only lengths, so token IDs never leave the Python worker. A span with no safe boundary is encoded
    as a single piece, regardless of length.

    Null or empty text has zero bytes and tokens. Rows are counted independently, including duplicates, and empty
    input yields empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all other columns pass
    through unchanged, including nulls.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary, len, pa.int64())

        def count_batch_tokens(strings: pa.Array) -> pa.Array:
            tokens_per_piece, offsets = encoder(strings)
            return pa.array(segment_sums(tokens_per_piece.to_numpy(), offsets))

        for strings in batches:
            yield map_in_batches(count_batch_tokens, strings)

    n_bytes = or_zero(octet_length("text")).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf(sanitize_text())}
    )
