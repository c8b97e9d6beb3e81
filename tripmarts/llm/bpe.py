"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby bytes, so duplicated
and quoted text produces the same chunks at any offset. Spark counts chunks across the corpus, and repeated chunks are
encoded once and broadcast. A chunk boundary may split a word, so the text around it is re-encoded, over a span that
grows until its ends exactly match the tokens of the chunks on both sides.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, the format training data loaders read.
"""

import os
import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit
from pyspark.sql.types import StructType

from tripmarts.llm.arrays import (
    TextBuffer,
    to_list_array,
    slice_by_bytes,
    find_in_sorted,
    mix64,
    sizes_to_offsets,
)
from tripmarts.llm.frames import top_rows, sanitize_text
from tripmarts.llm.vocabulary import JsonVocabulary, PieceEncoder, load_vocabulary

ID_BYTES = 4

_HASH_WINDOW = 32
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
# Chunks larger than this multiple of the mean chunk size are not broadcast.
_MAX_SHARED_CHUNK_FACTOR = 4


def find_chunk_boundaries(texts: TextBuffer, chunk_bytes: int) -> np.ndarray:
    """Return chunk offsets: text boundaries, plus character boundaries where the gear hash is below a threshold."""
    rolling_hashes = _GEAR_TABLE[texts.data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = np.flatnonzero(rolling_hashes < (1 << 32) // chunk_bytes)
    boundaries = np.union1d(
        boundaries[texts.data[boundaries] & 0xC0 != 0x80], texts.offsets
    )
    return np.union1d(
        boundaries[1:][np.diff(boundaries) >= _HASH_WINDOW], texts.offsets
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass
class Codec:
    """Encodes and decodes batches within one task. ``shared`` maps pre-encoded chunks to their token ids."""

    vocabulary: JsonVocabulary
    chunk_bytes: int
    shared: dict[bytes, bytes]

    @cached_property
    def _pieces(self) -> PieceEncoder:
        return PieceEncoder(self.vocabulary, _pack_token_ids, pa.large_binary())

    @cached_property
    def _tokens(self) -> pa.Array:
        tokenizer = self.vocabulary.tokenizer
        return pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )

    def encode_alone(self, spans: list[bytes]) -> list[bytes]:
        """Encode each span as an independent text and return its packed token ids."""
        ids, piece_offsets = self._pieces(pa.array(spans, pa.large_binary()))
        packed = TextBuffer.of(ids)
        return (
            packed.cut(packed.offsets[piece_offsets])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode(self, strings: pa.Array) -> pa.Array:
        texts = TextBuffer.of(strings)
        data = texts.data.tobytes()
        chunk_offsets = find_chunk_boundaries(texts, self.chunk_bytes)

        def get_spans(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
            return [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]

        chunks = get_spans(chunk_offsets[:-1], chunk_offsets[1:])
        uncached = list({chunk for chunk in chunks if chunk not in self.shared})
        local_ids = dict(zip(uncached, self.encode_alone(uncached)))
        chunk_ids = np.array(
            [
                local_ids[chunk] if chunk in local_ids else self.shared[chunk]
                for chunk in chunks
            ],
            object,
        )

        # Reuse each chunk's tokens between its first and last token boundary. If the text outside a boundary does not
        # encode to exactly the chunk's tokens there, drop that boundary, which widens the gap to re-encode.
        boundaries = self.vocabulary.boundaries(texts)
        while True:
            first = np.searchsorted(boundaries, chunk_offsets[:-1])
            last = np.searchsorted(boundaries, chunk_offsets[1:], "right") - 1
            reusable = np.flatnonzero(first <= last)
            first, last, ids = (
                boundaries[first[reusable]],
                boundaries[last[reusable]],
                chunk_ids[reusable],
            )
            prefixes, suffixes = self.encode_alone(
                get_spans(chunk_offsets[reusable], first)
            ), self.encode_alone(get_spans(last, chunk_offsets[reusable + 1]))
            is_match = np.array(
                [
                    *map(bytes.startswith, ids, prefixes),
                    *map(bytes.endswith, ids, suffixes),
                ],
                bool,
            )
            if is_match.all():
                break
            boundaries = np.setdiff1d(
                boundaries, np.concatenate([first, last])[~is_match]
            )

        gap_ids = self.encode_alone(get_spans(last, np.append(first[1:], len(data))))
        interior_ids = [
            encoded.removeprefix(prefix).removesuffix(suffix)
            for encoded, prefix, suffix in zip(ids, prefixes, suffixes)
        ]
        merged_ids = [interior + gap for interior, gap in zip(interior_ids, gap_ids)]
        packed = TextBuffer(
            np.frombuffer(b"".join(merged_ids), np.uint8),
            sizes_to_offsets(list(map(len, merged_ids))),
        )
        return packed.cut(
            packed.offsets[np.searchsorted(chunk_offsets[reusable], texts.offsets)]
        ).cast(pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed = TextBuffer.of(token_ids)
        tokenizer = self.vocabulary.tokenizer
        if (packed.offsets % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each.")
        ids = np.frombuffer(packed.data.tobytes(), "<u4")
        offsets = packed.offsets // ID_BYTES
        if (
            tokenizer.decoder is None
            and not self._tokens.null_count
            and ids.max(initial=0) < len(self._tokens)
        ):
            # Without a decoder, the tokenizers library joins tokens with spaces, which Arrow does ten times as fast.
            return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")
        sequences = [
            ids[start:end].tolist() for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return pa.array(
            tokenizer.decode_batch(sequences, skip_special_tokens=False), pa.string()
        )


def _load_json_vocabulary(path: str | os.PathLike) -> JsonVocabulary:
    vocabulary = load_vocabulary(path)
    if not isinstance(vocabulary, JsonVocabulary):
        raise ValueError("Encoding and decoding need a tokenizers file (.json).")
    return vocabulary


def _schema_with_doc_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.select("doc_id").schema, *StructType.fromDDL(fields_ddl)])


def build_shared_chunks(
    documents: DataFrame, vocabulary: JsonVocabulary, chunk_bytes: int, limit: int
) -> DataFrame:
    """Return ``chunk`` and ``token_ids`` for the top ``limit`` repeated chunks by bytes saved, counting only hashes."""
    corpus = documents.select(sanitize_text().alias("text"))

    def split_into_chunks(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                texts = TextBuffer.of(batch["text"][row_slice])
                chunk_offsets = find_chunk_boundaries(texts, chunk_bytes)
                hashes = texts.hashes(chunk_offsets[:-1], chunk_offsets[1:]).view(
                    np.int64
                )
                sizes = np.diff(chunk_offsets)
                chunks = pa.record_batch(
                    {"hash": hashes, "size": sizes, "chunk": texts.cut(chunk_offsets)}
                )
                yield chunks.filter(
                    pa.array(sizes <= _MAX_SHARED_CHUNK_FACTOR * chunk_bytes)
                )

    def hash_chunks(batches):
        return (
            chunks.select(["hash", "size"]) for chunks in split_into_chunks(batches)
        )

    by_hash = corpus.mapInArrow(hash_chunks, "hash long, size long").groupBy("hash")
    savings = by_hash.agg((F.sum("size") - F.max("size")).alias("saved")).filter(
        col("saved") > 0
    )
    top_hashes = np.sort(
        top_rows(savings, limit, "saved", "hash").toArrow()["hash"].to_numpy()
    )

    def select_top_chunks(batches):
        for chunks in split_into_chunks(batches):
            selected = chunks["chunk"].filter(
                pa.array(find_in_sorted(top_hashes, chunks["hash"].to_numpy()) >= 0)
            )
            yield pa.record_batch({"chunk": selected.unique().cast(pa.binary())})

    def encode_chunks(batches):
        codec = Codec(vocabulary, chunk_bytes, {})
        for batch in batches:
            ids = codec.encode_alone(batch["chunk"].to_pylist())
            yield batch.append_column("token_ids", pa.array(ids, pa.binary()))

    chunks = (
        corpus.filter(lit(len(top_hashes) > 0))
        .mapInArrow(select_top_chunks, "chunk binary")
        .distinct()
    )
    return chunks.mapInArrow(encode_chunks, "chunk binary, token_ids binary")


def encode(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    also_decode: bool = False,
    chunk_bytes: int = 512,
    max_shared_chunks: int = 1 << 13,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    The ids match the tokenizers library's encoding of the full text, with no special tokens added. ``also_decode``
    adds the decoded text as ``decoded`` in the same pass. ``chunk_bytes`` is the target chunk size. The top
    ``max_shared_chunks`` chunks by bytes saved are broadcast; any other chunk is encoded once per batch that
    contains it. Neither setting affects the ids.

    Null or empty text produces no tokens, and long texts are not truncated. Duplicate rows and rows with a null
    ``doc_id`` are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    vocabulary = _load_json_vocabulary(tokenizer_path)
    shared_chunks = (
        build_shared_chunks(documents, vocabulary, chunk_bytes, max_shared_chunks)
        .toArrow()
        .to_pydict()
    )
    broadcast_chunks = documents.sparkSession.sparkContext.broadcast(
        dict(zip(shared_chunks["chunk"], shared_chunks["token_ids"]))
    )

    def encode_batches(batches):
        codec = Codec(vocabulary, chunk_bytes, broadcast_chunks.value)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                ids = codec.encode(batch["text"][row_slice])
                encoded = pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "token_ids": ids}
                )
                yield (
                    encoded.append_column("decoded", codec.decode(ids))
                    if also_decode
                    else encoded
                )

    fields_ddl = (
        "token_ids binary, decoded string" if also_decode else "token_ids binary"
    )
    encoded = documents.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        encode_batches, _schema_with_doc_id(documents, fields_ddl)
    )
    return encoded.withColumn("n_tokens", (length("token_ids") / ID_BYTES).cast("long"))


def decode(encoded: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded``.

    The output matches the tokenizers library with special tokens kept. Null or empty ``token_ids`` decode to an
    empty string, and out-of-vocabulary ids are skipped.
    """
    codec = Codec(_load_json_vocabulary(tokenizer_path), chunk_bytes=1, shared={})

    def decode_batches(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["token_ids"]):
                decoded = codec.decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode_batches, _schema_with_doc_id(encoded, "decoded string")
    )
