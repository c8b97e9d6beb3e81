"""Compare token counts, IDs and decoded text with the reference tokenizers run on unsplit text."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    sort_rows,
    make_documents_from_texts,
    generate_prose,
    table,
    tokenizer_file,
)
from tripmarts.llm import bpe
from tripmarts.llm.arrays import TextBuffer, segment_sums
from tripmarts.llm.token_counts import count_tokens
from tripmarts.llm.vocabulary import JsonVocabulary, PieceEncoder, load_vocabulary

JSON_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FILES = [*JSON_FILES, "piece_bpe_32k.model"]

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,;!'<|̸́▁éÁΣİ한ᅡ日1",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "The",
]
fragments = st.sampled_from([*FRAGMENTS, " word", "<|endoftext|>"]) | st.characters(
    codec="utf-8"
)
edge_case_texts = st.lists(
    st.lists(fragments, min_size=20, max_size=120).map("".join), min_size=1, max_size=3
)


@cache
def vocabulary(name):
    return load_vocabulary(tokenizer_file(name))


@cache
def library(name):
    """Return a function that encodes a full text to token IDs using the reference library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(edge_case_texts)
def test_piece_token_counts_sum_to_full_text_count(name, texts):
    assert vocabulary(name).splits_words
    lengths, offsets = PieceEncoder(vocabulary(name), len, pa.int64())(pa.array(texts))
    assert segment_sums(lengths.to_numpy(), offsets).tolist() == [
        len(library(name)(text)) for text in texts
    ]


@pytest.mark.parametrize("name", JSON_FILES)
@settings(max_examples=200, deadline=None)
@given(edge_case_texts)
def test_encoding_matches_reference_across_chunk_boundaries(name, texts):
    encoded = bpe.Codec(vocabulary(name), 32, {}).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_token_ids(library(name)(text)) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(vocabulary("byte_bpe_50k.json").definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    unknown_vocab = JsonVocabulary(json.dumps(definition).encode())
    text = generate_prose(random.Random(0), 9)
    assert not unknown_vocab.splits_words
    assert bpe.Codec(unknown_vocab, 32, {}).encode(pa.array([text]))[
        0
    ].as_py() == pack_token_ids(unknown_vocab.tokenizer.encode(text).ids)


@pytest.mark.parametrize("name", FILES)
def test_token_counts_match_reference(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 20_000),
    ]
    counts_df = count_tokens(
        make_documents_from_texts(spark, texts).withColumn("N_Tokens", lit("old")),
        tokenizer_file(name),
    )
    assert sorted(counts_df.columns) == ["doc_id", "n_bytes", "n_tokens", "text"]
    assert column(counts_df, "n_tokens") == [
        len(library(name)(text or "")) for text in texts
    ]
    assert column(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("name", JSON_FILES)
def test_token_ids_and_decoded_texts_match_reference(spark, name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    shared_text = generate_prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(
            generate_prose(rng, 3) + shared_text + generate_prose(rng, 2)
            for _ in range(20)
        ),
    ]
    rows = [*enumerate(texts), (None, shared_text), (3, shared_text), (3, shared_text)]
    input_df = make_documents(spark, rows).withColumn("token_ids", lit("old"))
    encoded_df = bpe.encode(
        input_df,
        tokenizer_file(name),
        also_decode=True,
        chunk_bytes=128,
        max_shared_chunks=15,
    )
    reference_ids = [(doc_id, library(name)(text or "")) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
            len(ids),
        )
        for doc_id, ids in reference_ids
    ]
    assert sort_rows(encoded_df) == sort_rows(expected)


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert column(
        bpe.decode(
            bpe.encode(make_documents_from_texts(spark, EDGE_CASE_TEXTS), path), path
        ),
        "decoded",
    ) == ["", *EDGE_CASE_TEXTS[1:]]


def test_decode_skips_null_and_unknown_ids(spark):
    df = table(
        spark,
        [(0, None), (1, pack_token_ids([10**6, 49407]))],
        doc_id=pa.int64(),
        token_ids=pa.binary(),
    )
    assert column(bpe.decode(df, tokenizer_file(JSON_FILES[0])), "decoded") == [
        "",
        "<|endoftext|>",
    ]


def test_shared_chunks_are_deduplicated_regardless_of_offset(spark):
    rng = random.Random(3)
    shared_text = generate_prose(rng, 150)
    texts = [
        generate_prose(rng, num_sentences) + shared_text
        for num_sentences in range(1, 9)
    ]
    shared_df = bpe.build_shared_chunks(
        make_documents_from_texts(spark, texts),
        vocabulary(JSON_FILES[0]),
        chunk_bytes=128,
        limit=999,
    )
    chunks = [row.chunk for row in shared_df.collect()]
    assert len(set(chunks)) == len(chunks) and all(
        chunk in shared_text.encode() for chunk in chunks
    )
    assert sum(map(len, chunks)) > 0.7 * len(shared_text)
    assert (
        len(bpe.find_chunk_boundaries(TextBuffer.of(pa.array(["a" * 5000])), 1)) < 200
    )
