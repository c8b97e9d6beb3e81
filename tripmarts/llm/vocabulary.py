"""Pretrained tokenizer wrappers that find where a text can be split without changing its tokens.

Splitting at these boundaries keeps each tokenizer call small regardless of text length. Most pieces are single
words, so a task can also cache them and encode each one only once.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmarts.llm.arrays import (
    DIGITS,
    LETTERS,
    PUNCTUATION,
    WHITE_SPACE,
    TextBuffer,
    slice_by_bytes,
    make_byte_lookup,
)

# Input size limit per tokenizer call. Tokenizers need on the order of 100 bytes of memory per input byte.
_MAX_BYTES_PER_CALL = 1 << 17
# Per-task cache limits: number of entries and bytes per cached piece.
_MEMO_PIECES, _MEMO_PIECE_BYTES = 1 << 19, 64

# The second-to-last UTF-8 byte of each non-ASCII whitespace character, from U+0085 to U+3000.
_MULTIBYTE_SPACE_BYTES = make_byte_lookup(b"\x80\x81\x9a\xc2")

# The normalizers and pre-tokenizers known never to look across a word boundary.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    steps = component.get(key, [component]) if component else []
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


def _find_boundaries(
    texts: TextBuffer, mask: np.ndarray | bool, byte_range: slice
) -> np.ndarray:
    """Return the byte offsets selected by ``mask`` within ``byte_range``, plus the start and end of each text."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-1][byte_range] = mask
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking bytes that start a whitespace run or are punctuation after a word."""
    prev2_byte = data[:-2]
    prev_byte = data[1:-1]
    curr_byte = data[2:]
    follows_non_space = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_MULTIBYTE_SPACE_BYTES[prev2_byte]
    )
    return (
        WHITE_SPACE[curr_byte] & follows_non_space
        | PUNCTUATION[curr_byte] & (LETTERS | DIGITS)[prev_byte]
    )


@dataclass
class JsonVocabulary:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer. It adds no special tokens, truncation or padding."""

    definition: bytes

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_words(self) -> bool:
        config = json.loads(self.definition)
        return (
            all(
                step in _WORD_NORMALIZERS
                for step in _get_component_steps(
                    config.get("normalizer"), "normalizers"
                )
            )
            and _get_component_steps(config.get("pre_tokenizer"), "pretokenizers")
            in _WORD_SPLITTERS
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or (WHITE_SPACE | PUNCTUATION)[list(token.content.encode())].any()
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def texts(self, strings: pa.Array) -> TextBuffer:
        return TextBuffer.of(strings)

    def boundaries(self, texts: TextBuffer) -> np.ndarray:
        """Return the safe split offsets. Texts are not split if the tokenizer configuration is unrecognized."""
        return _find_boundaries(
            texts, self.splits_words and _word_end_mask(texts.data), slice(2, None)
        )

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]


@dataclass
class SentencePieceVocabulary:
    """Wrapper for a SentencePiece model. It adds no BOS or EOS token.

    The model prepends a space to its input. To compensate, each text is prefixed with a space before splitting,
    and each piece's leading space is removed before encoding.
    """

    definition: bytes

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def splits_words(self) -> bool:
        tokens = self.processor.id_to_piece(list(range(len(self.processor))))
        return self.processor.normalize("a  b ") == "▁a▁▁b▁" and not any(
            "▁" in token.lstrip("▁") for token in tokens
        )

    def texts(self, strings: pa.Array) -> TextBuffer:
        return TextBuffer.of(
            pc.if_else(
                pc.equal(strings, ""),
                strings,
                pc.binary_replace_slice(strings, 0, 0, " "),
            )
        )

    def boundaries(self, texts: TextBuffer) -> np.ndarray:
        """Return split offsets at single spaces between words. 0x81 is the last byte of the space marker, U+2581."""
        prev_byte = texts.data[:-2]
        curr_byte = texts.data[1:-1]
        next_byte = texts.data[2:]
        is_single_space = (
            (curr_byte == 0x20)
            & (prev_byte != 0x20)
            & (prev_byte != 0x81)
            & (next_byte != 0x20)
        )
        return _find_boundaries(
            texts, self.splits_words and is_single_space, slice(1, -1)
        )

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.processor.encode([piece[1:] for piece in pieces], num_threads=1)


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def load_vocabulary(path: str | os.PathLike) -> Vocabulary:
    """Load a ``.json`` or ``.model`` file. It is serialized with the tasks, so executors need no access to the path."""
    path = Path(path)
    classes_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if path.suffix not in classes_by_suffix:
        raise ValueError(
            f"{path.name} is neither a tokenizers file (.json) nor a SentencePiece model (.model)."
        )
    return classes_by_suffix[path.suffix](path.read_bytes())


@dataclass
class PieceEncoder:
    """Encodes texts piece by piece, applying ``summary`` to the token ids and caching the result for short pieces."""

    vocabulary: Vocabulary
    summary: Callable[[list[int]], object]
    summary_type: pa.DataType
    memo: dict = field(default_factory=dict)

    def __call__(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the summary of each piece and the per-text offsets into those summaries."""
        texts = self.vocabulary.texts(strings)
        boundaries = self.vocabulary.boundaries(texts)
        pieces = texts.cut(boundaries).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        summaries = list(map(self.memo.get, unique_pieces))
        cache_misses = [
            index for index, summary in enumerate(summaries) if summary is None
        ]
        if len(self.memo) + len(cache_misses) > _MEMO_PIECES:
            self.memo.clear()
        for index, ids in zip(
            cache_misses,
            self._encode(pieces.dictionary.take(pa.array(cache_misses, pa.int64()))),
        ):
            summaries[index] = self.summary(ids)
            if len(unique_pieces[index]) <= _MEMO_PIECE_BYTES:
                self.memo[unique_pieces[index]] = summaries[index]
        return pa.array(summaries, self.summary_type).take(
            pieces.indices
        ), np.searchsorted(boundaries, texts.offsets)

    def _encode(self, pieces: pa.Array) -> Iterator[list[int]]:
        for rows in slice_by_bytes(pieces, _MAX_BYTES_PER_CALL):
            yield from self.vocabulary.encode(
                pieces[rows].cast(pa.large_string()).to_pylist()
            )
