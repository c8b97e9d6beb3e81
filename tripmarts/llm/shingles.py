"""Hashed word shingle sets for a batch of texts, with exact Jaccard similarity checks."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmarts.llm.arrays import (
    WHITE_SPACE,
    TextBuffer,
    slice_by_bytes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    unique_per_segment,
    segment_sums,
)

_SKETCH_BITS_PER_SHINGLE = 8


def _hashed_shingles(
    strings: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    texts = TextBuffer.of(pc.ascii_lower(strings))
    starts, ends = texts.runs(~WHITE_SPACE)
    word_offsets = np.searchsorted(starts, texts.offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that the hash of a text shorter than one shingle does not depend on the next text.
    word_hashes = np.zeros(len(starts) + shingle_words * (len(texts) + 1), np.uint64)
    word_hashes[
        np.arange(len(starts)) + shingle_words * offsets_to_segment_ids(word_offsets)
    ] = texts.hashes(starts, ends)
    hashes = np.zeros(len(word_hashes) - shingle_words, np.uint64)
    for i in range(shingle_words):
        hashes = mix64(hashes ^ word_hashes[i : i - shingle_words])

    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    padded_starts = word_offsets[:-1] + shingle_words * np.arange(len(texts))
    return (
        hashes[
            np.arange(counts.sum())
            + np.repeat(padded_starts - sizes_to_offsets(counts)[:-1], counts)
        ],
        counts,
    )


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set i is ``shingles[offsets[i]:offsets[i + 1]]``, sorted in ascending order."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, shingle_words: int) -> Self:
        batches = [strings[row_slice] for row_slice in slice_by_bytes(strings)] or [
            strings
        ]
        hashes, counts = zip(
            *(_hashed_shingles(batch, shingle_words) for batch in batches)
        )
        return cls(
            *unique_per_segment(
                np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts))
            )
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.shingles[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def handles(self) -> np.ndarray:
        """Return a 64-bit hash of each set, with the lowest bit cleared."""
        return segment_sums(self.shingles, self.offsets).view(np.int64) & ~1

    def checks(self) -> np.ndarray:
        """Return a secondary 64-bit hash of each set, used to resolve collisions in ``handles``."""
        return segment_sums(mix64(self.shingles), self.offsets).view(np.int64)

    def parity_sketches(self) -> np.ndarray:
        """Return a parity bit vector per set. The Hamming distance of two vectors is a lower bound on that of their sets."""
        n_sets = len(self.sizes)
        n_bits = 64 * (
            1 + _SKETCH_BITS_PER_SHINGLE * len(self.shingles) // (64 * n_sets)
        )
        counts = np.zeros(n_sets * n_bits, np.uint8)
        np.add.at(
            counts,
            offsets_to_segment_ids(self.offsets) * n_bits
            + (self.shingles % n_bits).view(np.int64),
            np.uint8(1),
        )
        return np.packbits(counts & 1).view(np.uint64).reshape(n_sets, -1)


def find_spanning_edges(
    sets: ShingleSets, roots: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return spanning forest edges of the similarity graph. Sets with the same root count as already connected."""
    sizes = sets.sizes
    sketches = sets.parity_sketches()
    components = roots.copy()
    max_distance_ratio = (1 - threshold) / (1 + threshold)

    def is_within_threshold(distance, total_size):
        return (
            distance * max_distance_ratio.denominator
            <= total_size * max_distance_ratio.numerator
        )

    edges = []
    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        lower_bounds = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            is_within_threshold(lower_bounds, sizes[i] + sizes[candidates])
        ].tolist():
            if components[j] == components[i]:
                continue
            distance = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
            if is_within_threshold(distance, sizes[i] + sizes[j]):
                edges.append((i, j))
                components[components == components[j]] = components[i]
    return np.array(edges, np.int64).reshape(-1, 2)
