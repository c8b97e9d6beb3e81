"""NumPy views of Arrow batches, for vectorized processing of megabytes of text at a time instead of row by row."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch. Temporary arrays use about 30 times as much memory.
BATCH_BYTES = 1 << 20

# Masks that keep the first 0 to 8 bytes of a little-endian word.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def make_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = make_byte_lookup(b" \t\n\v\f\r")
DIGITS = make_byte_lookup(b"0123456789")
UPPERCASE = make_byte_lookup(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = make_byte_lookup(b"abcdefghijklmnopqrstuvwxyz") | UPPERCASE
PUNCTUATION = make_byte_lookup(b".,;:!?")
NON_ASCII = np.arange(256) >= 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. The segments must cover ``values``."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(segment_sums(is_first[:-1], offsets))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def find_in_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def slice_by_bytes(
    strings: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a column into slices of about ``batch_bytes`` bytes. A longer string gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_in_batches(
    function: Callable[[pa.Array], pa.Array], strings: pa.Array
) -> pa.Array:
    """Apply ``function`` in batches of bounded size. It must return one result per string."""
    return pa.concat_arrays(
        [function(strings[row_slice]) for row_slice in slice_by_bytes(strings)]
        or [function(strings)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of UTF-8 texts, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column. Nulls are treated as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def cut(self, positions: np.ndarray) -> pa.LargeBinaryArray:
        """Return zero-copy slices of the bytes between consecutive positions."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(positions, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(positions) - 1, buffers)

    def runs(self, byte_lookup: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal byte runs matching a ``make_byte_lookup`` table, within each text."""
        is_match = byte_lookup[self.data]
        continues_run = np.zeros(len(is_match) + 1, bool)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(is_match & ~continues_run[:-1]),
            np.flatnonzero(is_match & ~continues_run[1:]) + 1,
        )

    def eight_bytes(self, starts: np.ndarray) -> np.ndarray:
        """Read the eight bytes at each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        offsets = sizes_to_offsets((ends - starts + 7) // 8)
        span_ids = offsets_to_segment_ids(offsets)
        block_indices = np.arange(len(span_ids)) - offsets[span_ids]
        block_starts = starts[span_ids] + 8 * block_indices
        blocks = (
            self.eight_bytes(block_starts)
            & LEADING_BYTE_MASKS[np.minimum(ends[span_ids] - block_starts, 8)]
        )
        sums = segment_sums(
            mix64(blocks + block_indices.view(np.uint64) * _GOLDEN), offsets
        )
        return sums + (ends - starts).view(np.uint64)
