"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands. Each set gets signatures
for its own band and the one below, and a pair is matched in the band of its smaller set. Within a band, the
similarity threshold bounds the pair's Hamming distance (the number of shingles in which they differ).

The shingle domain is partitioned into enough groups that at least one contains at most ``errors`` differences, and
each group is split into ``parts`` parts. A signature hashes a set's shingles in all but ``errors`` parts of a group.
Every such subset of parts is enumerated, so one of them excludes all differences and yields a shared signature.

A few extra groups are added so that similar sets share several signatures. This lets nearly every set omit its empty
signatures, and prunes candidate pairs that share only a few, such as documents with one passage in common.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from tripmarts.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tripmarts.llm.shingles import ShingleSets


@dataclass(frozen=True)
class _Band:
    """A batch of sets, each partitioned for one size band.

    ``numbers``, ``distances`` and ``margins`` have one entry per set: the band ID, the band's maximum Hamming
    distance, and how many differences beyond that maximum are needed to change every non-empty signature.
    ``offsets`` delimits each set's rows in ``contents``, which has one row per group and holds the sum of the
    shingle hashes in each part.
    """

    numbers: np.ndarray
    distances: np.ndarray
    margins: np.ndarray
    offsets: np.ndarray
    contents: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction
    parts: int = 3
    errors: int = 1

    def signatures(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each signature's set index and hash. The hash's lowest bit distinguishes a set's two bands."""
        set_ids, hashes = zip(*(self._sign(band) for band in self._bands(sets)))
        return np.concatenate(set_ids), np.concatenate(hashes)

    def quorums(self, sets: ShingleSets) -> np.ndarray:
        """Return the minimum number of signatures each set shares in one band with any similar, non-identical set."""
        return np.maximum(np.minimum(*(band.margins for band in self._bands(sets))), 1)

    def _bands(self, sets: ShingleSets) -> list[_Band]:
        upper_bounds = [0]
        while upper_bounds[-1] < sets.sizes.max(initial=0):
            upper_bounds.append(
                max(upper_bounds[-1] + 1, math.floor(upper_bounds[-1] / self.threshold))
            )
        max_distances = [
            math.floor(bound / self.threshold) - bound for bound in upper_bounds
        ]
        band_ids = np.searchsorted(upper_bounds, sets.sizes)
        return [
            self._partition(sets, ids, np.take(max_distances, ids, mode="clip"))
            for ids in (band_ids, band_ids - 1)
        ]

    def _partition(
        self, sets: ShingleSets, band_ids: np.ndarray, max_distances: np.ndarray
    ) -> _Band:
        min_groups = max_distances // (self.errors + 1) + 1
        extra_groups = 1 + np.sqrt(min_groups).astype(np.int64) // 2 + min_groups // 32
        offsets = sizes_to_offsets(min_groups + extra_groups)
        part_ids = (sets.shingles >> 33).view(np.int64) * np.repeat(
            np.diff(offsets) * self.parts, sets.sizes
        ) >> 31
        part_sums = np.zeros(offsets[-1] * self.parts, np.uint64)
        np.add.at(
            part_sums,
            np.repeat(offsets[:-1] * self.parts, sets.sizes) + part_ids,
            sets.shingles,
        )
        part_sums = part_sums.reshape(-1, self.parts)
        min_changes = np.minimum(np.count_nonzero(part_sums, axis=1), self.errors + 1)
        return _Band(
            band_ids,
            max_distances,
            segment_sums(min_changes, offsets) - max_distances,
            offsets,
            part_sums,
        )

    def _sign(self, band: _Band) -> tuple[np.ndarray, np.ndarray]:
        subsets = list(combinations(range(self.parts), self.parts - self.errors))
        subset_sums = np.stack(
            [sum(band.contents[:, part] for part in subset) for subset in subsets],
            axis=1,
        )
        group_to_set = offsets_to_segment_ids(band.offsets)
        emit_mask = ((subset_sums != 0) | (band.margins <= 0)[group_to_set, None]) & (
            band.distances > 0
        )[group_to_set, None]
        group_ids, subset_ids = np.nonzero(emit_mask)
        set_ids = group_to_set[group_ids]
        salts = (
            band.numbers[set_ids] << 32
            | (group_ids - band.offsets[set_ids]) * len(subsets) + subset_ids
        )
        hashes = (
            subset_sums[group_ids, subset_ids] + mix64(salts.view(np.uint64))
        ).view(np.int64)
        return set_ids, hashes & ~1 | band.numbers[set_ids] & 1
