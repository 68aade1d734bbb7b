"""Bags of word shingles, and BagMinHash signatures that estimate their weighted Jaccard similarity.

Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets", KDD 2018. A shingle that occurs w
times covers weight levels 1 to w. Each level has a rate-1 Poisson process, seeded by the shingle,
whose arrivals are assigned to random signature slots. Each slot stores its earliest arrival time.
That arrival is equally likely to come from any level in the union of two bags, so their signatures
match in a slot with probability exactly sum(min) / sum(max).

Rather than being enumerated, levels are grouped into ranges (0, 1], (1, 2], (2, 4] and so on. Each
range has one process with the combined rate of its levels, and each arrival picks a level using one
random bit per bisection, so the cost is logarithmic in the weight. A process stops once it passes
the maximum slot value of its bag, which for a long text happens after the first arrival.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliolake.llm.batches import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
)
from foliolake.llm.words import GOLDEN_RATIO_64, Words, mix64

_SLOTS_PER_BATCH = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Bags:
    """Distinct shingle hashes and their counts for a batch of texts, sorted within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build one bag of shingles per text, after lowercasing and splitting on whitespace.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        words = Words.of(pc.utf8_lower(texts.cast(pa.string())))
        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = words.grams(shingle_size)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for bag in np.split(shingles, offsets[1:-1]):
            bag.sort()
        is_run_start = np.append(np.diff(shingles, prepend=shingles[:1]) != 0, True)
        is_run_start[offsets] = True
        starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def between(self, start: int, end: int) -> "Bags":
        """Return the bags from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        span = slice(offsets[0], offsets[-1])
        return Bags(self.shingles[span], self.weights[span], offsets - offsets[0])

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])

    def parities(self, n_words: int) -> np.ndarray:
        """Return a parity bitmap of ``n_words`` 64-bit words for each bag.

        Each shingle occurrence flips one bit, so the Hamming distance between two bitmaps is a
        lower bound on the number of occurrences in which the bags differ.
        """
        bit = (self.shingles % np.uint64(64 * n_words)).view(np.int64)
        positions = lengths_to_group_ids(np.diff(self.offsets)) * 64 * n_words + bit
        flips = np.bincount(
            positions[self.weights % 2 == 1], minlength=len(self) * 64 * n_words
        )
        return np.packbits(flips % 2 == 1).view(np.int64).reshape(len(self), n_words)

    def overlaps(self, other: "Bags") -> np.ndarray:
        """Return the intersection size (sum of minimum weights) of the two bags at each index."""
        intersections = np.zeros(len(self), np.int64)
        for i in np.flatnonzero(np.diff(other.offsets)):
            left = slice(*self.offsets[i : i + 2])
            right = slice(*other.offsets[i : i + 2])
            idx = (
                np.searchsorted(other.shingles[right][:-1], self.shingles[left])
                + right.start
            )
            min_weights = np.minimum(self.weights[left], other.weights[idx])
            intersections[i] = min_weights[
                self.shingles[left] == other.shingles[idx]
            ].sum()
        return intersections


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return the earliest arrival time per bag and slot. Empty bags get infinity in every slot."""
    batch_size = max(1, _SLOTS_PER_BATCH // n_slots)
    batches = (
        bags.between(start, start + batch_size)
        for start in range(0, len(bags), batch_size)
    )
    return np.concatenate(
        [_compute_min_arrival_times(batch, n_slots) for batch in batches]
    )


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per signature and LSH band, seeded with the band index."""
    banded = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for slot in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, slot])
    return keys.view(np.int64)


def _compute_min_arrival_times(bags: Bags, n_slots: int) -> np.ndarray:
    bag_id, seed, width, covered_levels = _build_poisson_processes(bags)
    min_times = np.full((len(bags), n_slots), np.inf)
    last_arrival, n_drawn = np.zeros(len(seed)), 0
    while len(seed):
        # Use the same draw schedule for all processes so floating-point rounding matches across bags.
        draw_ids = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)
        bits = mix64(seed + draw_ids[:, None] * GOLDEN_RATIO_64)
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = last_arrival - np.cumsum(np.log(uniform), axis=0) / width
        bits = mix64(bits)
        slot = ((bits >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)).view(
            np.int64
        )
        level = (bits & _LOW_32_BITS_MASK).view(np.int64) & (width - 1)
        valid_times = np.where(level < covered_levels, times, np.inf)
        np.minimum.at(
            min_times.ravel(), (bag_id * n_slots + slot).ravel(), valid_times.ravel()
        )

        n_drawn += len(draw_ids)
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_id])
        bag_id, seed, width, covered_levels, last_arrival = (
            array[active] for array in (bag_id, seed, width, covered_levels, times[-1])
        )
    return min_times


def _build_poisson_processes(bags: Bags) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, width and covered levels of each level range a weight reaches."""
    bag = lengths_to_group_ids(np.diff(bags.offsets))
    shingles = bags.shingles
    weights = bags.weights
    ranges, low = [], 0
    while True:
        width = max(low, 1)
        ranges.append(
            (
                bag,
                mix64(shingles + np.uint64(low)),
                np.full(len(bag), width),
                weights - low,
            )
        )
        low += width
        remaining = np.flatnonzero(weights > low)
        if not len(remaining):
            return tuple(map(np.concatenate, zip(*ranges)))
        bag = bag[remaining]
        shingles = shingles[remaining]
        weights = weights[remaining]
