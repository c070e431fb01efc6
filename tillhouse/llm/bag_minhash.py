"""BagMinHash signatures (Ertl, 2018) for multisets (bags) of word shingles.

The probability that two signatures match in a given slot equals the weighted Jaccard similarity of
their bags: the sum of per-shingle minimum counts divided by the sum of per-shingle maximum counts.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    row_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_starts,
)
from tillhouse.llm.words import EncodedWords, hash_texts

_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lowercased word shingles into a ragged array of sorted rows, keeping duplicates.

    A text with fewer than ``width`` words, including an empty text, is padded to a single shingle.
    """
    words = EncodedWords.split(texts)
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_texts(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    starts, offsets = window_starts(padded_offsets, width)
    shingles = window_hashes(padded, width)[starts]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    return shingles, offsets


def rehash_by_occurrence(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Give each occurrence of a shingle a distinct hash, so multiset intersection reduces to set intersection."""
    occurrence_indices = concat_ranges(
        0, np.diff(run_offsets(shingles, row_indices(offsets)))
    )
    return shingles + occurrence_indices.astype(np.uint64) * GOLDEN_GAMMA


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, slots: int
) -> np.ndarray:
    """Compute a signature of ``slots`` 32-bit values for each bag.

    Each unit of a shingle's weight has a rate-1 Poisson process whose points are assigned to random
    slots, and each slot keeps its earliest point. Instead of simulating units individually, the weight
    ranges (0, 1], (1, 2], (2, 4], etc. each share one process with their combined rate, and random bits
    bisect the range to assign each point to a unit. A point is accepted if the bag contains that unit.
    A process terminates once it passes the latest point still stored in its signature.
    """
    rows = row_indices(offsets)
    runs = run_offsets(shingles, rows)
    weights = np.diff(runs)
    level_counts = np.frexp(weights - 1)[1] + 1
    levels = concat_ranges(0, level_counts).astype(np.uint64)
    lower_bounds = (np.uint64(1) << levels) >> np.uint64(1)
    rates = np.maximum(lower_bounds, np.uint64(1))
    units = np.repeat(weights, level_counts).astype(np.uint64) - lower_bounds
    seeds = mix64(np.repeat(shingles[runs[:-1]], level_counts) + levels)
    rows = np.repeat(rows[runs[:-1]], level_counts)

    min_points = np.full((len(offsets) - 1, slots), np.iinfo(np.uint64).max)
    elapsed = np.zeros(len(seeds), np.float32)
    num_draws = 0
    while len(seeds):
        steps = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )[:, None] + np.uint64(1)
        interval_bits = mix64(seeds + steps * GOLDEN_GAMMA)
        slot_bits = mix64(interval_bits)
        intervals = -np.log(((interval_bits >> np.uint64(11)) + 0.5) * 2.0**-53) / rates
        arrival_times = elapsed + np.cumsum(intervals, axis=0, dtype=np.float32)
        # The high 32 bits hold the arrival time as a sort key. The low 32 bits hold a hash that is
        # independent of platform-specific floating-point rounding.
        points = (arrival_times.view(np.uint32).astype(np.uint64) << _HALF_BITS) | (
            interval_bits & _LOW_32_MASK
        )
        flat_indices = rows * slots + (
            ((slot_bits >> _HALF_BITS) * np.uint64(slots)) >> _HALF_BITS
        ).view(np.int64)
        is_accepted = (slot_bits & (rates - np.uint64(1))) < units
        np.minimum.at(
            min_points.reshape(-1), flat_indices[is_accepted], points[is_accepted]
        )
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[rows])
        seeds = seeds[active]
        rates = rates[active]
        units = units[active]
        rows = rows[active]
        elapsed = arrival_times[-1][active]
        num_draws += len(steps)
    return min_points.astype(np.uint32)
