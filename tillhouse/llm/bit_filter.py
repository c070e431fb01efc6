"""A fixed-size Bloom filter for pruning non-matching rows before a shuffle."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key's low bits select a 64-bit word. The six bits at each of these shifts select a bit in that word.
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A membership filter with no false negatives.

    The false positive rate grows with the number of keys, so it must be followed by an exact join.
    """

    words: np.ndarray

    @classmethod
    def build(cls, keys: DataFrame, size_bytes: int) -> Self:
        """Build a filter from the 64-bit hashes in column ``key``, collecting at most one row per filter word."""
        words = np.zeros(max(size_bytes // 8, 1), np.int64)
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_index = (F.col("key").bitwiseAND(0xFFFFFFFF) % len(words)).alias("word")
        word_masks = (
            keys.groupBy(word_index)
            .agg(F.bit_or(F.expr(bitmask_expr)).alias("bits"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        keys = keys.view(np.int64)
        words = self.words[(keys & 0xFFFFFFFF) % len(self.words)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                (words[candidates] >> ((keys[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates
