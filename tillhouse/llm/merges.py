"""Apply byte-pair encoding (BPE) merges to batches of sequences."""

import heapq
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import lengths_to_offsets, row_sums

NO_SYMBOL = -1
_NO_RULE = -1
# Each vectorized step applies one merge per sequence, so longer sequences would stall the batch and use a heap instead.
_MAX_VECTORIZED_LENGTH = 256


class MergeRules(NamedTuple):
    """The merged symbol and rank of each pair. Both arrays end with a sentinel that a lookup miss (-1) selects."""

    pairs: pd.Index
    results: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int, int]]) -> Self:
        """Build from (left symbol, right symbol, result, rank) tuples. On equal ranks, the leftmost pair merges first."""
        left, right, results, ranks = np.array(rules, np.int64).reshape(-1, 4).T
        results = np.append(results, NO_SYMBOL).astype(np.int32)
        ranks = np.append(ranks, ranks.max(initial=0) + 1)
        return cls(pd.Index((left << 32) | right), results, ranks)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a ragged array and return the new symbols and offsets. Rows must not be empty."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        keep_mask = np.ones(len(symbols), bool)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._merge_in_step(
            symbols,
            keep_mask,
            np.flatnonzero(np.repeat(is_short, lengths)),
            lengths[is_short],
        )
        if not is_short.all():
            ranks_and_results = zip(
                self.ranks[:-1].tolist(), self.results[:-1].tolist(), strict=True
            )
            rules = dict(zip(self.pairs.tolist(), ranks_and_results, strict=True))
            for row in np.flatnonzero(~is_short):
                span = slice(offsets[row], offsets[row + 1])
                symbols[span], keep_mask[span] = _merge_by_heap(
                    symbols[span].tolist(), rules
                )
        return symbols[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        active: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Repeatedly merge, in place, the lowest-ranked pair of each unfinished sequence. ``active`` indexes their symbols."""
        rule_ids = self._rules_for(symbols[active], symbols[np.roll(active, -1)])
        rule_ids[lengths_to_offsets(lengths)[1:] - 1] = _NO_RULE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_pos = (
                np.minimum.reduceat(
                    (self.ranks[rule_ids] << 32) | np.arange(len(rule_ids)),
                    offsets[:-1],
                )
                & 0xFFFFFFFF
            )
            can_merge = rule_ids[best_pos] != _NO_RULE
            pos = best_pos[can_merge]
            symbols[active[pos]], keep_mask[active[pos + 1]], rule_ids[pos] = (
                self.results[rule_ids[pos]],
                False,
                _NO_RULE,
            )
            with_left = pos[pos > offsets[:-1][can_merge]]
            with_right = pos[pos + 2 < offsets[1:][can_merge]]
            rule_ids[with_left - 1] = self._rules_for(
                symbols[active[with_left - 1]], symbols[active[with_left]]
            )
            rule_ids[with_right] = self._rules_for(
                symbols[active[with_right]], symbols[active[with_right + 2]]
            )
            still_active = np.repeat(can_merge, lengths)
            still_active[pos + 1] = False
            active = active[still_active]
            rule_ids = rule_ids[still_active]
            lengths = lengths[can_merge] - 1

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer((left.astype(np.int64) << 32) | right)


def _merge_by_heap(
    symbols: list[int], rules: dict[int, tuple[int, int]]
) -> tuple[list[int], list[bool]]:
    """Apply the same merges as the vectorized path to one long sequence, and return its symbols and keep mask."""
    length = len(symbols)
    symbols.append(NO_SYMBOL)
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    keep_mask = [True] * length
    heap: list[tuple[int, int, int]] = []

    def get_rule(pos: int) -> tuple[int, int] | None:
        return rules.get((symbols[pos] << 32) | symbols[next_pos[pos]])

    def push_candidate(pos: int) -> None:
        if pos >= 0 and (rule := get_rule(pos)):
            heapq.heappush(heap, (rule[0], pos, rule[1]))

    for position in range(length):
        push_candidate(position)
    while heap:
        rank, position, result = heapq.heappop(heap)
        if keep_mask[position] and get_rule(position) == (rank, result):
            right_pos = next_pos[position]
            symbols[position], keep_mask[right_pos] = result, False
            next_pos[position], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                position,
            )
            push_candidate(prev_pos[position])
            push_candidate(position)
    return symbols[:length], keep_mask
