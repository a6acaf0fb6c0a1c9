"""Word-level suffix array over one shard of documents, with words encoded as integers."""

from typing import NamedTuple

import numpy as np

from citeloom.llm.arrays import run_starts

# Sentinel that matches no code, not even another separator, so matches never span it.
SEPARATOR = -1


class SuffixMatches(NamedTuple):
    """For each query suffix, the first `length` words occur at positions `order[low:high]`."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array of separator-terminated `codes`. `order` holds the sorted suffix positions."""

    def __init__(self, codes: np.ndarray):
        separators = np.flatnonzero(codes == SEPARATOR)
        remapped_codes = codes.astype(np.int64) + len(separators)
        remapped_codes[separators] = np.arange(len(separators))
        self.codes = codes
        self.order = sort_suffixes(remapped_codes)
        self._places = np.empty(len(codes), np.int32)
        self._places[self.order] = np.arange(len(codes))

    def search(
        self, query: np.ndarray, max_lengths: np.ndarray | None = None
    ) -> SuffixMatches:
        """Binary-search for the longest match of each suffix of a separator-terminated query.

        `max_lengths` caps each suffix's match and must be constant between separators. Match
        lengths double until they fail, then extend in halving steps, so n words take 2 log n steps.
        """
        word_bounds = np.cumsum(
            np.bincount(self.codes - SEPARATOR, minlength=query.max(initial=0) + 2)
        )
        intervals = np.where(
            query == SEPARATOR, 0, word_bounds.astype(np.int32)[[query, query + 1]]
        )
        length = (intervals[0] < intervals[1]).astype(np.int64)

        def extend_matches(
            suffixes: np.ndarray, step: int, step_intervals: np.ndarray
        ) -> None:
            if max_lengths is not None:
                suffixes = suffixes[length[suffixes] + step <= max_lengths[suffixes]]
            suffixes = suffixes[step_intervals[1, suffixes + length[suffixes]] > 0]
            depth, (low, high) = length[suffixes], intervals[:, suffixes]
            low = self._first_not_below(
                step_intervals[0, suffixes + depth], depth, low, high
            )
            high = self._first_not_below(
                step_intervals[1, suffixes + depth], depth, low, high
            )
            has_match = low < high
            intervals[:, suffixes[has_match]] = low[has_match], high[has_match]
            length[suffixes[has_match]] += step

        levels, step = [], 1
        while (is_active := length == step).any():
            levels.append((step, intervals * is_active))
            extend_matches(np.flatnonzero(is_active), *levels[-1])
            step *= 2
        for step, step_intervals in reversed(levels):
            extend_matches(np.flatnonzero(length > step), step, step_intervals)
        return SuffixMatches(length, *intervals)

    def _first_not_below(
        self,
        target_rank: np.ndarray,
        depth: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Find the lower bound of `target_rank` in each interval `order[low:high]`.

        Suffixes with a common prefix of `depth` words are sorted by the rank of their remainder.
        """
        low = low.astype(np.int64)
        high = high.astype(np.int64)
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = (
                self._places[self.order[middle] + depth[pending]] < target_rank[pending]
            )
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007).

    Codes must be non-negative, and the last one must be unique.
    """
    size = len(codes)
    base = max(size, int(codes.max(initial=0)) + 1)
    order = np.arange(size)
    tied = np.arange(size)
    rank = codes.astype(np.int64)
    prefix_len = 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * base + rank.take(starts + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        starts = starts[key_order]
        is_run_start = run_starts(keys[key_order])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len *= 2
    return order
