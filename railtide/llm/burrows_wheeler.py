"""Longest common prefix (LCP) array of a shard, computed from its Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), vectorized over each level of the search.
"""

import numpy as np

from railtide.llm.batches import is_run_start, expand_ranges, run_bounds

# Symbols are below 2 ** 9, so seven of them fit in one sort key.
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``symbols`` must end in a unique 0 sentinel."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffixes = np.argsort(keys)
    ranks = np.empty(size, np.int32)
    prefix_length = _SYMBOLS_PER_KEY
    positions = np.arange(size)
    tied_suffixes = suffixes
    keys = keys[suffixes]
    while True:
        is_first = is_run_start(keys)
        ranks[tied_suffixes] = groups = np.maximum.accumulate(positions * is_first)
        tied_indices = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        if not len(tied_indices):
            return suffixes
        positions = positions[tied_indices]
        tied_suffixes = tied_suffixes[tied_indices]
        keys = groups[tied_indices] * size + ranks[tied_suffixes + prefix_length]
        order = np.argsort(keys, kind="stable")
        suffixes[positions] = tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        prefix_length = 2 * prefix_length


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix with its predecessor, capped at ``limit``.

    Level ``n`` of the search extends the intervals of ``n``-symbol strings backwards by one symbol. If a new interval
    ends at a boundary that no shorter string ended at, the two adjacent suffixes have an LCP of exactly ``n``. Only
    these intervals are extended further. Boundaries still unvisited after the last level have an LCP >= ``limit``.
    """
    runs = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(bwt)], np.int32)
    for length in range(limit):
        starts, ends = runs.extended_backwards(starts, ends)
        is_new = lcp.take(ends) == limit
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
        if not len(ends):
            break
    return lcp[:-1]


class _RunLengthBWT:
    """Run-length encoded BWT, which makes wide intervals of repetitive text cheap to extend."""

    def __init__(self, bwt: np.ndarray):
        bounds = run_bounds(bwt)
        starts = bounds[:-1]
        ends = bounds[1:]
        lengths = np.diff(bounds)
        self._run_at = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)

        symbol_order = np.argsort(bwt[starts], kind="stable")
        starts = starts[symbol_order]
        ends = ends[symbol_order]
        lengths = lengths[symbol_order]
        is_first = is_run_start(bwt[starts])
        previous_end = np.where(is_first, 0, np.roll(ends, 1))
        next_start = np.roll(np.where(is_first, len(bwt), starts), -1)
        last_to_first = np.cumsum(lengths) - ends
        self._runs = np.empty((len(starts), 5), np.int32)
        self._runs[symbol_order] = np.stack(
            [starts, ends, previous_end, next_start, last_to_first], 1, dtype=np.int32
        )

    def extended_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-symbol left extensions of the given disjoint suffix array intervals."""
        first_runs = self._run_at.take(starts)
        interval_indices, runs = expand_ranges(
            first_runs, self._run_at.take(ends - 1) - first_runs + 1
        )
        starts = starts[interval_indices]
        ends = ends[interval_indices]
        run_start, run_end, previous_end, next_start, last_to_first = self._runs.take(
            runs, axis=0
        ).T
        new_starts = (np.maximum(run_start, starts) + last_to_first).compress(
            previous_end <= starts
        )
        new_ends = (np.minimum(run_end, ends) + last_to_first).compress(
            next_start >= ends
        )
        return np.sort(new_starts), np.sort(new_ends)
