"""Split texts into overlapping excerpts so that identical windows always fall in excerpts with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the lowest hash.
It depends only on the window's own bytes. An excerpt holds consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from railtide.llm.batches import is_run_start, expand_ranges

MAX_WINDOWS = 2048

_WINDOWS_PER_BATCH = 16_384
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's text index, start offset, length, anchor hash and anchor selection count."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    sightings: np.ndarray


def split_into_excerpts(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Excerpts:
    """Split the concatenated texts in ``data`` so that each window belongs to exactly one excerpt.

    Every text must be at least ``window_size`` bytes long.
    """
    changes, anchors = _find_anchor_changes(data, window_size, anchor_length)
    window_ends = offsets[1:] - window_size + 1
    split_points = np.unique(np.concatenate([changes, offsets[:-1], window_ends]))
    text_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = split_points[:-1][in_bounds]
    n_windows = np.diff(split_points)[in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    # In periodic text the same anchor recurs every few bytes. Merge these runs, then split them into fixed-size chunks.
    run_starts = np.flatnonzero(is_run_start(text_indices) | is_run_start(anchors))
    n_windows = np.add.reduceat(n_windows, run_starts)
    anchor_counts = np.diff(run_starts, append=len(starts))
    run_index, chunk_index = expand_ranges(
        np.zeros_like(run_starts), -(-n_windows // MAX_WINDOWS)
    )
    run_start = run_starts[run_index]
    chunk_offset = chunk_index * MAX_WINDOWS
    lengths = (
        np.minimum(n_windows[run_index] - chunk_offset, MAX_WINDOWS) + window_size - 1
    )
    starts = starts[run_start] + chunk_offset - offsets[text_indices[run_start]]
    return Excerpts(
        text_indices[run_start],
        starts,
        lengths,
        anchors[run_start].view(np.int64),
        anchor_counts[run_index],
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the anchor position changes, and the hashes of the new anchors."""
    indices = np.arange(_WINDOWS_PER_BATCH + window_size, dtype=np.uint64)
    batch_results = []
    hash_steps = [
        (step, np.uint64(pow(_HASH_MULTIPLIER, step, 2**64)))
        for step in _doubling_steps(anchor_length)
    ]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ] * np.uint64(_HASH_MULTIPLIER)
        for step, factor in hash_steps:
            hashes = hashes[:-step] * factor + hashes[step:]
        minimizers = (hashes & ~_POSITION_MASK) | indices[: len(hashes)]
        for step in _doubling_steps(window_size - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changes = np.flatnonzero(is_run_start(minimizers))
        positions = (minimizers[changes] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (changes + batch_start, positions + batch_start, hashes[positions])
        )
    changes, positions, anchors = map(np.concatenate, zip(*batch_results))
    is_new_anchor = is_run_start(positions)
    return changes[is_new_anchor], anchors[is_new_anchor]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to ``width`` by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step
