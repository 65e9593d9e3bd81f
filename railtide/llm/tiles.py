"""Set similarity join over bounded-size tiles: prune pairs by bitmap, then verify the remaining candidates exactly.

The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference, so an XOR and a
popcount give an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2020), with no false negatives.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import (
    map_batches,
    map_small_groups,
    offsets,
    expand_ranges,
    run_bounds,
    unpack_binary_column,
)
from railtide.llm.scratch import persist_to_scratch
from railtide.operators.skew import join_with_skew_handling

# Approximate limit on the total shingles on each side of a tile. Bitmaps use one to two bytes per shingle.
_SHINGLES_PER_SIDE = 2**22
_WORDS_PER_BATCH = 2**20
_MAX_TRACKED_GROUPS = 6


def find_similar_pairs(
    memberships: DataFrame, sets: DataFrame, threshold: Fraction, tile_side: int
) -> DataFrame:
    """Return similar left-right pairs ``(a, b, jaccard)`` in the same candidate group but different components.

    ``memberships`` has rows of ``(meeting, is_host, node, size, component, index)``, where ``meeting`` is the group
    key, ``is_host`` marks the left side, and ``index`` is the position of the group's shingle in the node's prefix.
    Each group is partitioned into a grid of tiles with at most about ``tile_side`` nodes per side, and only pairs that
    pass the filters leave a tile. A pair that also shares one of the immediately preceding shingles is skipped,
    because that earlier group handles it.
    """
    padding = F.col("is_host").cast("long")
    previous_shingles = (
        F.coalesce(F.get("prefix", F.col("index") - 1 - i), padding)
        for i in range(_MAX_TRACKED_GROUPS)
    )
    assignments = _assign_tiles(memberships, tile_side).join(
        sets.select("node", "bitmap", "prefix").dropna(), "node"
    )
    assignments = assignments.withColumn("earlier", F.array(*previous_shingles)).drop(
        "prefix", "index"
    )
    candidates = persist_to_scratch(
        map_small_groups(
            assignments,
            "tile",
            partial(_filter_by_bitmap, threshold),
            "a bigint, b bigint",
        ).distinct()
    )
    for side in ("a", "b"):
        candidates = candidates.join(
            sets.select("node", "shingles").dropna().toDF(side, f"{side}_shingles"),
            side,
        )
    return persist_to_scratch(
        map_batches(
            candidates,
            partial(_verify_pairs, threshold),
            "a bigint, b bigint, jaccard double",
        )
    )


def count_skewed_pairs(memberships: DataFrame, tile_side: int) -> float:
    """Count the pairs in candidate groups that have more than ``tile_side`` nodes on both sides."""
    group_sizes = memberships.groupBy("meeting").agg(
        F.count_if("is_host").alias("hosts"), F.count("*").alias("everyone")
    )
    n_right = F.col("everyone") - F.col("hosts")
    skewed_groups = group_sizes.filter(F.least("hosts", n_right) > tile_side)
    return (
        skewed_groups.agg(F.sum(F.col("hosts").cast("double") * n_right)).first()[0]
        or 0.0
    )


def _assign_tiles(memberships: DataFrame, tile_side: int) -> DataFrame:
    """Replicate each left node across one row of its group's tile grid, and each right node across one column."""
    is_left = F.col("is_host")
    clamped_size = F.least(
        F.greatest("size", F.lit(_SHINGLES_PER_SIDE // tile_side)),
        F.lit(_SHINGLES_PER_SIDE),
    )
    grids = memberships.groupBy("meeting").agg(
        F.ceil(F.sum(F.when(is_left, clamped_size)) / _SHINGLES_PER_SIDE).alias(
            "n_rows"
        ),
        F.ceil(F.sum(F.when(~is_left, clamped_size)) / _SHINGLES_PER_SIDE).alias(
            "n_columns"
        ),
    )
    replica_indices = F.sequence(
        F.lit(0), F.when(is_left, F.col("n_columns")).otherwise(F.col("n_rows")) - 1
    )
    replicated = join_with_skew_handling(
        memberships, grids.dropna(), "meeting", "inner"
    ).withColumn("across", F.explode(replica_indices))
    row = F.when(is_left, F.pmod(F.xxhash64("node"), "n_rows")).otherwise(
        F.col("across")
    )
    column = F.when(is_left, F.col("across")).otherwise(
        F.pmod(F.xxhash64("node"), "n_columns")
    )
    tile = F.xxhash64("meeting", row, column).alias("tile")
    return replicated.select(tile, "is_host", "node", "size", "component", "index")


def _filter_by_bitmap(threshold: Fraction, seats: pa.RecordBatch) -> pa.RecordBatch:
    """Apply the bitmap filter at each tile's minimum bitmap width, processing tiles of equal width together."""
    tile_bounds = run_bounds(seats["tile"].to_numpy())
    n_words = pc.binary_length(seats["bitmap"]).to_numpy() // 8
    widths = np.repeat(
        np.minimum.reduceat(n_words, tile_bounds[:-1]), np.diff(tile_bounds)
    )
    pairs = np.hstack(
        [
            _find_candidate_pairs(seats.filter(widths == width), width, threshold)
            for width in np.unique(widths)
        ]
    )
    return pa.record_batch({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})


def _find_candidate_pairs(
    seats: pa.RecordBatch, width: int, threshold: Fraction
) -> np.ndarray:
    tile, node, size, component = (
        seats[name].to_numpy() for name in ("tile", "node", "size", "component")
    )
    bitmap_words, bounds = unpack_binary_column(seats["bitmap"], np.uint64)
    bitmaps = np.bitwise_xor.reduceat(
        bitmap_words.reshape(-1, width), bounds[:-1] // width
    )
    previous_shingles = seats["earlier"].flatten().to_numpy().reshape(len(seats), -1)
    is_left = seats["is_host"].to_numpy(zero_copy_only=False)
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    right_starts = np.searchsorted(tile[right_rows], tile[left_rows])
    right_counts = (
        np.searchsorted(tile[right_rows], tile[left_rows], "right") - right_starts
    )

    candidates = [np.empty((2, 0), np.int64)]
    chunk_bounds = run_bounds(offsets(right_counts)[:-1] * width // _WORDS_PER_BATCH)
    for chunk in map(slice, chunk_bounds[:-1], chunk_bounds[1:]):
        left_indices, right_indices = expand_ranges(
            right_starts[chunk], right_counts[chunk]
        )
        pairs = np.stack([left_rows[chunk][left_indices], right_rows[right_indices]])
        passes_size_filter = _meets_threshold(
            size[pairs].min(axis=0), size[pairs].sum(axis=0), threshold
        )
        a, b = pairs = pairs[
            :, passes_size_filter & (component[pairs[0]] != component[pairs[1]])
        ]
        hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        total_size = size[a] + size[b]
        a, b = pairs = pairs[
            :,
            _meets_threshold(
                (total_size - hamming_distance) // 2, total_size, threshold
            ),
        ]
        shares_previous_shingle = (
            previous_shingles[a, :, None] == previous_shingles[b, None, :]
        ).any(axis=(1, 2))
        candidates.append(node[pairs[:, ~shares_previous_shingle]])
    return np.hstack(candidates)


def _verify_pairs(threshold: Fraction, pairs: pa.RecordBatch) -> pa.RecordBatch:
    (a, a_bounds), (b, b_bounds) = (
        unpack_binary_column(pairs[name], np.uint64)
        for name in ("a_shingles", "b_shingles")
    )
    overlaps = np.fromiter(
        map(
            _intersection_size, np.split(a, a_bounds[1:-1]), np.split(b, b_bounds[1:-1])
        ),
        np.int64,
    )
    total_size = np.diff(a_bounds) + np.diff(b_bounds)
    scored_pairs = pa.record_batch(
        {
            "a": pairs["a"],
            "b": pairs["b"],
            "jaccard": overlaps / (total_size - overlaps),
        }
    )
    return scored_pairs.filter(_meets_threshold(overlaps, total_size, threshold))


def _intersection_size(sorted_a: np.ndarray, sorted_b: np.ndarray) -> int:
    return np.count_nonzero(sorted_a[sorted_a[:-1].searchsorted(sorted_b)] == sorted_b)


def _meets_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
