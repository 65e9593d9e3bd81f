"""Hash texts into word shingles and select each text's rarest shingles by exact corpus-wide counts.

A corpus has about one shingle per word, too many for one row each. Texts are partitioned into *blocks* and the hash
space into *buckets*, with one packed row per (block, bucket) pair. Counts are pre-aggregated per block, so a very
common shingle does not skew its bucket. Each bucket returns totals only for shingles that occur more than once.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railtide.functions.basics import floor_div
from railtide.llm.batches import (
    is_run_start,
    map_batches,
    map_cogroups,
    map_groups,
    offsets,
    pack_binary_column,
    expand_ranges,
    run_bounds,
    unpack_binary_column,
)
from railtide.llm.scratch import persist_to_scratch

_BITS_PER_SHINGLE = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_COUNTS_SCHEMA = "block bigint, bucket bigint, residues binary, counts binary"
_SHINGLE_SETS_SCHEMA = "node bigint, size bigint, shingles binary, bitmap binary, prefix array<bigint>, n_hosted bigint"


def build_shingle_sets(
    texts: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build shingle sets from persisted, distinct ``(node, n_bytes, text)`` rows stored in ascending node order.

    Every row gets its set ``size``. For prefix filtering (Bayardo, Ma and Srikant, 2007), shingles are ordered by
    ascending frequency, so similar sets must have overlapping prefixes. ``prefix`` lists the prefix shingles that also
    occur elsewhere; only the first ``n_hosted`` are needed to match a larger set. Texts with a prefix also get their
    sorted ``shingles`` and a ``bitmap``.
    """
    n_texts, n_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    texts_per_block = min(
        max(1, n_texts * block_bytes // (n_bytes + 1)), np.iinfo(np.uint16).max
    )
    n_buckets = n_bytes // (3 * block_bytes) + 1
    blocks = texts.select(
        floor_div(F.col("node"), texts_per_block).alias("block"), "node", "text"
    )
    partial_counts = map_batches(
        blocks, partial(_count_block_shingles, n, n_buckets), _SHINGLE_COUNTS_SCHEMA
    )
    corpus_counts = persist_to_scratch(
        map_groups(
            partial_counts, "bucket", _aggregate_bucket_counts, _SHINGLE_COUNTS_SCHEMA
        )
    )
    return map_cogroups(
        blocks,
        corpus_counts,
        ["block"],
        partial(_build_set_batch, n, n_buckets, threshold),
        _SHINGLE_SETS_SCHEMA,
    )


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_bounds = offsets(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that shingles never cross into the next text and a short text still yields one shingle.
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(word_bounds[1:], n),
        0,
    )
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    n_words = np.diff(word_bounds)
    n_shingles = np.minimum(n_words, np.maximum(n_words - n + 1, 1))
    text_indices, starts = expand_ranges(
        word_bounds[:-1] + n * np.arange(len(texts)), n_shingles
    )
    hashes = hashes[starts]
    bounds = offsets(n_shingles)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first_occurrence = is_run_start(hashes) | is_run_start(text_indices)
    return hashes[is_first_occurrence], offsets(is_first_occurrence)[bounds]


def _to_bucket_codes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each hash as a bucket id and a 32-bit residue. Collisions merge counts, which only inflates frequency."""
    high_mask = np.uint64(0xFFFFFFFF00000000)
    return (
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets) & high_mask)
        | (hashes & ~high_mask)
    ).view(np.int64)


def _count_block_shingles(
    n: int, n_buckets: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, bounds = hash_shingles(texts["text"], n)
    blocks, batches = texts["block"].to_numpy(), []
    block_bounds = run_bounds(blocks)
    for block, block_codes in zip(
        blocks[block_bounds[:-1]],
        np.split(_to_bucket_codes(hashes, n_buckets), bounds[block_bounds[1:-1]]),
    ):
        block_codes.sort()
        code_bounds = run_bounds(block_codes)
        distinct_codes = block_codes[code_bounds[:-1]]
        bucket_bounds = run_bounds(distinct_codes >> 32)
        columns = {
            "block": np.full(len(bucket_bounds) - 1, block),
            "bucket": distinct_codes[bucket_bounds[:-1]] >> 32,
            "residues": pack_binary_column(
                distinct_codes.astype(np.uint32), bucket_bounds
            ),
            "counts": pack_binary_column(
                np.diff(code_bounds).astype(np.uint16), bucket_bounds
            ),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _aggregate_bucket_counts(reports: pa.RecordBatch) -> pa.RecordBatch:
    residues, bounds = unpack_binary_column(reports["residues"], np.uint32)
    sort_keys = residues.astype(np.int64) << 32
    sort_keys |= np.arange(len(residues))
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    residue_bounds = run_bounds(sort_keys >> 32)
    sums = np.add.reduceat(
        unpack_binary_column(reports["counts"], np.uint16)[0][order],
        residue_bounds[:-1],
        dtype=np.int64,
    )
    totals = np.empty(len(residues), np.int64)
    totals[order] = np.repeat(sums, np.diff(residue_bounds))
    repeated_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated_indices, bounds)
    columns = [
        reports["block"],
        reports["bucket"],
        *(
            pack_binary_column(values[repeated_indices], bounds)
            for values in (residues, totals)
        ),
    ]
    return pa.record_batch(columns, names=reports.schema.names).filter(
        np.diff(bounds) > 0
    )


def _build_set_batch(
    n: int,
    n_buckets: int,
    threshold: Fraction,
    texts: pa.RecordBatch,
    answers: pa.RecordBatch,
) -> pa.RecordBatch:
    hashes, bounds = hash_shingles(texts["text"], n)
    counts = _lookup_corpus_counts(_to_bucket_codes(hashes, n_buckets), answers)
    sizes = np.diff(bounds)
    n_singletons = np.diff(offsets(counts == 1)[bounds])
    n_probed = _prefix_lengths(sizes, threshold) - n_singletons
    shingles, bitmaps, prefixes = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((n_probed > 0) & (sizes > 0)):
        text_slice = slice(bounds[row], bounds[row + 1])
        by_frequency = hashes[text_slice][
            np.argsort(counts[text_slice], kind="stable")
        ].view(np.int64)
        prefixes[row] = by_frequency[
            n_singletons[row] : n_singletons[row] + n_probed[row]
        ]
        shingles[row], bitmaps[row] = hashes[text_slice].tobytes(), _build_bitmap(
            by_frequency
        )
    return pa.record_batch(
        {
            "node": texts["node"],
            "size": sizes,
            "shingles": pa.array(shingles, pa.binary()),
            "bitmap": pa.array(bitmaps, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "n_hosted": _prefix_lengths(sizes, 2 * threshold / (1 + threshold))
            - n_singletons,
        }
    )


def _lookup_corpus_counts(codes: np.ndarray, answers: pa.RecordBatch) -> np.ndarray:
    if not answers.num_rows:
        return np.ones_like(codes)
    residues, bounds = unpack_binary_column(answers["residues"], np.uint32)
    repeated_codes = (
        np.repeat(answers["bucket"].to_numpy() << 32, np.diff(bounds)) | residues
    )
    order = np.argsort(repeated_codes)
    repeated_codes = repeated_codes[order]
    totals = unpack_binary_column(answers["counts"], np.int64)[0][order]
    indices = np.searchsorted(repeated_codes[:-1], codes)
    return np.where(repeated_codes[indices] == codes, totals[indices], 1)


def _prefix_lengths(sizes: np.ndarray, min_overlap: Fraction) -> np.ndarray:
    """Return the prefix length each set needs to find matches sharing at least ``min_overlap`` of its elements."""
    return (
        sizes
        * (min_overlap.denominator - min_overlap.numerator)
        // min_overlap.denominator
        + 1
    )


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap where each shingle flips one bit. Its power-of-two width allows folding to smaller widths."""
    width = max(64, 2 ** math.ceil(math.log2(_BITS_PER_SHINGLE * len(shingles))))
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1
    ).tobytes()
