"""Exact substring deduplication using Burrows-Wheeler indexes over shards of the corpus.

A corpus is too large to index in one task, and sharding by document would miss duplicates across shards. Texts are
therefore split into excerpts, and excerpts that could share a substring go to the same shard (see ``excerpts``). Only
positions and hashes are shuffled until the candidate excerpts are known. Each shard then finds suffixes with a common
prefix of at least the minimum length (see ``burrows_wheeler``), and the matches are joined back to the documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railtide.functions.basics import evaluate_once
from railtide.llm.batches import map_batches, map_groups, unpack_binary_column
from railtide.llm.burrows_wheeler import compute_bounded_lcp, sort_suffixes
from railtide.llm.corpus import KEY_COLUMNS, wrap_with_key, text_or_empty, unwrap_rows
from railtide.llm.excerpts import split_into_excerpts
from railtide.llm.scratch import persist_to_scratch
from railtide.llm.spans import SPANS_TYPE, find_gaps, merge_spans, span, total_length

_EXCERPT_KEY = ["anchor", "digest"]
_LOCATIONS_SCHEMA = "key bigint, tag bigint, copies bigint, start int, length int, anchor bigint, digest bigint, sightings int"
_REPEATS_SCHEMA = "anchor bigint, digest bigint, repeat_start int, repeat_end int"
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    Adds ``n_bytes``, the maximal ``removed_spans``, ``n_removed`` and the remaining ``kept_bytes``, which may begin or
    end mid-character. All occurrences are removed, so no tie-breaking is needed. Overlapping occurrences and those
    within one document count, but a match never crosses a document boundary. Each task indexes about ``shard_bytes``
    at a time, which does not affect the result.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Long texts are distributed
    across shards. Duplicate rows count as repeats of each other. Null and duplicate ids are allowed, and empty input
    gives empty output. Existing columns with the output names are overwritten; all others are preserved.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    rows = wrap_with_key(
        docs.drop("n_bytes", "removed_spans", "n_removed", "kept_bytes")
    )
    content = text_or_empty("row.text").cast("binary")
    texts = rows.select(
        *KEY_COLUMNS, F.lit(1).cast("long").alias("copies"), content.alias("content")
    )
    repeats = _find_repeated_spans(
        texts, min_length, max(1, min_length * 8 // 25), shard_bytes
    )
    joined = rows.join(repeats.hint("shuffle_hash"), KEY_COLUMNS, "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))
    return unwrap_rows(
        joined,
        n_bytes=F.octet_length(content).cast("long"),
        removed_spans=F.col("spans"),
        n_removed=total_length(F.col("spans")),
        kept_bytes=evaluate_once(content, partial(_remove_spans, F.col("spans"))),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows per key, given ``(key, tag, copies, content)`` rows.

    A short substring shared by many texts produces a skewed anchor with more excerpts than fit in a shard. Those
    excerpts are processed recursively as texts, using longer anchors to distinguish them. The recursion terminates
    because an anchor as long as the window has only one distinct excerpt.
    """
    texts = texts.filter(F.octet_length("content") >= window)
    locations = _find_candidate_locations(texts, window, anchor_length)
    excerpts = persist_to_scratch(_deduplicate_excerpts(texts, locations))
    anchor_sizes = excerpts.groupBy("anchor").agg(F.sum("length").alias("load"))
    total_bytes, max_anchor_bytes = (
        size or 0 for size in anchor_sizes.agg(F.sum("load"), F.max("load")).first()
    )

    def find_repeats(df: DataFrame) -> DataFrame:
        sharded = df.withColumn(
            "shard", F.pmod(F.xxhash64("anchor"), total_bytes // shard_bytes + 1)
        )
        return map_groups(
            sharded, "shard", partial(_find_repeats_in_shard, window), _REPEATS_SCHEMA
        )

    if max_anchor_bytes <= shard_bytes or anchor_length == window:
        excerpt_repeats = find_repeats(excerpts)
    else:
        skewed_anchors = persist_to_scratch(
            anchor_sizes.filter(F.col("load") > shard_bytes)
        )
        skewed_texts = (
            excerpts.join(skewed_anchors, "anchor", "semi")
            .select(*_EXCERPT_KEY, "copies", "content")
            .toDF(*texts.columns)
        )
        skewed_spans = _find_repeated_spans(
            persist_to_scratch(skewed_texts),
            window,
            window - (window - anchor_length) // 4,
            shard_bytes,
        )
        excerpt_repeats = find_repeats(
            excerpts.join(skewed_anchors, "anchor", "anti")
        ).union(skewed_spans.select(*KEY_COLUMNS, F.inline("spans")))
    text_span = span(
        F.col("start") + F.col("repeat_start"), F.col("start") + F.col("repeat_end")
    )
    spans_by_key = (
        locations.join(excerpt_repeats, _EXCERPT_KEY)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(text_span).alias("spans"))
    )
    return persist_to_scratch(
        spans_by_key.withColumn("spans", merge_spans(F.col("spans")))
    )


def _find_candidate_locations(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Locate excerpts whose anchor occurs more than once, since only these can contain a repeated window."""
    locations = persist_to_scratch(
        map_batches(
            texts, partial(_locate_excerpts, window, anchor_length), _LOCATIONS_SCHEMA
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(F.col("copies") * F.col("sightings")).alias("times")
    )
    return persist_to_scratch(
        locations.drop("sightings").join(
            anchor_counts.filter("times > 1").hint("rebalance"), "anchor", "semi"
        )
    )


def _deduplicate_excerpts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct excerpt's bytes and copy count, using its first location so retries are deterministic."""
    first_location = F.min(F.struct(*KEY_COLUMNS, "start", "length")).alias("first")
    distinct_excerpts = (
        locations.groupBy(*_EXCERPT_KEY)
        .agg(F.sum("copies").alias("copies"), first_location)
        .select("*", "first.*")
    )
    excerpts_by_key = distinct_excerpts.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct(*_EXCERPT_KEY, "copies", "start", "length")).alias(
            "cuts"
        )
    )

    def with_content(excerpt: Column) -> Column:
        return excerpt.withField(
            "content", F.substring("content", excerpt["start"] + 1, excerpt["length"])
        ).dropFields("start")

    return (
        texts.join(excerpts_by_key.hint("shuffle_hash"), KEY_COLUMNS)
        .select(F.inline(F.transform("cuts", with_content)))
        .distinct()
    )


def _locate_excerpts(
    window: int, anchor_length: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    data, bounds = unpack_binary_column(texts["content"], np.uint8)
    excerpts = split_into_excerpts(data, bounds, window, anchor_length)
    view = memoryview(data)
    starts = bounds[excerpts.owners] + excerpts.starts
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), (starts + excerpts.lengths).tolist())
    ]
    return pa.record_batch(
        {
            **{
                name: texts[name].take(excerpts.owners)
                for name in (*KEY_COLUMNS, "copies")
            },
            "start": excerpts.starts.astype(np.int32),
            "length": excerpts.lengths.astype(np.int32),
            "anchor": excerpts.anchors,
            "digest": np.array(digests, np.uint64).view(np.int64),
            "sightings": excerpts.sightings.astype(np.int32),
        }
    )


def _find_repeats_in_shard(window: int, excerpts: pa.RecordBatch) -> pa.RecordBatch:
    """Find windows that occur at least twice, weighting each matching suffix by its excerpt's copy count."""
    data, bounds = unpack_binary_column(excerpts["content"], np.uint8)
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, bounds[1:], _SEPARATOR)
    symbols[-1] = _END
    bounds = bounds + np.arange(len(bounds))
    suffixes = sort_suffixes(symbols)
    interval_starts = np.flatnonzero(
        compute_bounded_lcp(symbols[suffixes - 1], window) < window
    )

    copies = np.repeat(excerpts["copies"].to_numpy(), np.diff(bounds))
    copies[
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(symbols)) <= window
    ] = 0
    is_repeated = np.empty(len(symbols), bool)
    has_duplicates = np.add.reduceat(copies[suffixes], interval_starts) > 1
    is_repeated[suffixes] = np.repeat(
        has_duplicates, np.diff(interval_starts, append=len(symbols))
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    excerpt_indices = np.searchsorted(bounds, run_starts, "right") - 1
    return pa.record_batch(
        {
            **{name: excerpts[name].take(excerpt_indices) for name in _EXCERPT_KEY},
            "repeat_start": (run_starts - bounds[excerpt_indices]).astype(np.int32),
            "repeat_end": (run_ends - bounds[excerpt_indices] + window - 1).astype(
                np.int32
            ),
        }
    )


def _remove_spans(runs: Column, content: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return F.substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return F.array_join(
        F.transform(find_gaps(runs, F.octet_length(content)), extract_gap), ""
    ).cast("binary")
