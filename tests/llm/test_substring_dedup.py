"""Tests for substring deduplication against a brute-force count of every sliding window."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtide.llm.batches import offsets
from railtide.llm.burrows_wheeler import compute_bounded_lcp, sort_suffixes
from railtide.llm.excerpts import split_into_excerpts
from railtide.llm.queries import substring_removals
from railtide.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import documents, generate_text
from tests.support import LazyTables, assert_same_rows, collect_rows


def compute_expected_removals(rows, min_length: int) -> list[dict]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded_texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if window_counts[hash(data[i : i + min_length])] > 1:
                removed_mask[i : i + min_length] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        counts = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": n_spans,
        }
        results.append(
            {"doc_id": doc_id, **counts, "kept_sha256": sha256(kept_bytes).hexdigest()}
        )
    return results


def run_substring_dedup(spark, rows, min_length: int, **options) -> list[dict]:
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_length, **options
    )
    assert {"key", "row", "spans", "a.b"} <= set(result_df.columns)
    summary_exprs = (
        "size(removed_spans) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return collect_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 257]), max_size=40),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_bounded_lcp_from_bwt_matches_brute_force(pattern, n_repeats, limit):
    symbols = [*pattern * n_repeats, 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    symbol_array = np.array(symbols, np.uint16)
    suffix_array = sort_suffixes(symbol_array)
    assert suffix_array.tolist() == expected_order
    assert compute_bounded_lcp(symbol_array[suffix_array - 1], limit).tolist() == [
        0,
        *(min(n, limit) for n in expected_lcp),
    ]


@pytest.mark.parametrize("anchor_length", [1, 5, 12])
def test_excerpts_cover_each_window_once_and_equal_windows_share_anchor(anchor_length):
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (12, 13, 40_000, 300)] + [
        b"a" * 5000,
        b"abc" * 900,
    ]
    excerpts = split_into_excerpts(
        np.frombuffer(b"".join(texts), np.uint8),
        offsets(list(map(len, texts))),
        12,
        anchor_length,
    )
    anchors_by_window = defaultdict(set)
    window_positions = []
    for doc_index, start, length, anchor, _ in zip(*excerpts):
        for offset in range(start, start + length - 11):
            anchors_by_window[texts[doc_index][offset : offset + 12]].add(anchor)
            window_positions.append((doc_index, offset))
    assert window_positions == [
        (doc_index, offset)
        for doc_index, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]
    assert max(map(len, anchors_by_window.values())) == 1


def test_handles_edge_cases(spark):
    passage = generate_text(1, 30)[:40]
    other_passage = generate_text(2, 30)
    long_text = generate_text(3, 40_000)
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:39]})"),
        (4, None),
        (5, ""),
        (None, f"ä{other_passage}é and then ö{other_passage}è"),
        (None, "z" * 41),
        (6, "y" * 40),
        (7, generate_text(4, 20)),
        (7, generate_text(4, 20)),
        (7, generate_text(5, 20)),
        (8, "short"),
        (9, "short"),
        (10, long_text),
        (11, long_text[100_000:100_500]),
        (12, "tick tock " * 900),
        (13, generate_text(6, 20) + long_text[:30]),
        (14, long_text[30:60] + generate_text(7, 20)),
    ]
    expected = compute_expected_removals(rows, 40)
    assert [row["n_removed"] for row in expected[:3]] == [40, 40, 0]
    assert_same_rows(run_substring_dedup(spark, rows, 40), expected)


def test_handles_frequent_passage_whose_contexts_exceed_shard_size(spark):
    rng = random.Random(2)
    boilerplate = generate_text(8, 10)[:26]
    rows = [
        (i, boilerplate.join("".join(rng.choices("abc", k=12)) for _ in range(2)))
        for i in range(300)
    ]
    expected = compute_expected_removals(rows, 32)
    assert len({row["n_removed"] for row in expected}) > 5
    assert_same_rows(run_substring_dedup(spark, rows, 32, shard_bytes=1500), expected)


def test_handles_empty_input(spark):
    assert run_substring_dedup(spark, [], 400) == []


def test_sample_corpus_matches_brute_force(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in LazyTables(tiny)["documents"]]
    assert_same_rows(
        collect_rows(substring_removals(spark, tiny)),
        compute_expected_removals(rows, 400),
    )
