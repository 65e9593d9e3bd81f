"""Tests for suffix array construction and line deduplication against brute-force implementations."""

import os
import random

import pytest

from railtide.llm.line_dedup import remove_repeated_lines
from railtide.llm.queries import deduplicated_lines
from railtide.llm.suffix_array import build_suffix_array
from tests.llm.support import documents, generate_text, words_of
from tests.support import LazyTables, assert_same_rows, configured, collect_rows

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def brute_force_line_dedup(rows, min_lines: int) -> list[dict]:
    seen_runs, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        line_groups = []
        for line in (text or "").split("\n"):
            if words_of(line) or not line_groups:
                line_groups.append([])
            line_groups[-1].append(line)
        removed_indices = set()
        for start in range(len(line_groups) - min_lines + 1):
            run = tuple(group[0] for group in line_groups[start : start + min_lines])
            if run in seen_runs and words_of(run[0]):
                removed_indices.update(range(start, start + min_lines))
            seen_runs.add(run)
        cleaned_text = "\n".join(
            line
            for i, group in enumerate(line_groups)
            if i not in removed_indices
            for line in group
        )
        deduplicated[doc_id, text] = dict(
            zip(
                RESULT_COLUMNS,
                (
                    doc_id,
                    cleaned_text if removed_indices else text,
                    len(removed_indices),
                ),
            )
        )
    return [deduplicated[row] for row in rows]


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(3)
    base = rng.choices([-5, 0, 7], k=12)
    sequences = [base, base[2:], base[:-1], [9, *base, 9], [4] * 11, [7]]
    sequences += [rng.choices([0, 7], k=9) for _ in range(4)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = build_suffix_array(
            spark.createDataFrame(
                enumerate(sequences), "sequence bigint, symbols array<bigint>"
            )
        )
        rows = sorted(collect_rows(result_df), key=lambda row: row["position"])
    suffixes = [sequences[row["sequence"]][row["offset"] :] for row in rows]
    assert suffixes == sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert [row["lcp"] for row in rows] == [0, *expected_lcp]


@pytest.mark.parametrize(("min_lines", "third"), [(1, "own"), (2, "A\nown\nC")])
def test_handles_edge_cases(spark, min_lines, third):
    rng = random.Random(4)
    rows = [
        (2, "x\nA\n\nB\n \nC\ny"),
        (1, "A\nB\nC\nD"),
        (3, "A\nown\nC"),
        (4, "A\nB\nC\nD"),
        (None, "C\nD\nlast"),
        (5, None),
        (6, ""),
        (7, "\n\nB\nC\n"),
        (8, "E\nE\nE\nE"),
        (9, "F\nG"),
        (9, "F\nG"),
        (10, "\n".join(f"line {i}" for i in range(30_000))),
        (11, "line 29998\nline 29999\nnew"),
        *(
            (doc_id, "\n".join(rng.choices("pqrstuvw", k=7)))
            for doc_id in range(20, 40)
        ),
        *((doc_id, "H\nI\nJ") for doc_id in range(100, 400)),
    ]
    result = collect_rows(remove_repeated_lines(documents(spark, rows), min_lines))
    assert_same_rows(
        [{name: row[name] for name in RESULT_COLUMNS} for row in result],
        brute_force_line_dedup(rows, min_lines),
    )
    rows_by_id = {row["doc_id"]: row for row in result}
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2, 3, 4, 8)] == [
        "A\nB\nC\nD",
        "x\ny",
        third,
        "",
        "E",
    ]
    assert rows_by_id[2]["removed_runs"] == [{"start": 1, "end": 4}]
    assert {row["spans"] for row in result} == {"extra"}


def test_removes_duplicate_line_regardless_of_context(spark, tmp_path):
    passage = generate_text("shared", 60)
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd"), (3, passage)]
    rows += [(4, "e\nShare this"), (5, "Share this\nf")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = {
        row["doc_id"]: row
        for row in collect_rows(deduplicated_lines(spark, str(tmp_path)))
    }
    assert [result[doc_id]["text"] for doc_id, _ in rows] == [
        rows[0][1],
        "c\nd",
        "",
        rows[3][1],
        "f",
    ]
    assert result[2]["removed_runs"] == [{"start": 1, "end": 2}]


def test_larger_min_lines_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, "\n".join(rng.choices("abcd", k=rng.randint(1, 12))))
        for doc_id in range(30)
    ]
    result_df = remove_repeated_lines(documents(spark, rows), min_lines=3).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(collect_rows(result_df), brute_force_line_dedup(rows, 3))


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in LazyTables(tiny)["documents"]]
    assert_same_rows(
        collect_rows(deduplicated_lines(spark, tiny).select(*RESULT_COLUMNS)),
        brute_force_line_dedup(rows, 1),
    )
