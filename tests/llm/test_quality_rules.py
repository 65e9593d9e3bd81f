"""Tests for the quality rules against pure-Python reference counts, handwritten cases and labelled data."""

import random
import re
from collections import Counter

from railtide.llm.quality_rules import DEFAULT_RULES, Rule, apply_rules, passes_rules
from railtide.llm.queries import rule_verdicts
from railtide.statements import sql_statements
from tests.llm.support import documents, generate_text, words_of
from tests.support import (
    LazyTables,
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    collect_rows,
    run_sql,
)

BASE_COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VALID_TEXT = generate_text(1, 100)
LINES = [generate_text(seed, 12) for seed in range(10)]
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(2, 19),
    "repeated_words": f"{VALID_TEXT} {VALID_TEXT}",
    "word_length": " ".join(word * 7 for word in VALID_TEXT.split()[:30]),
    "symbols": VALID_TEXT.replace(" ", " | ", 50),
    "non_letters": " ".join([VALID_TEXT, *map(str, range(10**7, 10**7 + 80))]),
    "capitals": generate_text(3, 50).upper(),
    "stop_words": " ".join(f"{word}q" for word in VALID_TEXT.split()),
    "duplicate_lines": "\n".join([VALID_TEXT, *["again"] * 5]),
    "short_lines": VALID_TEXT.replace(" ", "\n"),
    "bullet_lines": "\n".join(f" • {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}..." for line in LINES),
}


def compute_expected_counts(doc_id: int | None, text: str | None) -> dict:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return dict(zip(BASE_COUNT_COLUMNS, (doc_id, *counts)))


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "😀 a\xa0b\x0bc #<>",
        "x\nx\r\nx\n\n\n",
        "a " * 8,
        "a " * 9,
        generate_text(4, 100_000) * 2,
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(5, 80)]
    rows = [*enumerate(texts), (None, VALID_TEXT), (None, VALID_TEXT)]
    result_df = apply_rules(documents(spark, rows))
    assert_same_rows(
        collect_rows(result_df.select(*BASE_COUNT_COLUMNS)),
        [compute_expected_counts(*row) for row in rows],
    )
    assert (
        result_df.filter("doc_id IS NULL").select("kept", "row").collect()
        == [(True, "extra")] * 2
    )
    assert collect_rows(apply_rules(documents(spark, []))) == []


def test_each_rule_rejects_only_its_failing_example(spark):
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in DEFAULT_RULES]
    valid_rows = [
        (20, VALID_TEXT, "en"),
        (21, generate_text(2, 20), None),
        (22, FAILING_TEXT_BY_RULE["stop_words"], "fi"),
    ]
    docs_df = documents(spark, [*enumerate(FAILING_TEXT_BY_RULE.values()), *valid_rows])
    assert [row["failed_rules"] for row in collect_rows(apply_rules(docs_df))] == [
        *([name] for name in FAILING_TEXT_BY_RULE),
        [],
        [],
        [],
    ]
    assert list(collect_by_key(docs_df.filter(passes_rules(docs_df)), "doc_id")) == [
        20,
        21,
        22,
    ]


def test_thresholds_are_inclusive(spark):
    passage = generate_text(5, 15)
    docs_df = documents(
        spark,
        [(size, f"{passage} {generate_text(6, size)} {passage}") for size in (70, 69)],
    )
    assert [row["kept"] for row in collect_rows(apply_rules(docs_df))] == [True, False]
    assert [
        row["kept"]
        for row in collect_rows(
            apply_rules(docs_df, [Rule("too_long", "n_words", high=99)])
        )
    ] == [False, True]


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, tiny):
    plan = get_executed_plan(
        apply_rules(spark.read.parquet(f"{tiny}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count("split(") == 1


def test_sample_corpus_matches_sql_reference_counts_and_labels(spark, sample):
    tables = LazyTables(sample)
    verdicts = collect_by_key(rule_verdicts(spark, sample), "doc_id")
    assert_same_rows(
        list(verdicts.values()), run_sql(sample, sql_statements()["rule_verdicts"])
    )
    for row in tables["documents"]:
        counts, verdict = (
            compute_expected_counts(row["doc_id"], row["text"]),
            verdicts[row["doc_id"]],
        )
        assert counts.items() <= verdict.items()
        is_repetitive = 10 * counts["n_repeat_words"] > 3 * counts["n_words"]
        assert verdict["base_failed"] == (counts["n_words"] < 20 or is_repetitive)
        assert not (verdict["base_failed"] and verdict["kept"])
    labelled_verdicts = [
        (row["quality"], verdicts[row["doc_id"]]) for row in tables["labels"]
    ]
    confusion_matrix = Counter(
        (quality, verdict["kept"])
        for quality, verdict in labelled_verdicts
        if not verdict["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
