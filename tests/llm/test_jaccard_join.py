"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from railtide.llm.jaccard_join import jaccard_join
from railtide.llm.queries import near_duplicate_groups
from railtide.statements import sql_statements
from tests.llm.support import documents, generate_text, words_of
from tests.support import LazyTables, assert_same_rows, collect_rows, run_sql


def get_shingles(text: str | None) -> set:
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(rows) -> list[tuple[int, int]]:
    shingle_sets = list(enumerate(get_shingles(text) for _, text in rows))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]


def brute_force_jaccard_join(rows) -> list[dict]:
    components = [{index} for index in range(len(rows))]
    for i, j in find_similar_pairs(rows):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(get_shingles(text)),
            "component_id": min(
                (
                    rows[member][0]
                    for member in component
                    if rows[member][0] is not None
                ),
                default=None,
            ),
        }
        for (doc_id, text), component in zip(rows, components)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    boilerplate = generate_text("notice", 30)
    unique_words = [f"w{i}" for i in range(400)]
    long_text = generate_text("long", 60_000)

    def replace_random_words(text: str) -> str:
        return " ".join(
            f"x{rng.random()}" if rng.random() < 0.02 else word for word in text.split()
        )

    texts = [
        *(
            None,
            "",
            " \t\n",
            "",
            "One two",
            "one\x0bTWO",
            "one two three",
            "Ärger",
            "ärger",
            "a b",
            "a b",
        ),
        *(" ".join(unique_words[:size]) for size in (34, 44, 26)),
        *(" ".join(unique_words[start : start + 60]) for start in range(100, 300, 7)),
        *(
            replace_random_words(generate_text(seed, size))
            for seed, size in enumerate((30, 70, 110, 150))
            for _ in range(25)
        ),
        *(f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(50, 110)),
        *[generate_text("copied", 50)] * 100,
        long_text,
        long_text[30_000:],
    ]
    doc_ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(doc_ids, texts),
        (None, generate_text("copied", 50)),
        (None, "no id"),
        (2000, "twice"),
        (2000, "twice"),
    ]


@pytest.fixture(scope="module")
def joined(spark, rows):
    return jaccard_join(documents(spark, rows), block_bytes=50_000, tile_side=4)


def test_components_match_brute_force(joined, rows):
    expected = brute_force_jaccard_join(rows)
    exactly_at_threshold, larger, too_small = (
        row["component_id"] for row in expected[11:14]
    )
    assert exactly_at_threshold == larger != too_small
    assert_same_rows(collect_rows(joined.components()), expected)


def test_links_all_similar_pairs_of_distinct_texts(joined, rows):
    node_by_doc_id = {
        row["doc_id"]: row["node"] for row in collect_rows(joined.members())
    }
    linked_ids = (
        (rows[i][0], rows[j][0])
        for i, j in find_similar_pairs(rows)
        if rows[i][1] != rows[j][1]
    )
    expected = {
        tuple(sorted((node_by_doc_id[a], node_by_doc_id[b]))) for a, b in linked_ids
    }
    assert sorted(
        (link["a"], link["b"]) for link in collect_rows(joined.links())
    ) == sorted(expected)


def test_keeps_one_representative_per_component(joined, rows):
    representatives = collect_rows(joined.representatives())
    component_ids = {row["component_id"] for row in brute_force_jaccard_join(rows)}
    assert Counter(row["doc_id"] for row in representatives) == Counter(component_ids)
    assert {(row["node"], row["key"], row["a.b"]) for row in representatives} == {
        ("extra",) * 3
    }


def test_handles_empty_input(spark):
    assert collect_rows(jaccard_join(documents(spark, [])).components()) == []


def test_sample_corpus_matches_brute_force_and_sql(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in LazyTables(sample)["documents"]]
    result = collect_rows(near_duplicate_groups(spark, sample))
    assert_same_rows(result, brute_force_jaccard_join(rows))
    assert_same_rows(result, run_sql(sample, sql_statements()["near_duplicate_groups"]))
