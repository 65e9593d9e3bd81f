"""Tests for source mixing.

Targets are checked against iterative reallocation, and the splitting tree against the hypergeometric distribution.
"""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railtide.llm.mixing import mix_sources
from railtide.llm.queries import training_mix
from railtide.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.support import documents, generate_text, words_of
from tests.support import group_rows, collect_rows

SOURCES = ["B", "a", "hot", "é", "￮", "\U0001f600", None]
ROWS = [
    *(
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id % 23),
            "en",
            (SOURCES + ["hot"] * 4)[doc_id % 11],
        )
        for doc_id in range(600)
    ),
    *[(None, "one row many times", None, "a")] * 30,
    (7, "shares an id", "en", "é"),
    (700, None, "en", "a"),
    (701, " ", "en", "without words"),
    (702, generate_text("long", 3000), "en", "hot"),
]


def brute_force_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped_sources = set()
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        words_per_weight = (
            budget * sum(sizes.values())
            - sum(2 * sizes[source] for source in capped_sources)
        ) / uncapped_weight
        targets = {
            source: (
                2 * size
                if source in capped_sources
                else words_per_weight * weights[source]
            )
            for source, size in sizes.items()
        }
        sources_over_cap = {
            source for source, target in targets.items() if target > 2 * sizes[source]
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return training_mix(documents(spark, ROWS))


def test_source_totals_are_within_half_a_document_of_target(mix):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = brute_force_allocation(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )

    usage = collect_rows(mix.usage())
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (r[0], len(words_of(r[1]))) for r in ROWS
    )
    for (source,), rows in group_rows(usage, "source").items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )
        copy_counts = {row["taken"] / row["size"] for row in rows if row["size"]}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_documents_match_planned_usage_regardless_of_input_order(spark, mix):
    mixed_rows = collect_rows(
        mix.documents().withColumn("partition", F.spark_partition_id())
    )
    expected = Counter(
        (row["doc_id"], row["size"], shard)
        for row in collect_rows(mix.usage())
        for shard in row["shards"]
    )
    assert (
        Counter(
            (row["doc_id"], len(words_of(row["text"])), row.pop("partition"))
            for row in mixed_rows
        )
        == expected
    )
    assert {row["shard"] for row in mixed_rows} == {"extra"}
    assert (
        collect_rows(
            training_mix(documents(spark, ROWS[::-1]).repartition(5)).documents()
        )
        == mixed_rows
    )


def test_applies_explicit_weights_and_interleaves_sources_within_shards(spark):
    mix = mix_sources(
        documents(spark, ROWS[:600]),
        {"B": 1, None: 1, "a": -1},
        budget=9,
        block_words=20,
        min_shards=3,
    )
    mixed_rows = collect_rows(
        mix.documents().withColumn("partition", F.spark_partition_id())
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == {
        row[0]: 2 for row in ROWS[:600] if row[3] in ("B", None)
    }
    for rows in group_rows(mixed_rows, "partition").values():
        assert (
            sum(a["source"] != b["source"] for a, b in zip(rows, rows[1:]))
            > len(rows) / 4
        )


def test_handles_empty_input(spark):
    mix = training_mix(documents(spark, []))
    assert collect_rows(mix.usage()) == collect_rows(mix.documents()) == []


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = [3_000_000, 0, 5, 1_000_000, 77]
    n_shards = 100
    quotas_df = spark.createDataFrame(
        enumerate(quotas), "source_index int, quota bigint"
    )
    allocations = collect_rows(
        split_quotas(quotas_df, n_shards, seed=1).orderBy("shard")
    )
    for (source,), rows in group_rows(allocations, "source_index").items():
        block_ends = [row["first_block"] + row["n_blocks"] for row in rows]
        assert [row["first_block"] for row in rows] + [quotas[source]] == [
            0,
            *block_ends,
        ]
    assert {
        sum(row["n_blocks"] for row in rows)
        for rows in group_rows(allocations, "shard").values()
    } == {40_000, 40_001}
    variance = (
        sum(
            (row["n_blocks"] - 30_000) ** 2
            for row in allocations
            if row["source_index"] == 0
        )
        / n_shards
    )
    assert variance == pytest.approx(40_000 * 0.75 * 0.25, rel=0.4)


def test_samples_follow_hypergeometric_distribution(spark):
    n_successes, population_size, n_draws = (
        F.lit(value).cast("long") for value in (7, 12, 8)
    )
    histogram = (
        spark.range(20_000)
        .groupBy(
            sample_hypergeometric(n_successes, population_size, n_draws, 1, F.col("id"))
        )
        .count()
        .collect()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: count / 20_000 for k, count in histogram} == pytest.approx(
        expected_pmf, abs=0.012
    )
