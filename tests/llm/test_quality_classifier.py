"""Tests for the quality classifier's held-out accuracy and its host- and path-level priors."""

import random

import numpy as np
import pytest

from railtide.llm.quality_classifier import (
    STRONGEST_PRIOR,
    classify_quality,
    estimate_prior_strength,
)
from railtide.llm.queries import quality_scores
from railtide.llm.urls import extract_host, extract_top_folder
from tests.llm.support import documents, generate_text
from tests.support import collect_by_key, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_accuracy_on_held_out_labels(spark, sample, tmp_path):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels"))
    table_paths = {
        "documents": f"{sample}/documents.parquet",
        "labels": str(tmp_path / "labels"),
    }
    scores = collect_by_key(quality_scores(spark, table_paths), "doc_id")
    assert len(scores) == spark.read.parquet(table_paths["documents"]).count()
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        held_out = labels_df.filter(f"doc_id % 2 = 1 AND quality = {quality}").collect()
        assert (
            np.mean([scores[row["doc_id"]]["kept"] == quality for row in held_out])
            >= min_recall
        )


def test_site_priors_separate_identical_texts_and_sparse_sites_fall_back_to_parent(
    spark,
):
    rng = random.Random(1)
    positive_rates = {
        (f"host{host}", f"/{path}"): 0.9 if host % 2 else 0.1
        for host in range(8)
        for path in range(4)
    }
    positive_rates["host1", "/forum"] = 0.05
    sites = [site for site in positive_rates for _ in range(40)] + [
        ("host3", "/new"),
        ("host2", "/new"),
        ("new", "/new"),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(1, 30), path, host)
            for doc_id, (host, path) in enumerate(sites)
        ],
    )
    labels = [
        (i, int(rng.random() < positive_rates[site]))
        for i, site in enumerate(sites)
        if site in positive_rates and i % 4
    ]
    scores = collect_by_key(
        classify_quality(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), "source", "lang"
        ),
        "doc_id",
    )

    assert all(
        scores[i]["kept"] == (positive_rates[site] > 0.5)
        for i, site in enumerate(sites[:-3])
        if i % 4 == 0
    )
    good_host_row, bad_host_row, new_host_row = (
        scores[i] for i in range(len(sites) - 3, len(sites))
    )
    assert good_host_row["path_quality"] == pytest.approx(good_host_row["host_quality"])
    assert (
        bad_host_row["score"]
        < 0.3
        < new_host_row["score"]
        < 0.7
        < good_host_row["score"]
    )
    assert new_host_row["score"] == pytest.approx(new_host_row["text_score"])


def test_extracts_host_and_top_folder_from_urls(spark):
    expected_by_url = {
        "https://me@News.example:8080/sport/2025/ä b.html?from=/x/": (
            "news.example",
            "sport",
        ),
        "//[::1]/index.html": ("[::1]", None),
        "no address": (None, None),
        None: (None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_by_url], "url string")
    assert urls_df.select(
        extract_host("url"), extract_top_folder("url")
    ).collect() == list(expected_by_url.values())


def test_recovers_known_prior_strength(spark):
    def estimate(positive_counts: np.ndarray, group_sizes: np.ndarray) -> float:
        rows = [
            (
                float(n),
                float(k),
                float(k),
                float(group_sizes.sum()),
                float(positive_counts.sum()),
            )
            for n, k in zip(group_sizes, positive_counts)
        ]
        return estimate_prior_strength(
            spark.createDataFrame(
                rows, ["n", "good", "squares", "parent_n", "parent_good"]
            )
        )

    rng = np.random.default_rng(1)
    group_sizes = rng.integers(1, 80, 3000)
    assert estimate(
        rng.binomial(group_sizes, rng.beta(14, 6, 3000)), group_sizes
    ) == pytest.approx(20, rel=0.15)
    assert estimate(group_sizes, 2 * group_sizes) == STRONGEST_PRIOR


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1)], [(3, 1), (3, 1), (4, 0), (5, None), (None, 0), (99, 0), (1, 1)]],
)
def test_handles_edge_cases(spark, labels):
    rows = [
        (1, None),
        (2, " "),
        *[(3, generate_text(1, 50))] * 2,
        (4, "$$ " * 50),
        (None, generate_text(2, 50_000), "en", "a"),
    ]
    scores_df = classify_quality(
        documents(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        "source",
        "lang",
    )
    _, null_text, blank, original, duplicate, low_quality = scored_rows = collect_rows(
        scores_df.orderBy("doc_id")
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert (null_text["score"], blank["score"], blank["kept"]) == (0, 0, False)
    assert original == duplicate and original["text_score"] >= low_quality["text_score"]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            classify_quality(
                documents(spark, []),
                spark.createDataFrame([], LABELS_SCHEMA),
                "source",
                "lang",
            )
        )
        == []
    )
