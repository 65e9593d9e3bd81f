"""Tests for multiprobe LSH nearest neighbour search against exact brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from railtide.llm.multiprobe import (
    HashTables,
    expected_squared_distances,
    perturbations,
)
from railtide.llm.nearest_neighbours import find_nearest_neighbours
from railtide.llm.queries import embedding_neighbours
from tests.llm.support import frame
from tests.support import LazyTables, group_rows, collect_rows

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
)


def create_vectors_df(spark, rows):
    return frame(
        spark, [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )


def validate_and_compute_recall(
    neighbours: list[dict], vectors: np.ndarray, query_ids, k: int
) -> float:
    """Validate each query's ranks, ordering and scores, and return the mean recall@k."""
    rows_by_query = group_rows(
        sorted(neighbours, key=lambda row: row["rank"]), "query_id"
    )
    hits = 0
    assert sorted(rows_by_query) == [(query_id,) for query_id in query_ids]
    for (query_id,), rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], abs=1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row["vec_id"] for row in rows} & set(exact_top_k))
    return hits / (k * len(rows_by_query))


def test_probes_are_ordered_by_expected_distance():
    costs = expected_squared_distances(4)
    probes = list(perturbations(4))
    probe_costs = [
        sum(costs[boundary] for boundary in boundaries) for boundaries in probes
    ]
    assert len(set(probes)) == len(probes) == 3**4
    assert probe_costs == pytest.approx(sorted(probe_costs))


def test_probes_scan_small_fraction_of_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[::40]
    neighbours = vectors[np.argsort(-queries @ vectors.T, axis=1)[:, 1:11]]
    tables = HashTables(32, 1.0, seed=1, n_tables=4, n_probes=64).tuned(
        queries, neighbours, 0.95
    )
    n_candidates = sum(
        np.isin(tables.buckets(vectors, table), tables.probes(queries[:1], table)).sum()
        for table in range(4)
    )
    assert tables.n_probes > 1
    assert n_candidates < 0.1 * len(vectors)


def test_recall_on_sample_embeddings(spark, large):
    rows = sorted(LazyTables(large)["embeddings"], key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            collect_rows(embedding_neighbours(spark, large)),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_recall_with_unequal_norms_skew_and_queries_outside_tuning_sample(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 9)) * rng.uniform(0.3, 2, size=(1500, 1))
    vectors[::3] = 2 * vectors[0] / np.abs(vectors[0])
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 400"),
        k=10,
        tuning_queries=100,
        cell_bytes=10_000,
    )
    assert (
        validate_and_compute_recall(
            collect_rows(neighbours_df), vectors, range(400), 10
        )
        >= 0.9
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours = (
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
        )
        .orderBy("rank")
        .collect()
    )
    assert neighbours == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_handles_empty_input(spark):
    vectors_df = create_vectors_df(spark, [])
    assert collect_rows(find_nearest_neighbours(vectors_df, vectors_df)) == []
