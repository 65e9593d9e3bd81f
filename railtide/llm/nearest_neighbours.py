"""Approximate nearest neighbours by inner product, using multi-probe p-stable LSH and exact reranking.

The buckets of each hash table are partitioned into task-sized *cells*, and cells skewed by a hot bucket are split by
salting. Each query is shuffled only to the cells it probes. Candidates are scored exactly within each cell, and the
top results are merged across cells and tables.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.draws import DEFAULT_SEED
from railtide.llm.batches import map_batches, map_cogroups, expand_ranges, run_bounds
from railtide.llm.multiprobe import HashTables
from railtide.llm.scratch import persist_to_scratch
from railtide.operators.skew import join_with_skew_handling

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBES_PER_BATCH = 2**19


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_tables: int = 6,
    max_probes: int = 512,
    tuning_queries: int = 200,
    cell_bytes: int = 2**24,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id. The score is the double-precision
    inner product, with ties broken by the smaller id. The tables are tuned to reach ``recall`` against an exhaustive
    search of at most ``tuning_queries`` queries; every vector is indexed. Queries with fewer than ``k`` matches fall
    back to exhaustive search.

    Rows are dropped if the id is null, or if the vector is null, is zero, contains a null or non-finite value, or does
    not have the most common length. Rows are deduplicated by id, keeping the lexicographically smallest vector. Empty
    input returns no rows, and other columns are ignored.
    """
    vectors = persist_to_scratch(_get_valid_vectors(vectors))
    dimension_stats = vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max("norm")
    )
    dimensions, n_vectors, max_norm = dimension_stats.orderBy(
        F.desc("n"), "size"
    ).first() or (1, 0, 1.0)
    vectors = vectors.filter(F.size("embedding") == dimensions).drop("norm")
    queries = persist_to_scratch(
        _get_valid_vectors(queries)
        .filter(F.size("embedding") == dimensions)
        .drop("norm")
    )
    cell_rows = max(1, cell_bytes // (8 * dimensions))
    search = partial(_search, vectors, k, n_vectors // cell_rows + 1, cell_rows)

    exhaustive = HashTables(dimensions, max_norm, seed)
    sample = persist_to_scratch(
        queries.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(tuning_queries)
    )
    ground_truth = search(exhaustive, sample)
    if ground_truth.isEmpty():
        return search(exhaustive, queries)
    untuned = replace(exhaustive, n_tables=n_tables, n_probes=max_probes)
    matches = search(
        untuned.tuned(*_collect_tuning_vectors(ground_truth, sample, vectors), recall),
        queries,
    )

    complete_ids = matches.filter(F.col("rank") == k).select("query_id")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    return (
        matches
        if fallback_queries.isEmpty()
        else matches.join(complete_ids, "query_id", "semi").union(
            search(exhaustive, fallback_queries)
        )
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = df.select(
        F.col("vec_id").cast("long"), "embedding", F.sqrt(squared_norm).alias("norm")
    )
    valid = with_norm.filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")
    return (
        valid.groupBy("vec_id")
        .agg(F.min(F.struct("embedding", "norm")).alias("row"))
        .select("vec_id", "row.*")
    )


def _collect_tuning_vectors(
    ground_truth: DataFrame, sample: DataFrame, vectors: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sampled query vectors and an equal number of true neighbours for each."""
    pairs = (
        ground_truth.join(sample.toDF("query_id", "query"), "query_id")
        .join(vectors, "vec_id")
        .toArrow()
    )
    pairs = pairs.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    bounds = run_bounds(pairs["query_id"].to_numpy())
    indices = bounds[:-1, None] + np.arange(np.diff(bounds).min())
    return (
        _to_matrix(pairs["query"].combine_chunks())[bounds[:-1]],
        _to_matrix(pairs["embedding"].combine_chunks())[indices],
    )


def _search(
    vectors: DataFrame,
    k: int,
    cells_per_table: int,
    cell_rows: int,
    tables: HashTables,
    queries: DataFrame,
) -> DataFrame:
    index_schema = f"{vectors.schema.toDDL()}, cell bigint, bucket bigint"
    index = persist_to_scratch(
        map_batches(
            vectors,
            partial(_build_index_entries, tables, cells_per_table),
            index_schema,
        )
    )
    probe_schema = f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>"
    probes = queries.mapInArrow(
        partial(_generate_probes, tables, cells_per_table), probe_schema
    )

    # Allow twice the target cell size so that random variation alone does not trigger a split.
    split_counts = index.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * cell_rows)).alias("n_pieces")
    )
    index = join_with_skew_handling(index, split_counts, "cell", "inner").withColumn(
        "piece", F.pmod(F.xxhash64("vec_id"), "n_pieces")
    )
    probes = join_with_skew_handling(probes, split_counts, "cell", "inner")
    probes = probes.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    )
    index = index.drop("n_pieces")
    probes = probes.drop("n_pieces")
    top_k_per_cell = map_cogroups(
        index, probes, ["cell", "piece"], partial(_rerank, k), _MATCHES_SCHEMA
    )

    # Several tables can return the same vector, so use dense_rank to avoid rank gaps after deduplication.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_k_per_cell.select("query_id", rank.alias("rank"), "vec_id", "score")
    return persist_to_scratch(ranked.filter(F.col("rank") <= k).distinct())


def _build_index_entries(
    tables: HashTables, cells_per_table: int, vectors: pa.RecordBatch
) -> pa.RecordBatch:
    matrix = _to_matrix(vectors["embedding"])
    entries = []
    for table in range(tables.n_tables):
        buckets = tables.buckets(matrix, table)
        cells = _assign_cells(buckets, table, cells_per_table)
        entries.append(
            vectors.append_column("cell", pa.array(cells)).append_column(
                "bucket", pa.array(buckets)
            )
        )
    return pa.concat_batches(entries)


def _generate_probes(
    tables: HashTables, cells_per_table: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and cell, listing the buckets to probe in that cell."""
    batch_size = max(
        1,
        _PROBES_PER_BATCH
        // (
            tables.n_probes + tables.dimensions * min(tables.n_probes, cells_per_table)
        ),
    )
    for queries in (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        for table in range(tables.n_tables):
            probes = tables.probes(_to_matrix(queries["embedding"]), table)
            buckets = np.take_along_axis(
                probes,
                np.argsort(_assign_cells(probes, table, cells_per_table)),
                axis=1,
            ).ravel()
            cells = _assign_cells(buckets, table, cells_per_table)
            query_indices = np.arange(buckets.size) // probes.shape[1]
            bounds = run_bounds(query_indices * cells_per_table + cells)
            query_cells = queries.take(query_indices[bounds[:-1]]).append_column(
                "cell", pa.array(cells[bounds[:-1]])
            )
            yield query_cells.append_column(
                "buckets", pa.ListArray.from_arrays(bounds, buckets)
            )


def _assign_cells(buckets: np.ndarray, table: int, cells_per_table: int) -> np.ndarray:
    return table * cells_per_table + (buckets >> 24) % cells_per_table


def _rerank(k: int, entries: pa.RecordBatch, visits: pa.RecordBatch) -> pa.RecordBatch:
    entries = entries.sort_by("bucket")
    buckets = entries["bucket"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    matrix = _to_matrix(entries["embedding"])
    probed_buckets = visits["buckets"].values.to_numpy()
    bounds = visits["buckets"].offsets.to_numpy()
    starts = np.searchsorted(buckets, probed_buckets)
    sizes = np.searchsorted(buckets, probed_buckets, "right") - starts

    matches = [(ids[:0], ids[:0], np.empty(0))]
    probe_slices = map(slice, bounds[:-1], bounds[1:])
    for query_id, query, probe_slice in zip(
        visits["vec_id"].to_numpy(), _to_matrix(visits["embedding"]), probe_slices
    ):
        _, candidates = expand_ranges(starts[probe_slice], sizes[probe_slice])
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum sums in the same order regardless of row position, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", matrix.take(candidates, axis=0), query)
        if len(candidates) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*matches))), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    values = embeddings.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))
