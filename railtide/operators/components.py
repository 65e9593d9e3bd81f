"""Connected components of a graph represented as an edge list of 64-bit node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.skew import max_task_rows
from railtide.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, labelling each component with one of its node ids.

    Nodes with only self-loops are excluded. Uses randomised contraction (Boegeholz, Brand and Todor, 2020),
    which removes a constant fraction of the nodes per iteration, for long chains and star graphs alike.
    Once the remaining edges fit in a single task, they are labelled with union-find.
    """
    max_edges = max_task_rows(edges.sparkSession)
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > max_edges:
        leaders = materialize(_select_leaders(edges, salt=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _deduplicate_edges(edges)

    labels = materialize(_label_in_one_task(edges))
    for leaders in reversed(contractions):
        expanded = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = materialize(
            expanded.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Select each node's leader: the node with the lowest salted hash among itself and its neighbours."""

    def salted_hash(node_col: str):
        return F.xxhash64(F.lit(salt), node_col)

    edge_leader = F.when(salted_hash("a") <= salted_hash("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", salted_hash("leader")).alias("leader")
    )


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    # Nested so that it is serialized by value and executors do not need this package installed.
    def union_find(batches):
        import pyarrow as pa

        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {
                    "node": list(parent),
                    "component": [find_root(node) for node in parent],
                }
            )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
