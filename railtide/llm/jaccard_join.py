"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Identical texts are deduplicated into one *node*. Nodes are banded by shingle set size, so similar sets fall in the same
or adjacent bands. Within a band, nodes that share a rare shingle (see ``shingles``) form a *candidate group*, keyed by
the ``meeting`` column, with an index side (``is_host``) and a probe side. Groups are split into tiles, where bitmap
filters prune nearly all pairs before sorted arrays are intersected (see ``tiles``).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.llm.corpus import KEY_COLUMNS, wrap_with_key, text_or_empty
from railtide.llm.scratch import persist_to_scratch
from railtide.llm.shingles import build_shingle_sets
from railtide.llm.tiles import count_skewed_pairs, find_similar_pairs
from railtide.operators.components import connected_components
from railtide.operators.skew import join_with_skew_handling

_NEXT_ITERATION_THRESHOLD = 0.8


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join that can be queried for its connected components or all of its edges."""

    rows: DataFrame
    texts: DataFrame
    sets: DataFrame
    threshold: Fraction
    tile_side: int

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row."""
        members = self._members_with_components()
        min_ids = (
            members.filter("size > 0")
            .groupBy("component")
            .agg(F.min("doc_id").alias("smallest"))
        )
        return join_with_skew_handling(members, min_ids, "component").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "doc_id").alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Remove duplicate rows and near duplicates, keeping the row with the smallest id in each component."""
        members = self._members_with_components()
        min_keys = (
            members.filter("size > 0")
            .groupBy("component")
            .agg(F.min(F.struct(*KEY_COLUMNS)).alias("first"))
        )
        keys_to_keep = min_keys.select("first.*").union(
            members.filter("size = 0").select(*KEY_COLUMNS)
        )
        return (
            self.rows.dropDuplicates(KEY_COLUMNS)
            .join(keys_to_keep, KEY_COLUMNS, "semi")
            .select("row.*")
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, the ``node`` id of its text, and ``n_shingles`` for each input row."""
        return self._members().select(
            "doc_id", "node", F.col("size").alias("n_shingles")
        )

    def links(self) -> DataFrame:
        """Return each edge ``(a, b, jaccard)`` once. The output is quadratic in a text's number of near duplicates."""
        return self._similar(self._meetings().withColumn("component", F.col("node")))

    def _members(self) -> DataFrame:
        documents = self.rows.select(
            *KEY_COLUMNS, "row.doc_id", _digest(text_or_empty("row.text"))
        )
        nodes = self.texts.select("digest", "node").join(
            self.sets.select("node", "size"), "node"
        )
        return join_with_skew_handling(documents, nodes, "digest", "inner").drop(
            "digest"
        )

    def _members_with_components(self) -> DataFrame:
        """Label each member with its connected component.

        Only a spanning set of edges is needed, which keeps the cost linear for large clusters of near duplicates.
        Probe nodes are first compared only with their group's leader, which finds nearly all connections. This repeats
        with new leaders as long as it keeps shrinking the skewed groups. The final pass is exhaustive, but skips pairs
        that are already connected.
        """
        candidates = self._meetings()
        labels = None
        n_skewed_pairs = math.inf
        for iteration in count():
            leader = F.min_by("node", F.xxhash64(F.lit(iteration), "node")).alias(
                "leader"
            )
            leaders = candidates.filter("is_host").groupBy("meeting").agg(leader)
            with_leaders = persist_to_scratch(
                join_with_skew_handling(candidates, leaders, "meeting", "inner")
            )
            labels = _update_components(
                labels, self._similar(self._audiences(with_leaders))
            )
            candidates = _split_unresolved_groups(
                _with_component_labels(
                    _with_component_labels(with_leaders.drop("component"), labels),
                    labels,
                    "leader",
                    "lead",
                )
            )
            prev_skewed_pairs = n_skewed_pairs
            n_skewed_pairs = count_skewed_pairs(candidates, self.tile_side)
            if not 0 < n_skewed_pairs < _NEXT_ITERATION_THRESHOLD * prev_skewed_pairs:
                break
        return persist_to_scratch(
            _with_component_labels(
                self._members(), _update_components(labels, self._similar(candidates))
            )
        )

    def _meetings(self) -> DataFrame:
        """Build the candidate groups by prefix shingle and size band.

        Each set is indexed in its own band. It probes that band and the one below, which may hold smaller matches.
        """
        band = F.floor(F.log("size") / (1e-6 - math.log(self.threshold)))
        shingles = self.sets.select(
            "node", "size", "n_hosted", F.posexplode("prefix").alias("index", "shingle")
        )
        assignments = F.array(
            *(
                F.struct(
                    F.xxhash64("shingle", band - band_offset).alias("meeting"),
                    F.lit(is_indexed).alias("is_host"),
                )
                for band_offset, is_indexed in ((0, True), (0, False), (1, False))
            )
        )
        candidates = shingles.select("*", F.inline(assignments)).filter(
            "NOT is_host OR index < n_hosted"
        )
        return candidates.select("meeting", "is_host", "node", "size", "index")

    def _audiences(self, with_leaders: DataFrame) -> DataFrame:
        """Build one candidate group per leader, containing the probe nodes of all the groups it leads."""
        probe_nodes = with_leaders.filter("NOT is_host AND node <> leader").select(
            "leader", "node", "size"
        )
        index_nodes = self.sets.filter("n_hosted > 0").select(
            F.col("node").alias("leader"), "node", "size"
        )
        candidates = persist_to_scratch(probe_nodes.union(index_nodes).distinct())
        columns = {
            "meeting": F.col("leader"),
            "is_host": F.col("node") == F.col("leader"),
            "component": F.col("node"),
        }
        return candidates.withColumns(columns | {"index": F.lit(0)})

    def _similar(self, candidates: DataFrame) -> DataFrame:
        return find_similar_pairs(candidates, self.sets, self.threshold, self.tile_side)


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.75,
    block_bytes: int = 2**22,
    tile_side: int = 1024,
) -> JaccardJoin:
    """Match documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. The threshold is inclusive.
    ``block_bytes`` and ``tile_side`` bound per-task memory use and do not affect the result.

    A text with fewer than ``n`` words becomes a single shingle, and long texts are not truncated. Null texts and texts
    without words have no shingles and match nothing. Repeated rows count as duplicates. Rows with null ids are assigned
    to components as usual; a component's id is null only if all of its ids are null. Empty input gives empty output,
    and ``representatives`` preserves extra columns of any name.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    distinct_texts = docs.select(text_or_empty().alias("text")).distinct()
    node = F.monotonically_increasing_id().alias("node")
    n_bytes = F.octet_length("text").alias("n_bytes")
    texts = persist_to_scratch(
        distinct_texts.select(node, n_bytes, _digest(F.col("text")), "text")
    )
    shingle_sets = persist_to_scratch(
        build_shingle_sets(texts, n, exact_threshold, block_bytes)
    )
    return JaccardJoin(
        wrap_with_key(docs), texts, shingle_sets, exact_threshold, tile_side
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _update_components(labels: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Compute connected components from the new edges and any existing component labels."""
    if labels is None:
        return connected_components(edges)
    return (
        labels
        if edges.isEmpty()
        else connected_components(edges.select("a", "b").union(labels))
    )


def _with_component_labels(
    df: DataFrame,
    labels: DataFrame,
    node_col: str = "node",
    component_col: str = "component",
) -> DataFrame:
    """Add the component label of each row's node. Isolated nodes are labelled with their own id."""
    return df.join(labels.toDF(node_col, component_col), node_col, "left").withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def _split_unresolved_groups(candidates: DataFrame) -> DataFrame:
    """Split each unresolved candidate group in two to avoid comparisons within the leader's component.

    Index nodes outside that component are paired with all probe nodes; those inside it, only with outside probe nodes.
    """
    in_leader_component = F.col("component") == F.col("lead")
    unresolved_groups = (
        candidates.filter(~in_leader_component).select("meeting").distinct()
    )
    probe_subgroups = F.when(in_leader_component, F.lit([False])).otherwise(
        F.lit([False, True])
    )
    subgroups = F.when(F.col("is_host"), F.array(in_leader_component)).otherwise(
        probe_subgroups
    )
    exploded = join_with_skew_handling(
        candidates, unresolved_groups, "meeting", "semi"
    ).withColumn("half", F.explode(subgroups))
    return persist_to_scratch(
        exploded.withColumn("meeting", F.xxhash64("meeting", "half")).drop(
            "half", "leader", "lead"
        )
    )
