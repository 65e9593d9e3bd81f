"""Mix sources according to target weights, using only DataFrame operations.

Each source is treated as a stream of documents in seeded random order, reshuffled for every epoch. The stream is
truncated at the source's target and divided into blocks of words. A splitting tree assigns the blocks to output shards,
and each shard is shuffled internally. Planning uses only word counts; the texts are joined in at the end.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.basics import floor_div
from railtide.functions.draws import DEFAULT_SEED
from railtide.llm.corpus import KEY_COLUMNS, wrap_with_key, split_words
from railtide.llm.scratch import persist_to_scratch
from railtide.llm.splitting_tree import split_quotas
from railtide.operators.ordering import OrderedGroups
from railtide.operators.skew import join_with_skew_handling


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``placements`` has a row per use of a document, with its ``shard`` and sort key (``draw``)."""

    rows: DataFrame
    sizes: DataFrame
    placements: DataFrame
    n_shards: int

    def documents(self) -> DataFrame:
        """Return the sampled documents with the input schema, as one randomly ordered partition per shard."""
        sampled = self.placements.join(
            self.rows.dropDuplicates(KEY_COLUMNS), KEY_COLUMNS
        ).select("shard", "draw", "row")
        return (
            sampled.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("draw")
            .select("row.*")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, words sampled (``taken``) and ``shards``."""
        shards_by_row = self.placements.groupBy("row_id").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return self.sizes.join(shards_by_row, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    block_words: int = 2048,
    shard_words: int = 2**23,
    min_shards: int = 16,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is a mapping, or a column expression over ``source`` and ``source_size``. No document is sampled more
    than ``max_repeats`` times; a source's shortfall is redistributed to the others by weight. Documents are never
    truncated, so a source misses its target by at most half a document. The result depends only on the rows and the
    arguments.

    Null is a valid source. Sources with a missing, null or non-positive weight are excluded, as are null texts and
    texts without words. Duplicate rows and rows with null or shared ids each count as a separate document. Empty input
    gives an empty mix, and extra columns of any name are preserved.
    """
    rows = wrap_with_key(docs, F.to_json(F.struct("*").dropFields("text")))
    word_counts = rows.select(
        *KEY_COLUMNS,
        "row.doc_id",
        F.struct("row.source").alias("origin"),
        _word_count("row.text")
    )
    word_counts = persist_to_scratch(
        word_counts.withColumn("row_id", F.monotonically_increasing_id())
    )
    sources = (
        word_counts.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    weighted = sources.withColumn(
        "weight", F.greatest(_weight(weights).cast("double"), F.lit(0.0))
    )
    quota = F.ceil(F.col("target") / block_words)
    targets = persist_to_scratch(
        _with_targets(weighted, budget, max_repeats).withColumn("quota", quota)
    )
    sizes = join_with_skew_handling(word_counts, targets, "origin")

    n_shards = max(
        min_shards,
        math.ceil(
            (targets.agg(F.sum("quota")).first()[0] or 0) * block_words / shard_words
        ),
    )
    allocations = split_quotas(targets, n_shards, seed).filter("n_blocks > 0")
    block_ids = F.sequence("first_block", F.col("first_block") + F.col("n_blocks") - 1)
    blocks = allocations.repartition("shard").select(
        "shard", "source_index", F.explode(block_ids).alias("block")
    )
    samples = _build_source_streams(sizes, seed).withColumn(
        "block", floor_div(F.col("start"), block_words)
    )
    sort_key = F.xxhash64(F.lit(seed), "source_index", "start").alias("draw")
    # Force a sort-merge join: blocks are exploded from one row, so Spark would underestimate and broadcast them.
    assigned = samples.join(blocks.hint("merge"), ["source_index", "block"])
    placements = persist_to_scratch(
        assigned.select(*KEY_COLUMNS, "row_id", "shard", sort_key)
    )
    return Mix(rows, sizes, placements, n_shards)


def _word_count(text_col: str) -> Column:
    return F.size(split_words(text_col)).cast("long").alias("size")


def _weight(weights: Mapping[str | None, float] | Column) -> Column:
    if isinstance(weights, Column):
        return weights
    return F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ),
        F.lit(0)
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a ``source_index`` and a ``target`` word count to each source, allocating the budget by water-filling.

    Sources are sorted by capacity per unit of weight. Each gets a candidate level: the remaining budget per unit of
    remaining weight, assuming all preceding sources are exhausted. The final level is the maximum of these.
    """
    capacity = F.col("source_size") * max_repeats
    window = Window.orderBy(F.try_divide(capacity, "weight").asc_nulls_last(), "source")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - F.coalesce(
        F.sum(capacity).over(preceding_window), F.lit(0)
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(remaining_window))
    )
    target = F.least(
        capacity.cast("double"),
        F.col("weight") * F.coalesce(F.max("level").over(full_window), F.lit(0.0)),
    )
    return levels.withColumns(
        {"target": target, "source_index": F.row_number().over(window) - 1}
    ).drop("level")


def _build_source_streams(sizes: DataFrame, seed: int) -> DataFrame:
    """Return a row per use of a document, with its ``start`` offset in the source's stream.

    A document is included only if at least half of it fits within the source's target.
    """
    epochs = F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")))
    candidates = sizes.filter("size > 0 AND target > 0").select(
        *KEY_COLUMNS,
        "row_id",
        "source_index",
        "size",
        "target",
        F.explode(epochs).alias("pass")
    )
    shuffled = candidates.withColumn(
        "lot", F.xxhash64(F.lit(seed), "pass", *KEY_COLUMNS)
    )
    streams = OrderedGroups.sliced(
        shuffled, ["source_index"], ["pass", "lot", "row_id"]
    )
    samples = streams.running(sums={"end": F.col("size")}).rows.filter(
        F.col("end") - F.col("size") / 2 <= F.col("target")
    )
    return samples.withColumn("start", F.col("end") - F.col("size"))
