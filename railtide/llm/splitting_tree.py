"""Allocate per-source block quotas to shards with the distribution of a global random shuffle, without running one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once
from railtide.functions.draws import RandomDraws

_MAX_STDDEVS = 6
# Tail cutoff: counts more than _REACH * (stddev + 1) from the mean have a probability below 1e-14.
_REACH = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split zero-indexed ``(source_index, quota)`` rows into ``(shard, source_index, first_block, n_blocks)``.

    Builds a binary tree over the shards. Each node samples its left child's blocks without replacement, which is a
    multivariate hypergeometric draw. Each source's counts sum to its quota, its block ranges do not overlap, and
    shard sizes differ by at most one block. Each node is a single row with an offset and a count per source.
    """
    counts = F.sort_array(
        F.collect_list(F.struct("source_index", F.col("quota").cast("long").alias("n")))
    )["n"]
    nodes = quotas.agg(
        F.sum("quota").alias("all_blocks"), counts.alias("counts")
    ).select(
        "all_blocks",
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        F.array_repeat(F.lit(0).cast("long"), F.size("counts")).alias("firsts"),
        "counts",
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _MAX_STDDEVS == 0:
            nodes = nodes.repartition("low")
        nodes = nodes.select(
            "all_blocks", F.inline(_split_node(n_shards, seed))
        ).filter("low < high")
    allocations = nodes.select(
        F.col("low").alias("shard"), F.posexplode(F.arrays_zip("firsts", "counts"))
    )
    return allocations.select("shard", "pos", "col.*").toDF(
        "shard", "source_index", "first_block", "n_blocks"
    )


def _split_node(n_shards: int, seed: int) -> Column:
    low, high, first_blocks, counts, total_blocks = map(
        F.col, ("low", "high", "firsts", "counts", "all_blocks")
    )
    middle = F.shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        return shard * F.call_function("div", total_blocks, F.lit(n_shards)) + F.least(
            shard, total_blocks % n_shards
        )

    def build_children(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            counts, left_counts, lambda count, n_left: count - n_left
        )
        right_first_blocks = F.zip_with(
            first_blocks, left_counts, lambda first, n_left: first + n_left
        )
        return F.array(
            _named_struct(
                low=low, high=middle, firsts=first_blocks, counts=left_counts
            ),
            _named_struct(
                low=middle, high=high, firsts=right_first_blocks, counts=right_counts
            ),
        )

    population = block_offset(high) - block_offset(low)
    n_draws = block_offset(middle) - block_offset(low)
    return evaluate_once(
        _sample_multivariate_hypergeometric(
            counts, population, n_draws, seed, low, high
        ),
        build_children,
    )


def _sample_multivariate_hypergeometric(
    counts: Column, population: Column, n_draws: Column, seed: int, *key: Column
) -> Column:
    """Sample per-source counts for ``n_draws`` blocks, drawing each source in turn against the remaining sources."""

    def sample_source(acc: Column, count: Column) -> Column:
        return evaluate_once(
            sample_hypergeometric(
                count, acc["held"], acc["wanted"], seed, *key, F.size(acc["got"])
            ),
            lambda n: _named_struct(
                held=acc["held"] - count,
                wanted=acc["wanted"] - n,
                got=F.array_append(acc["got"], n),
            ),
        )

    initial_state = _named_struct(
        held=population, wanted=n_draws, got=F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, sample_source)["got"]


def sample_hypergeometric(
    n_successes: Column, population: Column, n_draws: Column, seed: int, *key: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws from a ``population`` containing ``n_successes``.

    Uses single-pass weighted reservoir sampling over the possible counts, deriving each weight from the ratio of
    consecutive probabilities. The result is deterministic for a given seed and key.
    """
    p = n_successes / F.greatest(population, F.lit(1))
    margin = _REACH * (
        1
        + F.sqrt(
            n_draws
            * p
            * (1 - p)
            * (population - n_draws)
            / F.greatest(population - 1, F.lit(1))
        )
    )
    min_count = F.greatest(
        F.floor(n_draws * p - margin), n_draws + n_successes - population, F.lit(0)
    )
    max_count = F.least(F.ceil(n_draws * p + margin), n_draws, n_successes)

    def update_reservoir(acc: Column, count: Column) -> Column:
        total_weight = acc["passed"] + acc["weight"]
        should_replace = (
            RandomDraws(seed, *key, count).uniform("hypergeometric") * total_weight
            < acc["weight"]
        )
        ratio = (
            (n_successes - count)
            / (count + 1)
            * (n_draws - count)
            / (population - n_successes - n_draws + count + 1)
        )
        choice = F.when(should_replace, count).otherwise(acc["choice"])
        return _named_struct(
            weight=acc["weight"] * ratio, passed=total_weight, choice=choice
        )

    initial_state = _named_struct(
        weight=F.lit(1.0), passed=F.lit(0.0), choice=min_count
    )
    return F.aggregate(
        F.sequence(min_count, max_count), initial_state, update_reservoir
    )["choice"]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
