"""Exact column quantiles, computed without collecting or fully sorting the values.

Spark's ``percentile`` keeps every distinct value in one task's memory. Here a first pass counts the values per
log-scale bucket (the ``band`` column) to find the buckets that contain the target ranks. A second pass sorts
only the values in those buckets.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.operators.ordering import OrderedGroups
from railtide.sources.workspace import materialize

# A bucket's width is about 0.1% of its values, so the full range of doubles needs at most 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1_000
_BUCKET_KEY = ["column_name", "band"]


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the named quantiles, linearly interpolated, with one row per ``column_name`` that has non-null values."""
    bucket = (
        F.signum("value") * F.floor(F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    ).alias("band")
    values = df.select([F.col(name).cast("double") for name in columns]).unpivot(
        [], None, "column_name", "value"
    )
    values = values.filter(F.col("value").isNotNull()).select("*", bucket)

    buckets = _find_quantile_buckets(values, quantiles.values())
    counts = materialize(
        values.join(F.broadcast(buckets), _BUCKET_KEY)
        .groupBy(*buckets.columns, "value")
        .count()
    )
    ranked = (
        OrderedGroups.of(counts, _BUCKET_KEY, ["value"])
        .running(sums={"in_band": F.col("count")})
        .rows
    )
    quantile_cols = [
        _interpolate_quantile(share).alias(name) for name, share in quantiles.items()
    ]
    return ranked.groupBy("column_name", "size").agg(*quantile_cols).drop("size")


def _find_quantile_buckets(
    values: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Find the buckets that contain the target ranks, at most two per column and quantile.

    ``size`` is the column's value count and ``below`` is the number of values in lower buckets.
    """
    window = Window.partitionBy("column_name")
    cumsum = F.sum("count").over(window.orderBy("band"))
    buckets = (
        values.groupBy(*_BUCKET_KEY)
        .count()
        .withColumns({"size": F.sum("count").over(window), "up_to": cumsum})
    )
    count_below = F.col("up_to") - F.col("count")
    contains_rank = F.exists(
        F.array(*map(_fractional_rank, probabilities)),
        lambda rank: (rank > count_below - 1) & (rank < F.col("up_to")),
    )
    return buckets.filter(contains_rank).select(
        *_BUCKET_KEY, "size", count_below.alias("below")
    )


def _interpolate_quantile(share: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("below") + F.col("in_band") > rank, F.col("value")))

    target_rank = _fractional_rank(share)
    lower = value_at(F.floor(target_rank))
    upper = value_at(F.ceil(target_rank))
    return lower + (upper - lower) * (target_rank - F.floor(target_rank))


def _fractional_rank(share: float) -> Column:
    """Return the quantile's zero-based rank in ascending order, which often falls between two integer ranks."""
    return (F.col("size") - 1) * share
