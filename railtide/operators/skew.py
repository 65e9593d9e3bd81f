"""Per-key joins and aggregations that stay parallel under data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.railtide.maxRowsPerTask"
DEFAULT_TASK_ROWS = 100_000
# Broadcast limit for narrow rows, as a multiple of the per-task row limit.
BROADCAST_FACTOR = 10
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20


def max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit, above which an operator must split its work across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def can_broadcast(materialized: DataFrame) -> bool:
    """Check whether a materialized DataFrame with a few primitive columns is small enough to broadcast."""
    row_text = F.concat_ws(
        "", *(name for name, data_type in materialized.dtypes if data_type == "string")
    )
    row_count, text_bytes = materialized.agg(
        F.count("*"), F.sum(F.octet_length(row_text))
    ).first()
    max_rows = BROADCAST_FACTOR * max_task_rows(materialized.sparkSession)
    return row_count <= max_rows and (text_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise joins with it shuffle as usual."""
    return F.broadcast(materialized) if can_broadcast(materialized) else materialized


def join_with_skew_handling(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, so that adaptive query execution (AQE) splits hot keys.

    AQE skips its skew join optimization in two cases, both avoided here. The aggregate is rebalanced because both
    sides must come directly from a shuffle. The key's hash is added as a second join key because AQE also skips
    the split if a downstream operation on the key could reuse the join's partitioning.
    """
    hash_col = {"_key_hash": F.xxhash64(key)}
    joined = df.withColumns(hash_col).join(
        lookup.hint("rebalance").withColumns(hash_col), [key, "_key_hash"], how
    )
    return joined.drop(*hash_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in ascending order. Partial aggregation shuffles one row per key and task."""
    return _select_row_per_key(df, keys, F.min_by, order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key in ascending order. Partial aggregation shuffles one row per key and task."""
    return _select_row_per_key(df, keys, F.max_by, order)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable, order: Sequence[str | Column]
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(non_key_cols, F.struct(*order)).alias("picked"))
        .select(*keys, "picked.*")
    )
