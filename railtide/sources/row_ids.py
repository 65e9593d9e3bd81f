"""Deterministic surrogate keys for observations, derived from row values regardless of row order or file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.skew import max_task_rows


def null_aware_hash(*columns: str) -> Column:
    """Hash the given columns together with their null flags, since Spark's built-in hash skips nulls."""
    return F.xxhash64(
        *(expr for column in columns for expr in (F.isnull(column), column))
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of the row's values and its index among identical rows.

    Duplicates are counted and then regenerated in task-sized chunks, which avoids sorting heavily duplicated rows.
    """
    chunk_size = max_task_rows(df.sparkSession)
    value_columns = [f"value_{index}" for index in range(len(df.columns))]
    counts = df.toDF(*value_columns).groupBy(*value_columns).count()
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(chunk_size)))
    ).hint("rebalance")
    exploded = chunks.withColumn(
        "copy",
        F.explode(
            F.sequence("first", F.least(F.col("first") + chunk_size - 1, "count"))
        ),
    )
    return exploded.select(
        *value_columns, null_aware_hash(*value_columns, "copy")
    ).toDF(*df.columns, "row_id")
