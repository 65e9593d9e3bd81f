"""Row numbering and running aggregates over ordered data that is too large for a single task.

Both range-partition the rows, process each partition independently, and add the contribution of the preceding
partitions. Range bounds are sampled, so the partitioned rows are checkpointed: a retried task must see the
same rows in the same partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.basics import typed_literal
from railtide.operators.skew import max_task_rows
from railtide.sources.workspace import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given order. The result is also sorted in that order."""
    return with_sequential_id(df.orderBy(*order), output_col)


def get_top_k(df: DataFrame, order: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Small limits use a top-k to avoid a full sort."""
    if limit <= max_task_rows(df.sparkSession):
        return (
            df.orderBy(*order)
            .limit(limit)
            .withColumn("position", F.row_number().over(Window.orderBy(*order)))
        )
    top_k = with_global_row_number(df, order).filter(F.col("position") <= limit)
    return top_k.withColumn("position", F.col("position").cast("int"))


def with_sequential_id(df: DataFrame, output_col: str, last_id: int = 0) -> DataFrame:
    """Add consecutive ids starting at ``last_id + 1``, in the current row order and without a shuffle."""
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(helper_cols))
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = last_id + 1 - min_row_id
        last_id += row_count
    sequential_id = (
        F.col("_row") + typed_literal(offsets, "array<bigint>")[F.col("_slice")]
    )
    return indexed.withColumn(output_col, sequential_id).drop(*helper_cols)


def get_max_id(table: DataFrame) -> int:
    """Return the table's maximum ``id``, or 0 if it is empty. New rows are numbered after this value."""
    return table.agg(F.max("id")).first()[0] or 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group, for computing running aggregates."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition groups that are known to be large, such as all polls of one service."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        # Repartition by id so each task gets one range; hashing would give some tasks several and others none.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            materialize(partitioned).repartitionById(num_partitions, "_slice"),
            keys,
            order,
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
    ) -> "OrderedGroups":
        """Build groups that are usually small, range-partitioning only if one exceeds the per-task row limit.

        ``distinct`` drops exact duplicates. This happens after the size check, so the check reads only the keys.
        """
        oversized_groups = (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > max_task_rows(df.sparkSession))
        )
        if not oversized_groups.isEmpty():
            return cls.sliced(df.distinct() if distinct else df, keys, order)
        # Duplicates share their keys, so deduplication and the windows can use the same shuffle.
        return cls(df.repartition(*keys).distinct() if distinct else df, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all running aggregates added so far."""
        return self.frame.drop("_slice")

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add running sums and maxima within each group, up to and including the current row."""
        return self._accumulate(sums or {}, maxima or {}, Window.currentRow)

    def with_previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's order columns and ``columns``; null for a group's first row."""
        return self._accumulate(
            {}, {output_col: F.struct(*self.order, *columns)}, Window.currentRow - 1
        )

    def _accumulate(
        self, sums: Mapping[str, Column], maxima: Mapping[str, Column], frame_end: int
    ) -> "OrderedGroups":
        aggs = {name: (F.sum, value) for name, value in sums.items()}
        aggs |= {name: (F.max, value) for name, value in maxima.items()}
        is_range_partitioned = "_slice" in self.frame.columns
        window_keys = [*self.keys, "_slice"] if is_range_partitioned else self.keys
        window = (
            Window.partitionBy(*window_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        partials = self.frame.withColumns(
            {name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()}
        )
        if not is_range_partitioned:
            return replace(self, frame=partials)

        carry = F.col("_carried")
        join_condition = (F.col("_slice") == carry["_slice"]) & F.struct(
            *self.keys
        ).eqNullSafe(carry["_key"])
        combined_cols = {
            name: F.col(name) + F.coalesce(carry[name], F.lit(0)) for name in sums
        }
        combined_cols |= {name: F.greatest(name, carry[name]) for name in maxima}
        joined = partials.join(
            F.broadcast(self._carried_over(aggs)), join_condition, "left"
        )
        return replace(self, frame=joined.withColumns(combined_cols).drop("_carried"))

    def _carried_over(self, aggs: Mapping[str, tuple]) -> DataFrame:
        """Aggregate each group over its preceding partitions.

        Only a partition's first group can have started earlier, so there is at most one row per partition.
        """
        totals = self.frame.groupBy(F.struct(*self.keys).alias("_key"), "_slice").agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
        )
        prior_window = (
            Window.partitionBy("_key")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = totals.select(
            "_key",
            "_slice",
            F.count("*").over(prior_window).alias("_earlier_slices"),
            *(
                agg_fn(name).over(prior_window).alias(name)
                for name, (agg_fn, _) in aggs.items()
            ),
        )
        return prior_totals.filter("_earlier_slices > 0").select(
            F.struct("_key", "_slice", *aggs).alias("_carried")
        )
