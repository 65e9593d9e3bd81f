"""Helpers for running NumPy code on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
BatchTransform = Callable[..., pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each non-empty Arrow batch independently."""

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (transform(batch) for batch in batches if batch.num_rows)

    return limit_arrow_batch_size(df).mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to each group as a single batch. The caller must bound the group size."""

    def transform_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([transform(_to_record_batch(group))])

    return limit_arrow_batch_size(df).groupBy(key).applyInArrow(transform_group, schema)


def map_small_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, sorted by ``key``, which must be a non-null integer."""

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            keys = rows[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            pending = [rows[last_group_start:]]
            if last_group_start:
                yield transform(rows[:last_group_start])
        yield from map(transform, pending)

    return (
        limit_arrow_batch_size(df)
        .repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(transform_partition, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each cogroup as two batches, one possibly empty. The caller must bound their size."""

    def transform_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [transform(_to_record_batch(left_rows), _to_record_batch(right_rows))]
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(transform_cogroup, schema)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size unless the caller has already configured a limit.

    Text processing uses dozens of times the input size in memory, which is too much at Spark's default batch size.
    The limit is read at execution time, so it stays set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small object with its code. Tasks on the same worker share one instance and its caches."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_instance() -> T:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["value"]

    return get_instance


def pack_binary_column(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, split at ``row_offsets``, so that Spark can copy it in bulk."""
    byte_offsets = pa.array(row_offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_binary_column(
    column: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column's values, along with its row offsets."""
    column = column.cast(pa.large_binary())
    _, row_offsets, data = column.buffers()
    row_offsets = np.frombuffer(row_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        row_offsets[0] : row_offsets[-1]
    ].view(dtype)
    return values, (row_offsets - row_offsets[0]) // values.itemsize


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, start + length)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets(lengths)[:-1])[range_indices],
    )


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )
