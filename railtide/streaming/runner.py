"""Read a landing folder as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from railtide.functions.clock import utc_date
from railtide.operators.skew import broadcast_if_small
from railtide.session import apply_missing_settings
from railtide.sources import files
from railtide.sources.schemas import get_schema_ddl
from railtide.sources.store import Store, Update, collect_partition_values
from railtide.sources.tables import Tables, get_table_location
from railtide.sources.workspace import cached

BatchHandler = Callable[[DataFrame, Update], object]

# Maximum age of a file, relative to the newest one, for it to still be read. Spark tracks file names for that long.
FILE_AGE_SETTING = "spark.railtide.maxFileAge"
ANY_FILE_AGE = "36500d"

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise even an empty state partition preallocates about 70 MB.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LAST_BATCH_KEY = "last_batch"
_SEEN_POLLS = "seen_polls"
_POLL_INTERVAL_SECONDS = 5


def read_stream(
    spark: SparkSession, tables: Tables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream with its declared schema."""
    apply_missing_settings(spark)
    location = get_table_location(tables, name)
    if files.is_file(spark, location):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, slash, file_name = location.rpartition("/")
        location = f"{folder}{slash}{{{file_name}}}"
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, ANY_FILE_AGE)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(location)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
    mode: str = "append",
    alongside: Callable[[], None] = lambda: None,
) -> None:
    """Apply ``batch_handler`` to each available micro-batch and stop, or run indefinitely if ``trigger_interval`` is set.

    The batch ID is committed atomically with the batch's writes. If the job stops after that commit but before Spark
    checkpoints the batch as complete, Spark replays the batch and it is skipped based on its ID.

    The ``alongside`` callback runs periodically while the query is active, and once more after it terminates.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(_LAST_BATCH_KEY, -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.update() as update:
            batch_handler(batch_df, update)
            update.notes[_LAST_BATCH_KEY] = batch_id

    checkpoint_dir = f"{store.folder}/_stream"
    if _LAST_BATCH_KEY in store.notes and not files.exists(store.spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so the stream cannot tell what it has already published"
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(store.spark):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            alongside()
    finally:
        query.stop()
    if _LAST_BATCH_KEY not in store.notes:
        # No data has arrived yet. Process an empty batch to create the tables so that they can be read.
        with store.update() as update:
            batch_handler(store.spark.createDataFrame([], stream_df.schema), update)
    alongside()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` alone would shuffle all duplicates of a row to one task, so each Arrow batch is
    deduplicated map-side first.
    """

    # Nested so that it is serialized with the task and the executors do not need this package installed.
    def deduplicate_batches(batches):
        import pyarrow as pa

        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@contextmanager
def first_deliveries(
    polls: DataFrame, store: Store, update: Update
) -> Iterator[DataFrame]:
    """Deduplicate a batch's already distinct polls against earlier batches, and record the new ones as seen.

    A watermark would let very late duplicates through, and state without one would grow unbounded. Duplicates share
    a request time, so poll IDs are stored in a date-partitioned table and only the batch's partitions are read.
    """
    partition_date = utc_date("fetched_at")
    with ExitStack() as stack:
        new_polls_df = stack.enter_context(cached(polls))
        if _SEEN_POLLS in store:
            seen_df = store.read(
                _SEEN_POLLS, collect_partition_values(new_polls_df, partition_date)
            )
            duplicates_df = seen_df.join(
                broadcast_if_small(new_polls_df.select("poll_id")),
                "poll_id",
                "left_semi",
            )
            new_polls_df = stack.enter_context(
                cached(new_polls_df.join(duplicates_df, "poll_id", "left_anti"))
            )
        update.append(
            _SEEN_POLLS, new_polls_df.select("poll_id", "fetched_at"), partition_date
        )
        yield new_polls_df


def merge_into_partitions(
    name: str,
    df: DataFrame,
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
    store: Store,
    update: Update,
) -> DataFrame:
    """Merge rows into a partitioned table using ``combine``, and return the rewritten partitions.

    ``combine`` must give the same result when applied incrementally. The cost depends on the affected partitions
    rather than the table's full history, so arbitrarily late rows are still included.
    """
    if name not in store:
        return update.replace_partitions(name, combine(df), partition)
    with cached(combine(df)) as combined_df:
        existing_df = store.read(name, collect_partition_values(combined_df, partition))
        return update.replace_partitions(
            name, combine(existing_df.unionByName(combined_df)), partition
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in the block. Existing session settings take precedence."""
    with ExitStack() as stack:
        for name, value in _ROCKSDB_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield
