"""Tests for input locations, output folders and the shared scratch space."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from railtide.sources.database import (
    append_to_database,
    is_missing_table,
    read_database_table,
)
from railtide.sources.store import Store, collect_partition_values
from railtide.sources.tables import (
    read_if_available,
    read_table,
    create_small_table,
    ensure_parallelism,
    resolve_table_locations,
)
from railtide.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    create_temporary_folder,
)
from tests.support import (
    LazyTables,
    assert_same_rows,
    at,
    configured,
    collect_rows,
    stopping_before_publishing,
)


def collect_sorted_ids(df):
    return sorted(row["id"] for row in df.collect())


def test_update_commits_all_outputs_atomically(spark, output):
    def write_outputs(df):
        with Store(spark, output).update() as update:
            update.replace("replaced", df)
            update.append("appended", df)

    write_outputs(spark.range(2))
    with stopping_before_publishing():
        write_outputs(spark.range(2, 4))
    snapshot = Store(spark, output)
    assert (
        collect_sorted_ids(snapshot.read("replaced"))
        == collect_sorted_ids(snapshot.read("appended"))
        == [0, 1]
    )

    write_outputs(spark.range(4, 6))
    assert collect_sorted_ids(Store(spark, output).read("replaced")) == [4, 5]
    assert collect_sorted_ids(Store(spark, output).read("appended")) == [0, 1, 4, 5]
    assert collect_sorted_ids(snapshot.read("replaced")) == [0, 1]


def test_only_affected_partitions_are_read_and_overwritten(spark, output):
    store = Store(spark, output)
    partition_expr = F.floor(F.col("id") / 10)
    for df in (spark.range(8, 22), spark.range(15, 16), spark.range(0)):
        with store.update() as update:
            update.replace_partitions("numbers", df, partition_expr)
    assert collect_sorted_ids(store.read("numbers")) == [8, 9, 15, 20, 21]
    assert collect_sorted_ids(
        store.read(
            "numbers", collect_partition_values(spark.range(25, 35), partition_expr)
        )
    ) == [20, 21]


def test_appended_folders_are_compacted_per_partition(spark, output, monkeypatch):
    monkeypatch.setattr("railtide.sources.store.MERGE_AT", 2)
    store = Store(spark, output)
    for start in range(0, 8, 2):
        with store.update() as update:
            update.append("numbers", spark.range(start, start + 2), F.col("id") % 2)
    assert collect_sorted_ids(store.read("numbers", {"1"})) == [1, 3, 5, 7]
    assert len({Path(file).parent for file in store.read("numbers").inputFiles()}) == 2


def test_concurrent_writer_cannot_overwrite_published_version(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish("numbers", spark.range(5))
    assert collect_sorted_ids(Store(spark, output).read("numbers")) == [0]


def test_store_requires_only_latest_manifest(spark, output):
    for size in range(1, 13):
        with Store(spark, output).update() as update:
            update.notes["size"] = size
    for old_manifest in sorted(Path(output).glob("_published/*.json"))[:-1:2]:
        old_manifest.unlink()
    assert (Store(spark, output).version, Store(spark, output).notes) == (
        12,
        {"size": 12},
    )


def test_csv_round_trip_is_lossless(spark, output):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", \\ twice',
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "Köln 😀",
        "null",
    ]
    rows = [
        {"text": text, "number": 0.1 + n / 3, "at": at(n / 7).isoformat()}
        for n, text in enumerate(texts)
    ]
    df = create_small_table(spark, rows, "text string, number double, at timestamp")
    assert collect_rows(Store(spark, output).publish("odd", df, "csv")) == collect_rows(
        df
    )


def test_job_output_can_be_read_as_input_table(spark, tiny, output):
    Store(spark, output).publish(
        "stations", read_table(spark, tiny, "stations").withColumn("extra", F.lit(1))
    )
    result_df = read_table(
        spark, resolve_table_locations(tiny, stations=output), "stations"
    )
    assert_same_rows(collect_rows(result_df), LazyTables(tiny)["stations"])


def test_csv_input_is_conformed_to_declared_schema(spark, tmp_path):
    path = tmp_path / "training.csv"
    path.write_text(
        "delay_minutes,time_of_day,timestamp\n1.5,7,2025-03-03T08:00:00\nNaN,x,\n"
    )
    first, second = collect_rows(
        read_table(spark, {"training_rows": str(path)}, "training_rows")
    )
    assert {
        "delay_minutes": 1.5,
        "time_of_day": 7,
        "observed_at": at(0),
        "source": None,
    }.items() <= first.items()
    assert (second["delay_minutes"], second["time_of_day"]) == (None, None)
    assert first["row_id"] != second["row_id"]


def test_working_folder_is_read_as_work_files_table(spark, tiny, tmp_path):
    folder = tmp_path / "working földer"
    expected = [
        {"path": row["path"], "content": row["content"]}
        for row in LazyTables(tiny)["work_files"]
    ]
    expected.append({"path": "experiments/cut short/run_1_full.log", "content": ""})
    for file in expected:
        (folder / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["path"]).write_bytes(file["content"].encode())
    result_df = read_table(spark, {"work_files": str(folder)}, "work_files")
    assert_same_rows(collect_rows(result_df.drop("modified_at")), expected)


def test_missing_tables_and_unreachable_databases_are_unavailable(spark, tmp_path):
    for tables in (
        str(tmp_path),
        {},
        {"stations": str(tmp_path / "gone")},
        {"stations": "jdbc:nosuchdatabase:x"},
    ):
        assert read_if_available(spark, tables, "stations") is None


@pytest.mark.parametrize(
    ("state", "is_missing"), [("42P01", True), ("08001", False), (None, False)]
)
def test_missing_table_is_detected_only_by_sqlstate(spark, state, is_missing):
    java = spark._jvm.java
    error = Py4JJavaError(
        "made up for the test",
        java.lang.RuntimeException(java.sql.SQLException("failed", state)),
    )
    assert is_missing_table(error) == is_missing


def test_unknown_table_name_is_rejected(tiny):
    with pytest.raises(ValueError, match="statoins"):
        resolve_table_locations(tiny, statoins="elsewhere")


def test_database_tables_are_read_by_id_range_and_appended_in_batches():
    mock_spark = MagicMock()
    mock_df = MagicMock()
    url = "jdbc:example:delays"
    mock_spark.read.jdbc.return_value.first.return_value = (10, 99)
    read_database_table(mock_spark, url, "real_delays", "id", connections=4)
    mock_spark.read.jdbc.assert_called_with(url, "real_delays", "id", 10, 100, 4)
    append_to_database(mock_df, url, "real_delays")
    mock_df.write.options.return_value.jdbc.assert_called_once_with(
        url, "real_delays", mode="append"
    )


def test_only_scans_with_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores


def test_single_row_group_file_is_repartitioned_despite_one_split_per_core(spark, tiny):
    cores = spark.sparkContext.defaultParallelism
    file_size = Path(tiny, "board_polls.parquet").stat().st_size
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": str(file_size // cores)}
    ):
        polls_df = read_table(spark, tiny, "board_polls")
        assert polls_df.rdd.getNumPartitions() >= cores
        assert (
            ensure_parallelism(polls_df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == cores
        )


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(shared_folder.rglob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_folder.rglob("rdd-*")) - existing_checkpoints
    assert collect_sorted_ids(materialized_df) == [0, 1, 2]
    assert Path(Store(spark).folder).parent == shared_folder


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_create_temporary_folder_rejects_cluster_master(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_temporary_folder(master)
