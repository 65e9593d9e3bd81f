"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import time
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from railtide.plans.departures.jobs import parse_departures
from railtide.plans.stations.jobs import station_upsert
from railtide.sources import files
from railtide.sources.revisions import STATION_REVISIONS
from railtide.sources.store import Store
from railtide.sources.tables import read_table, resolve_table_locations
from railtide.statements import sql_statements
from railtide.streaming import jobs, model_refresh, station_table
from railtide.streaming.runner import deduplicate_stream, read_stream
from tests.brute_force import polls
from tests.support import (
    LazyTables,
    assert_same_rows,
    at,
    collect_by_key,
    get_executed_plan,
    make_poll,
    collect_rows,
    run_sql,
    stopping_before_publishing,
    write_file,
    write_tables,
)


class LandingZone:
    """A landing folder for one streamed table. All other tables are read from the base input folder."""

    def __init__(self, folder: Path, table: str, base_tables: str):
        self.folder = folder / "landing"
        self.table = table
        self.folder.mkdir()
        self.tables = resolve_table_locations(base_tables, **{table: str(self.folder)})

    def deliver(self, rows: list[dict]) -> None:
        """Write rows to a hidden file, then rename it so a running stream never reads a partial file."""
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        write_file(self.folder / f".{filename}", self.table, rows)
        (self.folder / f".{filename}").rename(self.folder / filename)


def run_with_interruptions(spark, job, landing, rows, output, **options):
    """Stream the rows in four files, injecting one failure before a batch is published and one just after."""
    original_create_text = files.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise OSError("stopped")

    def run_job():
        return job(spark, landing.tables, output, files_per_batch=1, **options)

    landing.deliver(rows[0::4])
    run_job()
    landing.deliver(rows[1::4])
    with stopping_before_publishing():
        run_job()
    with patch.object(files, "create_text", publish_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        run_job()
    landing.deliver(rows[2::4])
    landing.deliver(rows[3::4])
    return collect_rows(run_job())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_api_health, "board_polls"),
        (jobs.stream_board_cache, "board_polls"),
        (jobs.stream_training_dedup, "training_rows"),
    ],
)
def test_interrupted_stream_matches_reference_sql(
    spark, awkward, tmp_path, output, job, table
):
    result = run_with_interruptions(
        spark,
        job,
        LandingZone(tmp_path, table, awkward),
        LazyTables(awkward)[table],
        output,
    )
    assert_same_rows(result, run_sql(awkward, sql_statements()[job.__name__]))


def test_cache_writes_only_affected_entries_and_compacts_old_revisions(
    spark, tiny, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("railtide.sources.store.MERGE_AT", 3)
    landing = LandingZone(tmp_path, "board_polls", tiny)

    def process_polls(*new_polls):
        landing.deliver(list(new_polls))
        cached_poll_ids = set(
            collect_by_key(
                jobs.stream_board_cache(spark, landing.tables, output), "poll_id"
            )
        )
        return (
            cached_poll_ids,
            Store(spark, output).read(jobs.RESPONSE_REVISIONS.name).count(),
        )

    assert process_polls(make_poll(1, []), make_poll(2, [], station_name="B")) == (
        {1, 2},
        2,
    )
    assert process_polls(make_poll(4, [])) == ({2, 4}, 3)
    assert process_polls(make_poll(3, [])) == ({2, 4}, 2)
    filtered_df = jobs.RESPONSE_REVISIONS.read(Store(spark, output)).filter(
        "station_name = 'B'"
    )
    assert "EqualTo(station_name,B)" in get_executed_plan(filtered_df)


def test_duplicates_are_combined_before_shuffle(spark, tiny, output):
    deduplicated_df = deduplicate_stream(
        read_stream(spark, tiny, "training_rows").select("source")
    )
    query = deduplicated_df.writeStream.trigger(availableNow=True).start(
        None, "noop", "update", checkpointLocation=output
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated + state.customMetrics["numDroppedDuplicateRows"]
        < query.lastProgress.numInputRows / 10
    )


def test_dedup_stream_compacts_output_and_drops_late_duplicates(
    spark, tiny, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("railtide.sources.store.MERGE_AT", 3)
    landing = LandingZone(tmp_path, "training_rows", tiny)
    for hour in range(9):
        landing.deliver([{"time_of_day": hour}])
    jobs.stream_training_dedup(spark, landing.tables, output, files_per_batch=1)
    landing.deliver([{"time_of_day": 0}, {"time_of_day": 9}])
    result_df = jobs.stream_training_dedup(spark, landing.tables, output)
    assert sorted(collect_by_key(result_df, "time_of_day")) == list(range(10))
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 2
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "_stream", "offsets", "0").read_text()
    )


def test_streaming_ingest_matches_batch_output_and_quarantine(
    spark, awkward, tmp_path, output
):
    landing = LandingZone(tmp_path, "board_polls", awkward)
    batch_output = str(tmp_path / "batch")
    rows = LazyTables(awkward)["board_polls"]
    result = run_with_interruptions(
        spark, jobs.stream_departure_ingest, landing, rows, output
    )
    assert_same_rows(
        result, collect_rows(parse_departures(spark, awkward, batch_output))
    )
    assert_same_rows(
        *(
            collect_rows(Store(spark, folder).read("quarantine"))
            for folder in (output, batch_output)
        )
    )


def test_late_polls_update_their_window(spark, awkward, tmp_path, output):
    landing = LandingZone(tmp_path, "board_polls", awkward)
    input_tables = LazyTables(awkward)
    result = run_with_interruptions(
        spark, jobs.stream_window_fusion, landing, input_tables["board_polls"], output
    )
    assert_same_rows(result, list(polls.stream_window_fusion(input_tables)))


def test_micro_batch_writes_only_affected_windows(spark, tiny, tmp_path, output):
    def count_rows_by_file() -> dict[Path, int]:
        return {
            path: pq.read_metadata(path).num_rows
            for path in Path(output).rglob("*.parquet")
        }

    landing = LandingZone(tmp_path, "board_polls", tiny)
    landing.deliver(
        [make_poll(second, [{"delay": 60}]) for second in range(1, 86_400, 120)]
    )
    jobs.stream_window_fusion(spark, landing.tables, output)
    existing_files = count_rows_by_file()
    landing.deliver([make_poll(0, [{"delay": 120}])])
    fused = collect_by_key(
        jobs.stream_window_fusion(spark, landing.tables, output), "period_start"
    )
    assert (len(fused), fused[at(0)]["fused_delay"]) == (720, 2)
    assert (
        sum(
            row_count
            for path, row_count in count_rows_by_file().items()
            if path not in existing_files
        )
        == 2
    )


def test_streaming_upsert_matches_batch_output_and_quarantine(
    spark, sample, tmp_path, output
):
    landing = LandingZone(tmp_path, "station_records", sample)
    batch_output = str(tmp_path / "batch")
    rows = LazyTables(sample)["station_records"]
    result = run_with_interruptions(
        spark, jobs.stream_station_upsert, landing, rows, output
    )
    assert_same_rows(result, collect_rows(station_upsert(spark, sample, batch_output)))

    store = Store(spark, output)
    quarantined_df = store.read("rejected_records").unionByName(
        station_table.EVA_CONFLICT_REVISIONS.read(store)
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        collect_rows(Store(spark, batch_output).read("rejected_records")),
    )
    assert None not in collect_by_key(STATION_REVISIONS.read(store), "id")


def test_out_of_order_record_reassigns_eva_and_preserves_station_ids(
    spark, empty, tmp_path, output
):
    landing = LandingZone(tmp_path, "station_records", empty)

    def upsert_records(*records):
        landing.deliver(
            [
                dict(zip(("record_id", "name", "eva", "listed_at"), record))
                for record in records
            ]
        )
        jobs.stream_station_upsert(spark, landing.tables, output)
        return collect_by_key(
            read_table(spark, {"stations": output}, "stations"), "name"
        )

    first_snapshot = upsert_records((1, "B", "1", at(9)), (2, "C", "2", at(9)))
    second_snapshot = upsert_records((3, "A", "1", at(0)))
    assert (
        set(second_snapshot) == {"A", "C"}
        and second_snapshot["C"] == first_snapshot["C"]
    )
    assert second_snapshot["A"]["id"] not in {
        row["id"] for row in first_snapshot.values()
    }
    store = Store(spark, output)
    assert list(
        collect_by_key(station_table.EVA_CONFLICT_REVISIONS.read(store), "record_id")
    ) == [1]
    assert set(
        collect_by_key(
            store.read(STATION_REVISIONS.name).filter(f"revision = {store.version}"),
            "name",
        )
    ) == {"A", "B"}

    third_snapshot = upsert_records((4, "B", "1", None))
    assert (
        set(third_snapshot) == {"B", "C"}
        and third_snapshot["B"]["id"] == first_snapshot["B"]["id"]
    )
    assert list(
        collect_by_key(
            station_table.EVA_CONFLICT_REVISIONS.read(Store(spark, output)), "record_id"
        )
    ) == [3]


def test_visits_spanning_batches_are_updated_regardless_of_cycle_id(
    spark, awkward, tmp_path, output
):
    rows = [
        row | {"cycle_id": row["cycle_id"] * 10**15}
        for row in LazyTables(awkward)["board_polls"]
    ]
    store = Store(spark, output)
    for batch_id, batch_rows in enumerate((rows[0::3], [], rows[1::3], rows[2::3])):
        batch_df = read_table(
            spark,
            write_tables(tmp_path / str(batch_id), board_polls=batch_rows),
            "board_polls",
        )
        with store.update() as update:
            model_refresh.fuse_batch(batch_df, store, update)
    assert_same_rows(
        collect_rows(model_refresh.FUSED_REVISIONS.read(store)),
        list(polls.fused_collection({"board_polls": rows})),
    )


def test_model_training_does_not_block_poll_fusion(spark, tiny, tmp_path, output):
    landing = LandingZone(tmp_path, "board_polls", tiny)
    landing.deliver([make_poll(1, [{"delay": 60}])])

    def simulate_slow_training(*_):
        landing.deliver([make_poll(2, [{"delay": 60}], cycle_id=2)])
        deadline = time.monotonic() + 120
        while (
            Store(spark, f"{output}/fusion").version < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        raise KeyboardInterrupt

    with patch.object(model_refresh, "refresh", simulate_slow_training), pytest.raises(
        KeyboardInterrupt
    ):
        jobs.stream_model_refresh(
            spark, landing.tables, output, every="200 milliseconds"
        )
    assert (
        model_refresh.FUSED_REVISIONS.read(Store(spark, f"{output}/fusion")).count()
        == 2
    )
    assert not spark.streams.active


def test_stream_restart_fails_if_checkpoint_is_missing(spark, tiny, output):
    with Store(spark, output).update() as update:
        update.notes["last_batch"] = 3
    with pytest.raises(FileNotFoundError, match="_stream"):
        jobs.stream_api_health(spark, tiny, output)
