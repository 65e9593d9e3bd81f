"""Tests for incremental ingestion into job-managed and external tables, using synthetic departure boards."""

from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from railtide.plans.departures import ingest, jobs
from railtide.sources import targets
from railtide.sources.schemas import TABLE_SCHEMAS
from railtide.sources.store import Store
from railtide.sources.tables import read_table, resolve_table_locations
from railtide.sources.targets import Target
from tests.support import collect_by_key, make_poll, collect_rows, write_tables

UNREACHABLE_JDBC_URL = "jdbc:nosuchdatabase:x"
INITIAL_POLLS = [
    make_poll(1, [{"delay": 60}, {"delay": 60}], api="vbb"),
    make_poll(2, ["no entry"], api="vbb", station_name="B"),
    make_poll(3, ["no entry"], station_name="C"),
]
# A higher-priority poll for a stored visit, higher- and lower-priority polls for visits with no rows, and a new visit.
INCREMENTAL_POLLS = [
    make_poll(4, [{"delay": 240}]),
    make_poll(5, [{"delay": 300}], station_name="B"),
    make_poll(6, [{"delay": 360}], api="vbb", station_name="C"),
    make_poll(0, [{"delay": 420}], cycle_id=2),
]


@pytest.fixture
def tables(tmp_path) -> str:
    existing_tables = {
        "stations": [{"id": 9, "name": "A"}],
        "real_delays": [{"id": 50, "station_id": 9}],
    }
    return write_tables(
        tmp_path, board_polls=INITIAL_POLLS, route_distances=[], **existing_tables
    )


def test_unreachable_database_is_not_treated_as_empty(spark, tables, output):
    with pytest.raises(Py4JJavaError):
        jobs.departure_ingest(
            spark,
            resolve_table_locations(tables, real_delays=UNREACHABLE_JDBC_URL),
            output,
        )
    with pytest.raises(Py4JJavaError):
        jobs.append_delays(spark, tables, UNREACHABLE_JDBC_URL, output)
    assert Store(spark, output).version == 0


def test_rerun_skips_processed_polls_and_does_not_copy_history(
    spark, tables, tmp_path, output
):
    jobs.departure_ingest(spark, tables, output)
    write_tables(tmp_path, board_polls=INITIAL_POLLS + INCREMENTAL_POLLS)
    with patch.object(
        ingest, "read_boards", wraps=ingest.read_boards
    ) as read_boards_spy:
        result_df = jobs.departure_ingest(spark, tables, output)
    assert set(collect_by_key(read_boards_spy.call_args.args[0], "poll_id")) == {
        0,
        2,
        3,
        4,
        5,
        6,
    }
    assert set(collect_by_key(result_df, "poll_id", "position")) == {
        (1, 1),
        (1, 2),
        (5, 1),
        (0, 1),
    }
    assert (tmp_path / "real_delays.parquet").as_uri() in Store(spark, output).read(
        "real_delays"
    ).inputFiles()


def test_database_receives_only_new_rows_in_target_schema(
    spark, tables, tmp_path, output
):
    database = {
        name: read_table(spark, tables, name) for name in ("stations", "real_delays")
    }
    inserts = []

    def fake_append(df, url, name):
        assert dict(df.dtypes) == TABLE_SCHEMAS[name]
        inserts.append((name, sorted(collect_by_key(df, "id"))))
        database[name] = database[name].union(spark.createDataFrame(df.toArrow()))

    with (
        patch(
            "railtide.sources.tables.read_database_table",
            lambda session, url, name, key: database[name],
        ),
        patch.object(targets, "append_to_database", fake_append),
    ):
        for polls in (
            INITIAL_POLLS,
            INITIAL_POLLS + INCREMENTAL_POLLS,
            INITIAL_POLLS + INCREMENTAL_POLLS,
        ):
            write_tables(tmp_path, board_polls=polls)
            jobs.append_delays(spark, tables, "jdbc:example:delays", output)
    assert inserts == [
        ("real_delays", [51, 52]),
        ("stations", [10]),
        ("real_delays", [53, 54]),
    ]


def test_append_creates_missing_tables_and_recovers_from_partial_write(
    spark, tables, tmp_path, output
):
    target_folder = str(tmp_path / "target")
    original_append = Target.append

    def fail_after_first_delay_row(target, name, df):
        original_append(target, name, df.limit(1))
        if name == "real_delays" and not df.isEmpty():
            raise OSError("stopped")

    with patch.object(Target, "append", fail_after_first_delay_row), pytest.raises(
        OSError, match="stopped"
    ):
        jobs.append_delays(spark, tables, target_folder, output)
    delays = collect_rows(jobs.append_delays(spark, tables, target_folder, output))
    assert sorted(
        (row["id"], row["station_id"], row["delay_minutes"]) for row in delays
    ) == [(1, 1, 1), (2, 1, 1)]
    assert list(
        collect_by_key(Target(spark, target_folder).read("stations"), "id", "name")
    ) == [(1, "A")]
