"""Tests for station job outputs and rerun behavior."""

import random
from decimal import Decimal
from unittest.mock import patch

import pytest

from railtide.operators import station_moves
from railtide.operators.skew import TASK_ROWS_SETTING
from railtide.plans.stations import jobs
from railtide.sources.store import Store
from tests.brute_force.stations import replay_records
from tests.support import (
    LazyTables,
    assert_same_rows,
    at,
    collect_by_key,
    configured,
    read_csv_files,
    collect_rows,
    stopping_before_publishing,
    write_tables,
)

EXISTING_STATIONS = [
    {
        "id": 7,
        "name": "A",
        "eva": "1",
        "ds100": "OLD",
        "created_at": at(0),
        "updated_at": at(0),
    },
    {"id": 2**40, "name": "B", "eva": "2", "created_at": at(0), "updated_at": at(0)},
]
STATION_RECORDS = [
    {
        "record_id": 1,
        "name": "A respelled",
        "eva": "1",
        "latitude": 48.123456785,
        "listed_at": at(5),
    },
    {"record_id": 2, "name": "A", "latitude": 1.0, "longitude": 2.0},
    {"record_id": 3, "name": "A", "eva": "2", "ds100": "WRONG", "listed_at": at(9)},
    {"record_id": 4, "name": "C", "eva": "3", "listed_at": at(1)},
    {"record_id": 5, "name": "D", "eva": "3", "listed_at": at(2)},
    {"record_id": 6, "name": None, "ds100": "TOO LONG"},
]


def test_saved_station_list_is_reused_unless_refresh_is_forced(
    spark, tiny, empty, output
):
    initial_rows = collect_rows(jobs.station_download(spark, tiny, output))
    assert read_csv_files(Store(spark, output).location("stations_live"))[0][0][:3] == [
        "station_id",
        "name",
        "source",
    ]
    assert_same_rows(
        collect_rows(jobs.station_download(spark, empty, output)), initial_rows
    )
    assert jobs.station_download(spark, empty, output, force_refresh=True).count() == 0


def test_constraint_check_writes_each_record_to_exactly_one_output(
    spark, awkward, output
):
    jobs.station_constraint_check(spark, awkward, output)
    valid, rejected = (
        collect_rows(Store(spark, output).read(name))
        for name in ("station_records", "rejected_records")
    )
    assert {row["valid"] for row in valid} == {True} and {
        row["valid"] for row in rejected
    } == {False}
    expected = sorted(
        row["record_id"] for row in LazyTables(awkward)["station_records"]
    )
    assert sorted(row["record_id"] for row in valid + rejected) == expected


def test_upsert_assigns_ids_and_timestamps_and_quarantines_with_reasons(
    spark, tmp_path, output
):
    jobs.station_upsert(
        spark,
        write_tables(
            tmp_path, stations=EXISTING_STATIONS, station_records=STATION_RECORDS
        ),
        output,
    )
    stations = collect_by_key(Store(spark, output).read("stations"), "name")
    assert {name: row["action"] for name, row in stations.items()} == {
        "A": "updated",
        "B": "unchanged",
        "C": "inserted",
    }
    assert {
        "id": 7,
        "ds100": "OLD",
        "latitude": Decimal("48.12345679"),
        "longitude": 2,
    }.items() <= stations["A"].items()
    assert (
        stations["A"]["updated_at"]
        > stations["A"]["created_at"]
        == stations["B"]["updated_at"]
        == at(0)
    )
    assert stations["C"]["id"] == 2**40 + 1 and stations["C"]["created_at"] > at(0)

    rejected = collect_by_key(
        Store(spark, output).read("rejected_records"), "record_id"
    )
    reasons = {record_id: row["reason"] for record_id, row in rejected.items()}
    assert reasons == {
        3: "eva_of_another_station",
        5: "eva_of_another_station",
        6: "name_null,ds100_length",
    }


def test_upsert_is_idempotent_and_recovers_from_interruption(spark, tmp_path, output):
    tables = write_tables(
        tmp_path, stations=EXISTING_STATIONS, station_records=STATION_RECORDS
    )
    initial_rows = collect_rows(jobs.station_upsert(spark, tables, output))
    stations_before = collect_rows(Store(spark, output).read("stations"))
    assert_same_rows(
        collect_rows(jobs.station_upsert(spark, tables, output)), initial_rows
    )

    write_tables(
        tmp_path,
        station_records=[
            *STATION_RECORDS,
            {"record_id": 7, "name": "C", "ds100": "NEW"},
        ],
    )
    with stopping_before_publishing():
        jobs.station_upsert(spark, tables, output)
    assert_same_rows(
        collect_rows(Store(spark, output).read("stations")), stations_before
    )

    stations_after = collect_by_key(jobs.station_upsert(spark, tables, output), "name")
    assert [stations_after[name]["action"] for name in "ABC"] == [
        "unchanged",
        "unchanged",
        "updated",
    ]
    assert Store(spark, output).read("rejected_records").count() == 3


@pytest.mark.parametrize("task_rows", ["1000", "40"])
@pytest.mark.parametrize(("names", "numbers"), [(6, 9), (40, 60), (150, 120)])
def test_replay_with_many_key_conflicts_matches_sequential_replay(
    spark, tmp_path, output, names, numbers, task_rows
):
    rng = random.Random(names)
    existing_stations = [
        {"id": 99 - n, "name": f"S{n}", "eva": str(n) if n % 4 else None}
        for n in range(names // 2)
    ]
    records = [
        {
            "record_id": record_id,
            "name": f"S{rng.randrange(names)}",
            "eva": str(rng.randrange(numbers)) if rng.random() < 0.85 else None,
            "ds100": rng.choice([None, str(record_id)]),
            "listed_at": rng.choice([None, *map(at, range(9))]),
        }
        for record_id in range(300)
    ]
    tables = write_tables(tmp_path, stations=existing_stations, station_records=records)
    expected_report, expected_stations = replay_records(LazyTables(tables))
    with configured(spark, {TASK_ROWS_SETTING: task_rows}):
        assert_same_rows(
            collect_rows(jobs.station_upsert_replay(spark, tables, output)),
            expected_report,
        )

    columns = ("name", "eva", "ds100")
    saved_df = Store(spark, output).read("stations")
    assert_same_rows(
        collect_rows(saved_df.select(*columns)),
        [{name: row.get(name) for name in columns} for row in expected_stations],
    )
    assert None not in collect_by_key(saved_df, "id")


def test_dependency_chain_across_twenty_chunks_averages_at_most_two_passes_per_record(
    spark, tmp_path
):
    existing_stations = [
        {"id": n, "name": f"S{n}", "eva": str(n + 1)} for n in range(200)
    ]
    records = [{"record_id": n, "name": f"S{n}", "eva": str(n)} for n in range(200)]
    tables = write_tables(tmp_path, stations=existing_stations, station_records=records)
    with (
        configured(spark, {TASK_ROWS_SETTING: "10"}),
        patch.object(
            station_moves, "_step_through", wraps=station_moves._step_through
        ) as replay_spy,
    ):
        assert_same_rows(
            collect_rows(jobs.station_upsert_replay(spark, tables)),
            replay_records(LazyTables(tables))[0],
        )
    assert sum(
        call.args[0].filter("step > 0").count() for call in replay_spy.call_args_list
    ) <= 2 * len(records)
