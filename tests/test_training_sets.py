"""Collecting, loading, merging and exporting training data. The bad CSV lines are made up for the tests."""

import math
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railtide.operators.synthetic import (
    TRAFFIC_PROFILES,
    generate_synthetic_observations,
)
from railtide.operators.training_sets import compute_real_quota
from railtide.plans.training_sets import jobs
from railtide.sources.schemas import OBSERVATION_SCHEMA, TABLE_SCHEMAS
from railtide.sources.store import Store
from railtide.sources.tables import read_table, resolve_table_locations
from tests.brute_force.polls import fused_collection, get_sorted_polls
from tests.support import (
    LazyTables,
    assert_same_rows,
    at,
    collect_by_key,
    collect_rows,
    stopping_before_publishing,
    write_tables,
)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_collect_takes_earliest_real_rows_and_pads_with_synthetic_rows(
    spark, request, output, folder
):
    tables = request.getfixturevalue(folder)
    size = len(get_sorted_polls(LazyTables(tables)))
    fused_rows = sorted(
        fused_collection(LazyTables(tables)),
        key=itemgetter("observed_at", "cycle_id", "station_name"),
    )
    real_rows = [
        {name: value for name, value in row.items() if name != "readings"}
        for row in fused_rows[: 3 * size // 10]
    ]

    rows = collect_rows(jobs.training_set_collect(spark, tables, output))
    assert len(rows) == size
    assert_same_rows([row for row in rows if row["source"] != "synthetic"], real_rows)
    assert Store(spark, output).notes == {
        "real_rows": len(real_rows),
        "synthetic_rows": size - len(real_rows),
    }
    saved_df = Store(spark, output).read("training_rows")
    assert_same_rows(collect_rows(saved_df.drop("row_id")), rows, tolerance=0)
    assert saved_df.select("row_id").distinct().count() == size


def test_training_set_reads_latest_snapshot_and_retains_history(spark, tiny, output):
    def collect_training_set(**options):
        return collect_rows(
            jobs.training_set_collect(spark, tiny, output, real_share=0, **options)
        )

    assert (
        collect_training_set(size=30, seed=1)
        == collect_training_set(size=30, seed=1)
        != collect_training_set(size=30, seed=2)
    )
    collect_training_set(size=5)
    assert read_table(spark, {"training_rows": output}, "training_rows").count() == 5
    assert len(list(Path(output, "training_rows").iterdir())) == 4


def test_real_quota_is_exact():
    assert (
        compute_real_quota(100, 0.29),
        compute_real_quota(9, 0.3),
        compute_real_quota(7, 1),
    ) == (29, 2, 7)
    with pytest.raises(ValueError, match="share"):
        compute_real_quota(10, 1.5)


def test_synthetic_rows_match_expected_distributions(spark):
    synthetic_pdf = generate_synthetic_observations(spark, 200_000, seed=3).toPandas()
    # Clipping negative delays to 0 adds about 0.018 minutes to the mean.
    expected_means = {
        "distance_km": 55,
        "time_of_day": 11.5,
        "day_of_week": 3,
        "is_peak_hour": 0.15,
        "is_cologne_bottleneck": 0.1,
        "delay_minutes": 3 * 1.075 * 1.1 + 0.018,
    }
    for column, mean in expected_means.items():
        assert abs(synthetic_pdf[column].mean() - mean) < 4 * synthetic_pdf[
            column
        ].std() / math.sqrt(len(synthetic_pdf)), column
    assert (
        set(synthetic_pdf["time_of_day"]) == set(range(24))
        and synthetic_pdf["distance_km"].between(10, 100).all()
    )
    assert synthetic_pdf["delay_minutes"].min() == 0 and synthetic_pdf[
        "delay_minutes"
    ].round(1).equals(synthetic_pdf["delay_minutes"])
    assert synthetic_pdf.query("is_peak_hour + is_cologne_bottleneck == 2")[
        "delay_minutes"
    ].mean() == pytest.approx(9, rel=0.06)


def test_timetabled_profile_uses_fixed_peak_hours(spark):
    synthetic_df = generate_synthetic_observations(
        spark, 2000, 3, TRAFFIC_PROFILES["timetabled"]
    )
    assert {
        row["time_of_day"] for row in synthetic_df.where("is_peak_hour = 1").collect()
    } == {7, 8, 9, 16, 17, 18}


def test_file_load_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    def make_file_record(name, content):
        return {
            "path": f"raw/training_data_{name}.csv",
            "modified_at": at(0),
            "content": content,
        }

    first_file = make_file_record("1", "distance_km,time_of_day\n1,2\n1,2\n1,2h\n1\n")
    tables = write_tables(tmp_path, work_files=[first_file])
    assert jobs.training_file_load(spark, tables, output).count() == 2

    write_tables(
        tmp_path, work_files=[first_file, make_file_record("2", "source\nreal\n")]
    )
    with stopping_before_publishing():
        jobs.training_file_load(spark, tables, output)
    assert jobs.training_file_load(spark, tables, output).count() == 3
    assert (
        len(
            collect_by_key(
                read_table(spark, {"training_rows": output}, "training_rows"), "row_id"
            )
        )
        == 3
    )
    assert sorted(
        map(tuple, Store(spark, output).read("rejected_lines").collect())
    ) == [
        (first_file["path"], "1", "field_count"),
        (first_file["path"], "1,2h", "unreadable_time_of_day"),
    ]


def test_merge_is_idempotent(spark, awkward, output):
    first_run, second_run = (
        collect_rows(
            jobs.training_merge_dedup(spark, awkward, output).select(
                *OBSERVATION_SCHEMA
            )
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_export_files_are_sorted_by_position(spark, sample, output, as_if_huge):
    row_count = jobs.delay_history_export(spark, sample, output).count()
    part_files = sorted(
        Path(Store(spark, output).location("training_rows")).glob("*.parquet")
    )
    assert len(part_files) > 1
    positions = [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)["position"].to_pylist()
    ]
    assert positions == list(range(1, row_count + 1))


def test_export_is_empty_when_delay_table_is_missing(spark, tiny, tmp_path):
    exported_df = jobs.delay_history_export(spark, str(tmp_path))
    assert (
        exported_df.count() == 0
        and exported_df.dtypes == jobs.delay_history_export(spark, tiny).dtypes
    )


def test_valid_observations_match_delay_table_schema(spark, awkward, output):
    validation_results = collect_by_key(
        jobs.observation_constraint_check(spark, awkward, output), "row_id"
    )
    valid_df = Store(spark, output).read("valid_observations")
    assert (
        dict(valid_df.drop("row_id").dtypes).items()
        <= TABLE_SCHEMAS["real_delays"].items()
    )
    assert set(collect_by_key(valid_df, "row_id")) == {
        key for key, row in validation_results.items() if row["valid"]
    }

    rows_with_reasons = [
        row | {"reasons": validation_results[row["row_id"]]["reasons"]}
        for row in LazyTables(awkward)["training_rows"]
    ]
    quarantined_rows = collect_rows(Store(spark, output).read("rejected_observations"))
    assert_same_rows(
        quarantined_rows, [row for row in rows_with_reasons if row["reasons"]]
    )


def test_delay_table_check_flags_unknown_stations(spark, tmp_path):
    delays = [
        {"id": 1, "station_id": 5},
        {"id": 2},
        {"id": 3, "station_id": 6, "time_of_day": 24},
    ]
    tables = write_tables(
        tmp_path, real_delays=delays, stations=[{"id": 5, "name": "A"}]
    )
    reasons = {
        row["id"]: row["reasons"]
        for row in jobs.delay_table_check(spark, tables).collect()
    }
    assert reasons == {1: "", 2: "", 3: "station_unknown,hour_range"}


def test_empty_store_falls_back_to_saved_training_set_with_same_schema(
    spark, tiny, empty
):
    primary_df = jobs.load_training_data(spark, tiny)
    fallback_df = jobs.load_training_data(
        spark, resolve_table_locations(tiny, real_delays=f"{empty}/real_delays.parquet")
    )
    assert (primary_df.first()["origin"], fallback_df.first()["origin"]) == (
        "store",
        "file",
    )
    assert (
        primary_df.dtypes
        == fallback_df.dtypes
        == [*OBSERVATION_SCHEMA.items(), ("origin", "string")]
    )
