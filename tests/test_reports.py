"""Tests for delay report edge cases and quantile sketch accuracy."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from railtide.plans.evaluation.jobs import ensemble_intervals, interval_coverage
from railtide.plans.reports import jobs
from railtide.plans.services.jobs import cache_lookup
from tests.support import (
    LazyTables,
    at,
    collect_by_key,
    group_rows,
    make_poll,
    write_tables,
)


@pytest.mark.parametrize("folder", ["large", "awkward"])
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, folder
):
    tables = request.getfixturevalue(folder)
    rows = [
        row
        for row in LazyTables(tables)["real_delays"]
        if None not in (row["station_id"], row["delay_minutes"])
    ]
    rows_by_station = group_rows(rows, "station_id")
    actual = collect_by_key(jobs.approx_station_quantiles(spark, tables), "station_id")
    assert len(actual) == len(rows_by_station)
    for (station_id,), station_rows in rows_by_station.items():
        values = sorted(float(row["delay_minutes"]) for row in station_rows)
        estimate = actual[station_id]
        assert (estimate["observations"], estimate["min_delay"]) == (
            len(values),
            values[0],
        )
        assert (
            estimate["p25"]
            <= estimate["p50"]
            <= estimate["p75"]
            <= estimate["p95"]
            <= estimate["max_delay"]
        )
        for name, probability in (
            ("p25", 0.25),
            ("p50", 0.5),
            ("p75", 0.75),
            ("p95", 0.95),
        ):
            lower_rank = bisect_left(values, estimate[name])
            upper_rank = bisect_right(values, estimate[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * len(values) + 1
                and upper_rank >= (probability - 0.01) * len(values) - 1
            )


def test_worst_hour_tie_resolves_to_earliest_hour(spark, tmp_path):
    delays = [
        {
            "id": index,
            "time_of_day": hour,
            "delay_minutes": Decimal("0.10"),
            "api_timestamp": at(0),
        }
        for index, hour in enumerate([3, 3, 3, 9])
    ]
    report = jobs.punctuality_report(
        spark, write_tables(tmp_path, real_delays=delays)
    ).first()
    assert (report["worst_hour"], report["hub_delay_percent"]) == (3, 0)


def test_cache_entry_expires_exactly_at_ttl(spark, tmp_path):
    offsets = {1: -0.000001, 2: 0, 3: 299.999999, 4: 300}
    requests = [
        {"request_id": key, "requested_at": at(offset), "station_name": "A"}
        for key, offset in offsets.items()
    ]
    polls = [
        make_poll(8, "", fetched_at=at(0)),
        make_poll(9, "", fetched_at=at(0)),
        make_poll(10, "", http_status=503),
    ]
    actual = cache_lookup(
        spark, write_tables(tmp_path, journey_requests=requests, board_polls=polls)
    ).collect()
    expected = {1: ("miss", None), 2: ("hit", 9), 3: ("hit", 9), 4: ("expired", None)}
    assert {
        row["request_id"]: (row["status"], row["poll_id"]) for row in actual
    } == expected


def test_identical_ensemble_predictions_yield_exact_zero_width_interval(
    spark, tmp_path
):
    values = dict.fromkeys(("actual_minutes", "xgb", "rf", "gaussian"), 3.1)
    tables = write_tables(
        tmp_path,
        holdout_scores=[{"sample_id": 1, "run_id": 1, "split_name": "test"} | values],
    )
    assert tuple(ensemble_intervals(spark, tables).first()) == (1, 1, 3.1, 0, 3.1, 3.1)
    assert {row["coverage"] for row in interval_coverage(spark, tables).collect()} == {
        1
    }
