"""Tests for query plan properties that let jobs scale to very large tables."""

import re

import pytest

from railtide.catalog import all_jobs
from tests.support import get_executed_plan

JOBS = all_jobs()

pytestmark = pytest.mark.usefixtures("as_if_huge")


def get_job_plan(spark, tables, name):
    return get_executed_plan(JOBS[name](spark, tables))


@pytest.mark.parametrize(
    "name",
    [
        "decode_departures",
        "first_readings",
        "line_delay_history",
        "route_distance_gaps",
        "board_source_choice",
    ],
)
def test_response_body_is_parsed_once(spark, tiny, name):
    assert get_job_plan(spark, tiny, name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "station_search",
        "connection_log_outages",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny, name):
    assert "Exchange" not in get_job_plan(spark, tiny, name)


@pytest.mark.parametrize(
    "name",
    [
        "zone_feature_build",
        "zone_interaction_matrix",
        "zone_delay_exposure",
        "cache_lookup",
        "api_reading_agreement",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, tiny, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_job_plan(spark, tiny, name)
    )
