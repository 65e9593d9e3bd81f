"""Tests for the training inputs and saved artifacts of the ensemble's tree models."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark.ml import Pipeline
from railtide.sources.schemas import JOURNEY_COLUMNS
from railtide.sources.workspace import cache_room
from railtide.streaming import jobs as streams

JOURNEY_FEATURES = dict(zip(JOURNEY_COLUMNS, (50.0, 8, 0, 1, 1)))


@pytest.fixture
def fits_under_way():
    """Record the number of concurrent pipeline fits each time a fit starts."""
    active_uids = set()
    concurrency_counts = []
    original_fit = Pipeline._fit

    def tracked_fit(pipeline, df):
        active_uids.add(pipeline.uid)
        concurrency_counts.append(len(active_uids))
        try:
            return original_fit(pipeline, df)
        finally:
            active_uids.remove(pipeline.uid)

    with patch.object(Pipeline, "_fit", tracked_fit):
        yield concurrency_counts


def test_cache_releases_reservation_on_failure_and_allows_concurrent_small_reservations(
    spark,
):
    with pytest.raises(MemoryError), cache_room(spark, 2**60):
        raise MemoryError("made up for the test")
    barrier = Barrier(2, timeout=30)

    def reserve_and_wait(size):
        with cache_room(spark, size):
            return barrier.wait()

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(reserve_and_wait, [1000, 1000])) == [0, 1]
