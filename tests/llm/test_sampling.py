"""Tests for bounded sampling against a full sort by hash."""

import pytest
from pyspark.sql import functions as F

from railtide.llm.sampling import bounded_sample


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 500)]
)
def test_selects_lowest_hashes_regardless_of_partitioning(spark, n_rows, size):
    expected = (
        spark.range(n_rows).orderBy(F.xxhash64(F.lit(7), "id")).limit(size).collect()
    )
    assert (
        bounded_sample(spark.range(n_rows, numPartitions=13), size, 7, "id").collect()
        == expected
    )


@pytest.mark.parametrize("n_rows", [10_000, 1_000_000])
def test_sort_input_is_bounded_regardless_of_table_size(spark, monkeypatch, n_rows):
    input_df = spark.range(n_rows)
    monkeypatch.setattr(type(input_df), "limit", lambda df, size: df)
    assert 1000 <= bounded_sample(input_df, 1000, 7, "id").count() < 2000
