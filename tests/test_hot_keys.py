"""Tests for operators that distribute large sorts and hot keys across multiple tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtide.operators.components import connected_components
from railtide.operators.ordering import OrderedGroups, get_top_k, with_global_row_number
from railtide.operators.quantiles import compute_exact_quantiles
from railtide.operators.skew import broadcast_if_small, join_with_skew_handling
from railtide.operators.zones import cross_join_zones
from railtide.sources.tables import read_table, create_small_table
from railtide.sources.training_files import LONG_FILE_BYTES, read_training_lines
from tests.support import (
    assert_same_rows,
    collect_by_key,
    configured,
    get_executed_plan,
    group_rows,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_global_row_number(
        spark.range(1000).repartition(5), [F.desc("id")]
    )
    assert collect_rows(numbered_df) == [
        {"id": 1000 - position, "position": position} for position in range(1, 1001)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize("limit", [0, 5, 50, 500])
def test_top_k_handles_small_and_large_limits(spark, limit):
    expected = [
        {"id": index, "position": index + 1} for index in range(min(limit, 100))
    ]
    assert_same_rows(collect_rows(get_top_k(spark.range(100), ["id"], limit)), expected)


def test_skewed_group_is_split_and_running_aggregates_span_slices(spark):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"k{step % 40}"]),
            "step": step,
            "value": rng.randint(-9, 999),
        }
        for step in range(2000)
    ]
    groups = OrderedGroups.of(
        create_small_table(spark, rows, "key string, step int, value int"),
        ["key"],
        ["step"],
    )
    assert groups.frame.groupBy("_slice").count().agg(F.max("count")).first()[0] < 400

    expected = []
    for group in group_rows(rows, "key").values():
        values = [row["value"] for row in group]
        for row, running_sum, running_max in zip(
            group, accumulate(values), accumulate(values, max)
        ):
            expected.append(row | {"total": running_sum, "highest": running_max})
    result = groups.running(
        sums={"total": F.col("value")}, maxima={"highest": F.col("value")}
    )
    assert_same_rows(collect_rows(result.rows), expected)


def test_quantiles_are_exact_for_skewed_column(spark):
    rng = random.Random(2)
    rows = [
        {"a": rng.choice([50.0, rng.uniform(0, 99), rng.uniform(0, 99)]), "b": None}
        for _ in range(998)
    ]
    rows[0]["b"] = 3.0
    probabilities = {"low": 0.0, "third": 1 / 3, "half": 0.5, "high": 0.9, "top": 1.0}
    actual = collect_by_key(
        compute_exact_quantiles(
            create_small_table(spark, rows, "a double, b double"),
            ["a", "b"],
            probabilities,
        ),
        "column_name",
    )
    expected = np.quantile([row["a"] for row in rows], list(probabilities.values()))
    assert [actual["a"][name] for name in probabilities] == pytest.approx(expected)
    assert [actual["b"][name] for name in probabilities] == [3.0] * 5


def test_quantiles_are_exact_for_narrow_and_wide_value_ranges(spark):
    rng = random.Random(3)
    rows = [
        {
            "crowded": 1e9 + rng.random(),
            "tiny": rng.choice([-0.0, 0.0, rng.gauss(0, 1e-9)]),
            "far_flung": rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        }
        for _ in range(400)
    ]
    probabilities = {
        f"p{percent}": percent / 100 for percent in (0, 1, 25, 50, 75, 99, 100)
    }
    df = create_small_table(
        spark, rows, "crowded double, tiny double, far_flung double"
    )
    actual = collect_by_key(
        compute_exact_quantiles(df, df.columns, probabilities), "column_name"
    )
    for column in df.columns:
        expected = np.quantile(
            [row[column] for row in rows], list(probabilities.values())
        )
        assert [actual[column][name] for name in probabilities] == pytest.approx(
            expected, rel=1e-13, abs=0
        )


def test_with_previous_returns_preceding_row_across_slices(spark):
    df = spark.range(300).select(
        (F.col("id") % 3 == 0).alias("key"), "id", (-F.col("id")).alias("value")
    )
    actual = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_previous("before", "value")
        .rows.orderBy("id")
        .collect()
    )
    for group in group_rows(actual, "key").values():
        expected = [None, *((row["id"], row["value"]) for row in group[:-1])]
        assert [row["before"] for row in group] == expected


def test_small_groups_are_deduplicated_and_sorted_in_one_shuffle(spark):
    df = spark.range(60).select(
        (F.col("id") % 10).alias("key"), (F.col("id") % 20).alias("step")
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["step"], distinct=True)
        .running(sums={"number": F.lit(1)})
        .rows
    )
    assert get_executed_plan(numbered_df).count("Exchange") == 1
    assert_same_rows(
        collect_rows(numbered_df),
        [{"key": n % 10, "step": n, "number": n // 10 + 1} for n in range(20)],
    )


def test_large_file_is_parsed_in_parallel(spark, tmp_path):
    line = "1.5," + "x" * 1000 + "\n"
    line_count = LONG_FILE_BYTES // len(line) + 1
    file = {
        "path": "raw/training_data_long.csv",
        "content": "delay_minutes,source\n" + line * line_count,
    }
    parsed_df = read_training_lines(
        read_table(spark, write_tables(tmp_path, work_files=[file]), "work_files")
    )
    task_totals = (
        parsed_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .sum("delay_minutes")
        .collect()
    )
    assert (
        len(task_totals) == 8
        and sum(minutes for _, minutes in task_totals) == 1.5 * line_count
    )


def test_connected_components_handles_long_chain_star_and_isolated_pairs(spark):
    chain, star = range(300), range(1000, 1100)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (star[-1], node) for node in star
    ]
    edges += [(-5, -6), (-6, -5), (9999, 9999)]
    labels_df = connected_components(
        create_small_table(
            spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
        )
    )
    actual = {
        frozenset(row["node"] for row in rows)
        for rows in group_rows(collect_rows(labels_df), "component").values()
    }
    assert actual == {frozenset(chain), frozenset(star), frozenset({-5, -6})}


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999)
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_with_skew_handling(
            df, df.groupBy("key").agg(F.max("id").alias("last")), "key"
        )
        counts_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("id") <= F.col("last")).alias("rows")
        )
        assert sum(row["rows"] for row in counts_df.collect()) == 90_000
        assert "skew=true" in get_executed_plan(counts_df)


def test_broadcasts_only_within_row_count_threshold(spark):
    def get_join_plan(row_count):
        return get_executed_plan(
            spark.range(99).join(broadcast_if_small(spark.range(row_count)), "id")
        )

    assert "Broadcast" in get_join_plan(70)
    assert "Broadcast" not in get_join_plan(71)


def test_zones_above_literal_limit_fall_back_to_join(spark, tiny):
    zones_df = read_table(spark, tiny, "zones")
    df = spark.range(5)
    literal_df, joined_df = (
        cross_join_zones(df, zones_df, limit).select("id", "zone.*")
        for limit in (100, 3)
    )
    assert literal_df.count() == 5 * zones_df.count()
    assert_same_rows(collect_rows(joined_df), collect_rows(literal_df))
