"""Build training sets from real, synthetic, existing and new observations."""

import math
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.ordering import with_global_row_number
from railtide.operators.synthetic import TrafficProfile, generate_synthetic_observations
from railtide.sources.schemas import (
    LABEL,
    NUMERIC_COLUMNS,
    OBSERVATION_SCHEMA,
    OBSERVATION_COLUMNS,
)


def is_complete() -> Column:
    """Check that all six numeric columns required for training are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in NUMERIC_COLUMNS))


def normalize_observations(df: DataFrame) -> DataFrame:
    """Select the observation columns, normalizing -0.0 to 0.0 so that equal values are byte-identical."""
    return df.select(
        [
            (F.col(name) + 0.0).alias(name) if data_type == "double" else name
            for name, data_type in OBSERVATION_SCHEMA.items()
        ]
    )


def merge_observations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union and deduplicate observations, counting occurrences in ``old_copies`` and ``new_copies``."""
    combined = normalize_observations(old).withColumn("is_new", F.lit(False))
    combined = combined.unionByName(
        normalize_observations(new).withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*OBSERVATION_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("old_copies"),
        F.count_if("is_new").alias("new_copies"),
    )


def compute_real_quota(size: int, real_share: float) -> int:
    """Return the maximum number of real rows. Uses exact arithmetic, as 0.29 * 100 floors to 28 in floating point."""
    if size < 0 or not 0 <= real_share <= 1:
        raise ValueError(
            "the size must not be negative, and the real share must lie between 0 and 1"
        )
    return math.floor(size * Fraction(str(real_share)))


def pad_with_synthetic(
    fused: DataFrame, size: int, real_share: float, seed: int, profile: TrafficProfile
) -> tuple[DataFrame, int]:
    """Take the earliest fused observations up to their quota and pad with synthetic ones to exactly ``size`` rows.

    Returns the padded DataFrame and its number of real rows.
    """
    quota = compute_real_quota(size, real_share)
    fused_count = fused.count()
    real = fused.drop("readings")
    if fused_count > quota:
        # orderBy().limit() would move all selected rows into a single task.
        numbered = with_global_row_number(
            real, ["observed_at", "cycle_id", "station_name"]
        )
        real = numbered.filter(F.col("position") <= quota).drop("position")
    real_count = min(quota, fused_count)
    synthetic = generate_synthetic_observations(
        fused.sparkSession, size - real_count, seed, profile
    )
    return real.unionByName(synthetic, allowMissingColumns=True), real_count


def summarize_load(observations: DataFrame) -> DataFrame:
    """Compute the row count, complete row count and mean delay per ``source`` and ``origin``."""
    return observations.groupBy("source", "origin").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_complete()).alias("complete_rows"),
        F.avg(LABEL).alias("mean_delay"),
    )
