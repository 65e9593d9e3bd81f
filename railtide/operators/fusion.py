"""Fuse readings from multiple services for the same station into one reliability-weighted delay."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import total
from railtide.functions.clock import period_start, utc_hour, utc_weekday
from railtide.functions.delays import (
    DEFAULT_DISTANCE_KM,
    is_peak_hour,
    floor_to_minutes,
)
from railtide.operators.departures import POLL_ORDER, VISIT_KEY
from railtide.operators.skew import first_per_key
from railtide.sources.boards import first_delay_seconds, is_http_ok
from railtide.sources.schemas import OBSERVATION_COLUMNS

# Reliability weight per service, and the default for unlisted services.
RELIABILITY_WEIGHTS = {"iris": 0.7, "v6": 0.2, "vbb": 0.1}
DEFAULT_RELIABILITY_WEIGHT = 0.1

PERIOD_KEY = ["station_name", "period_start"]
PERIOD_SECONDS = 120


def extract_readings(polls: DataFrame) -> DataFrame:
    """Extract the first listed train's delay as ``reading_minutes``, dropping polls without a reading."""
    delay_seconds = F.array_compact(
        F.array(first_delay_seconds(F.col("api"), F.col("body")))
    )
    readings = polls.filter(is_http_ok()).select(
        "*", F.explode(delay_seconds).alias("seconds")
    )
    delay_minutes = floor_to_minutes(F.col("seconds")).alias("reading_minutes")
    return readings.select(*VISIT_KEY, "api", "poll_id", "fetched_at", delay_minutes)


def extract_period_readings(
    polls: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Extract readings keyed by tumbling window (``period_start``) instead of by cycle."""
    return (
        extract_readings(polls)
        .drop("cycle_id")
        .withColumn("period_start", period_start("fetched_at", period_seconds))
    )


def get_earliest_readings(
    readings: DataFrame, keys: Sequence[str] = VISIT_KEY
) -> DataFrame:
    """Return each service's earliest reading per key.

    Safe to apply incrementally to the union of a previous result and new readings.
    """
    return first_per_key(readings, [*keys, "api"], POLL_ORDER)


def fuse_readings(
    readings: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float] = RELIABILITY_WEIGHTS,
    default_weight: float = DEFAULT_RELIABILITY_WEIGHT,
) -> DataFrame:
    """Compute the count (``readings``), weighted mean (``fused_delay``) and latest ``observed_at`` per key."""
    return readings.groupBy(*keys).agg(
        F.count("*").cast("int").alias("readings"),
        _weighted_mean(weights, default_weight).alias("fused_delay"),
        F.max("fetched_at").alias("observed_at"),
    )


def fused_observations(
    readings: DataFrame,
    weights: Mapping[str, float] = RELIABILITY_WEIGHTS,
    default_weight: float = DEFAULT_RELIABILITY_WEIGHT,
) -> DataFrame:
    """Build one observation per visit from its earliest readings.

    Readings have no direction, so the hub flag is 0 and the default distance is used.
    """
    derived_cols = {
        "distance_km": F.lit(DEFAULT_DISTANCE_KM),
        "time_of_day": utc_hour("observed_at"),
        "day_of_week": utc_weekday("observed_at"),
        "is_peak_hour": is_peak_hour(utc_hour("observed_at")).cast("int"),
        "is_cologne_bottleneck": F.lit(0),
        "delay_minutes": F.col("fused_delay"),
        "source": F.lit("real_fused"),
    }
    fused = fuse_readings(readings, VISIT_KEY, weights, default_weight).withColumns(
        derived_cols
    )
    return fused.select(*VISIT_KEY, "readings", *OBSERVATION_COLUMNS)


def fuse_polls(
    polls: DataFrame,
    weights: Mapping[str, float] = RELIABILITY_WEIGHTS,
    default_weight: float = DEFAULT_RELIABILITY_WEIGHT,
) -> DataFrame:
    """Convert raw polls into one fused observation per visit."""
    return fused_observations(
        get_earliest_readings(extract_readings(polls)), weights, default_weight
    )


def fuse_period_readings(readings: DataFrame) -> DataFrame:
    """Compute one fused delay per station and period from the period's earliest readings."""
    return fuse_readings(readings, PERIOD_KEY).drop("observed_at")


def compute_reading_agreement(readings: DataFrame) -> DataFrame:
    """Summarize differences between the earliest readings of the same visit, per station and service pair."""
    # One element per service, so the array size is bounded by the number of services.
    by_service = F.sort_array(F.collect_list(F.struct("api", "reading_minutes"))).alias(
        "by_service"
    )
    remaining_services = F.slice("by_service", F.col("index") + 2, F.size("by_service"))
    reading_pairs = (
        readings.groupBy(*VISIT_KEY)
        .agg(by_service)
        .select(
            "station_name", "by_service", F.posexplode("by_service").alias("index", "a")
        )
        .select("station_name", "a", F.explode(remaining_services).alias("b"))
    )
    difference = F.col("a.reading_minutes") - F.col("b.reading_minutes")
    return reading_pairs.groupBy(
        "station_name", F.col("a.api").alias("api_a"), F.col("b.api").alias("api_b")
    ).agg(
        F.count("*").alias("comparisons"),
        F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"),
        F.max(F.abs(difference)).alias("max_abs_difference"),
        F.avg((F.abs(difference) <= 1).cast("int")).alias("within_one_share"),
    )


def _weighted_mean(weights: Mapping[str, float], default_weight: float) -> Column:
    """Return the mean of the readings weighted by service, or 0 if their weights sum to 0.

    Weights are scaled to integers and minutes are summed per service, so the result is bit-for-bit identical
    regardless of row order. Downstream deduplication of observations relies on this.
    """
    exact_weights = [
        Fraction(str(weight)) for weight in (*weights.values(), default_weight)
    ]
    if min(exact_weights) < 0:
        raise ValueError("fusion weights must not be negative")
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    api = F.col("api")
    service_conditions = [*(api == name for name in weights), ~api.isin(list(weights))]
    scaled_weights = [
        (condition, float(weight * scale))
        for condition, weight in zip(service_conditions, exact_weights)
    ]
    weighted_sum = total(
        F.sum(F.when(condition, F.col("reading_minutes")).otherwise(0)) * weight
        for condition, weight in scaled_weights
    )
    total_weight = total(
        F.count_if(condition) * weight for condition, weight in scaled_weights
    )
    return F.coalesce(F.try_divide(weighted_sum, total_weight), F.lit(0.0))
