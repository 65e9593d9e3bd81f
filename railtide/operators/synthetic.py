"""Generate synthetic observations to supplement insufficient real data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.delays import HUB_FACTOR, PEAK_FACTOR, is_peak_hour
from railtide.functions.draws import RandomDraws

ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class TrafficProfile:
    """Distribution parameters for synthetic traffic. If ``peak_share`` is None, the sampled hour sets the peak flag."""

    peak_share: float | None = 0.15
    hub_share: float = 0.1
    mean_delay: float = 3.0
    noise: float = 0.5
    distance_km: tuple[float, float] = (10.0, 100.0)


TRAFFIC_PROFILES = {
    "independent": TrafficProfile(),
    "timetabled": TrafficProfile(peak_share=None, hub_share=0.3, noise=0.0),
}


def generate_synthetic_values(
    draws: RandomDraws, profile: TrafficProfile = TRAFFIC_PROFILES["independent"]
) -> dict[str, Column]:
    """Return expressions that sample the six numeric observation columns for each row."""
    hour = draws.integer("hour", 24)
    is_peak = (
        is_peak_hour(hour)
        if profile.peak_share is None
        else draws.chance("peak", profile.peak_share)
    )
    is_hub = draws.chance("hub", profile.hub_share)
    delay_factor = F.when(is_peak, PEAK_FACTOR).otherwise(1.0) * F.when(
        is_hub, HUB_FACTOR
    ).otherwise(1.0)
    delay = draws.exponential(
        "delay", profile.mean_delay
    ) * delay_factor + draws.normal("noise", profile.noise)
    return {
        "distance_km": draws.uniform("distance", *profile.distance_km),
        "time_of_day": hour,
        "day_of_week": draws.integer("weekday", 7),
        "is_peak_hour": is_peak.cast("int"),
        "is_cologne_bottleneck": is_hub.cast("int"),
        "delay_minutes": F.rint(F.greatest(delay, F.lit(0.0)) * 10) / 10,
    }


def generate_synthetic_observations(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    profile: TrafficProfile = TRAFFIC_PROFILES["independent"],
) -> DataFrame:
    """Generate ``num_rows`` synthetic observations, deterministically for a given seed."""
    row_ids = spark.range(0, num_rows, 1, num_rows // ROWS_PER_PARTITION + 1)
    metadata_columns = {
        "source": F.lit("synthetic"),
        "observed_at": F.lit(None).cast("timestamp"),
    }
    return row_ids.withColumns(
        generate_synthetic_values(RandomDraws(seed, "id"), profile) | metadata_columns
    ).drop("id")
