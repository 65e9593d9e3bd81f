"""Reports on the stored delay history. Each reduces the table by partial aggregation before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.clock import utc_date
from railtide.functions.delays import ADVICE_CLASSES, classify_delay
from railtide.sources.schemas import FLAGS

ON_TIME_MINUTES = 5
STATION_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The quantile sketch's rank error is at most a station's row count divided by this value.
QUANTILE_ACCURACY = 1_000


def compute_daily_punctuality(
    delays: DataFrame, on_time_minutes: float = ON_TIME_MINUTES
) -> DataFrame:
    """Compute each day's train count, on-time percentage, mean delay, hub share of late minutes and worst hour."""
    delay = F.col("delay_minutes")
    hourly_metrics = (
        delays.filter(delay.isNotNull())
        .groupBy(utc_date("api_timestamp").alias("report_date"), "time_of_day")
        .agg(
            F.count("*").alias("trains"),
            F.count_if(delay <= on_time_minutes).alias("on_time"),
            F.sum(delay).alias("minutes"),
            F.sum(F.when(delay > 0, delay)).alias("late"),
            F.sum(F.when((delay > 0) & F.col("is_cologne_bottleneck"), delay)).alias(
                "late_at_hub"
            ),
        )
    )
    hour = F.col("time_of_day")
    hour_sort_key = F.when(
        hour.isNotNull(), F.struct(_mean(F.col("minutes"), F.col("trains")), -hour)
    )
    hub_delay_minutes = F.coalesce(F.sum("late_at_hub").cast("double"), F.lit(0.0))
    return hourly_metrics.groupBy("report_date").agg(
        F.sum("trains").alias("total_trains"),
        (100.0 * F.sum("on_time") / F.sum("trains")).alias("on_time_percent"),
        _mean(F.sum("minutes"), F.sum("trains")).alias("avg_delay_minutes"),
        (100.0 * hub_delay_minutes / F.sum("late").cast("double")).alias(
            "hub_delay_percent"
        ),
        F.max_by(hour, hour_sort_key).alias("worst_hour"),
    )


def compute_station_impact(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's mean and exact median delay, and its peak/off-peak and hub/non-hub delay ratios.

    The median is computed from counts per distinct delay. The decimal(6,2) column type bounds the cardinality
    regardless of how many rows a station has.
    """
    delay = F.col("delay_minutes")
    is_peak = F.col("is_peak_hour")
    is_hub = F.col("is_cologne_bottleneck")
    segments = {
        "all": F.lit(True),
        "peak": is_peak,
        "off_peak": ~is_peak,
        "hub": is_hub,
        "other": ~is_hub,
    }
    counts = (
        delays.filter(delay.isNotNull())
        .groupBy("station_id", delay)
        .agg(
            *(
                F.count_if(condition).alias(segment)
                for segment, condition in segments.items()
            )
        )
    )
    segment_means = {
        segment: _mean(F.sum(delay * F.col(segment)), F.sum(segment))
        for segment in segments
    }
    metrics = counts.groupBy("station_id").agg(
        F.sum("all").alias("observations"),
        segment_means["all"].alias("mean_delay"),
        F.percentile(delay.cast("double"), 0.5, F.col("all")).alias("median_delay"),
        F.try_divide(segment_means["peak"], segment_means["off_peak"]).alias(
            "peak_ratio"
        ),
        F.try_divide(segment_means["hub"], segment_means["other"]).alias("hub_ratio"),
    )
    station_names = stations.select(F.col("id").alias("station_id"), "name")
    return station_names.join(metrics, "station_id", "left").fillna({"observations": 0})


def estimate_station_quantiles(
    delays: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute each station's exact count, min and max delay, and approximate quantiles from a mergeable sketch."""
    delay = F.col("delay_minutes").cast("double")
    metrics = (
        delays.filter("station_id IS NOT NULL AND delay_minutes IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("observations"),
            F.min(delay).alias("min_delay"),
            F.percentile_approx(
                delay, list(STATION_QUANTILES.values()), accuracy
            ).alias("estimates"),
            F.max(delay).alias("max_delay"),
        )
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(STATION_QUANTILES)
    ]
    return metrics.select(
        "station_id", "observations", "min_delay", *quantile_cols, "max_delay"
    )


def compute_weekly_profile(delays: DataFrame) -> DataFrame:
    """Summarize delay and severity per weekday and hour, deduplicating observations stored under multiple ids."""
    delay = F.col("delay_minutes")
    return (
        delays.filter(
            "day_of_week IS NOT NULL AND time_of_day IS NOT NULL AND delay_minutes IS NOT NULL"
        )
        .drop("id", "created_at")
        .distinct()
        .groupBy("day_of_week", "time_of_day")
        .agg(
            F.count("*").alias("observations"),
            _mean(F.sum(delay), F.count("*")).alias("mean_delay"),
            *(
                F.count_if(classify_delay(delay) == name).alias(f"{name}_count")
                for name in ADVICE_CLASSES
            ),
        )
    )


def fit_delay_tail(
    delays: DataFrame, threshold_minutes: float = ON_TIME_MINUTES
) -> DataFrame:
    """Fit power-law and exponential distributions to delays above ``threshold_minutes``, per flag combination.

    Both are maximum-likelihood fits (Clauset, Shalizi and Newman, 2009), each requiring only a single mean.
    ``power_law_advantage`` is the log-likelihood gain per tail observation; positive values indicate a heavy tail.
    """
    if threshold_minutes <= 0:
        raise ValueError("a tail must start above 0 minutes")
    delay = F.col("delay_minutes").cast("double")
    tail_delay = F.when(delay > threshold_minutes, delay)
    fitted = (
        delays.dropna(subset=[*FLAGS, "delay_minutes"])
        .groupBy(*FLAGS)
        .agg(
            F.count("*").alias("observations"),
            F.count(tail_delay).alias("tail_observations"),
            (
                1 + F.try_divide(F.lit(1), F.avg(F.log(tail_delay / threshold_minutes)))
            ).alias("tail_exponent"),
            F.avg(tail_delay - threshold_minutes).alias("mean_excess"),
        )
    )
    exponent = F.col("tail_exponent")
    power_law_loglik = F.log((exponent - 1) / threshold_minutes) - exponent / (
        exponent - 1
    )
    exponential_loglik = -F.log("mean_excess") - 1
    return fitted.withColumn(
        "power_law_advantage", power_law_loglik - exponential_loglik
    )


def _mean(decimal_sum: Column, count: Column) -> Column:
    """Compute a mean from an exact sum with two decimal places, or null if the count is 0.

    ``avg`` on a decimal would round to six places. Dividing in integer hundredths also ensures that equal means
    compare equal, which tie-breaking depends on.
    """
    return F.try_divide((decimal_sum * 100).cast("double"), count * 100.0)
