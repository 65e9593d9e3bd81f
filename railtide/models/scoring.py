"""Score dispatcher requests with saved models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.delays import (
    DEFAULT_DISTANCE_KM,
    classify_delay,
    fixed_margin_interval,
    is_peak_hour,
)
from railtide.functions.ensemble import (
    ENSEMBLE,
    prediction_interval,
    member_stddev,
    z_value,
)
from railtide.models.ensemble import Ensemble, Member
from railtide.models.features import with_features

ADVICE_COLUMNS = ("predicted", "lower_bound", "upper_bound", "advice")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a rejection ``reason`` where the hour or weekday is null or out of range."""

    def is_invalid(col_name: str, max_value: int) -> Column:
        return ~F.coalesce(F.col(col_name).between(0, max_value), F.lit(False))

    reason = F.when(is_invalid("time_of_day", 23), "hour_range").when(
        is_invalid("day_of_week", 6), "weekday_range"
    )
    return requests.distinct().withColumn("reason", reason)


def to_journeys(requests: DataFrame) -> DataFrame:
    """Fill null fields with the default distance, a peak-hour flag derived from the hour, and no Cologne bottleneck."""
    return requests.withColumns(
        {
            "distance_km": F.coalesce("distance_km", F.lit(DEFAULT_DISTANCE_KM)),
            "is_peak_hour": F.coalesce(
                "is_peak_hour", is_peak_hour(F.col("time_of_day"))
            ).cast("int"),
            "is_cologne_bottleneck": F.coalesce(
                "is_cologne_bottleneck", F.lit(False)
            ).cast("int"),
        }
    )


def with_interval(journeys: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add member and ensemble predictions, and the prediction interval at each row's ``confidence_level``."""
    predictions = ensemble.predict(with_features(journeys)).withColumnRenamed(
        ENSEMBLE, "predicted"
    )
    z = z_value(F.col("confidence_level"))
    lower, upper = prediction_interval(F.col("predicted"), member_stddev(), z)
    return predictions.withColumns({"z": z, "lower_bound": lower, "upper_bound": upper})


def with_advice(journeys: DataFrame, member: Member) -> DataFrame:
    """Add one model's prediction rounded to 0.1 minutes, a fixed-margin interval, and the recommended action."""
    predictions = member.predict(with_features(journeys)).withColumn(
        "predicted", F.round(member.name, 1)
    )
    lower, upper = fixed_margin_interval(F.col("predicted"))
    return predictions.withColumns(
        {
            "model": F.lit(member.name),
            "lower_bound": lower,
            "upper_bound": upper,
            "advice": classify_delay(F.col("predicted")),
        }
    )
