"""Regional business rules for delays: peak hours, hub routes and dispatcher actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.basics import floor_div

# Peak periods as inclusive (first hour, last hour) ranges.
MORNING_PEAK = (7, 9)
EVENING_PEAK = (16, 18)
# Hub name variants, matched against the lowercased direction.
HUB_NAMES = ("köln", "cologne")
# Delay multipliers for peak hours and routes through the hub.
PEAK_FACTOR = 1.5
HUB_FACTOR = 2.0

DEFAULT_DISTANCE_KM = 50.0

# Delay thresholds above which a dispatcher monitors a train or holds its connections.
MONITOR_THRESHOLD_MINUTES = 5
HOLD_THRESHOLD_MINUTES = 10
ADVICE_CLASSES = ("normal", "monitor", "hold")
# Half-width, in minutes, of the prediction interval shown to dispatchers.
FIXED_MARGIN = 3.35


def floor_to_minutes(seconds: Column) -> Column:
    """Convert integer seconds to minutes, rounding down (-30 seconds becomes -1)."""
    return floor_div(seconds, 60)


def is_peak_hour(hour: Column) -> Column:
    """Check whether the hour falls in the morning or evening peak."""
    return hour.between(*MORNING_PEAK) | hour.between(*EVENING_PEAK)


def normalize_direction(direction: Column) -> Column:
    """Lowercase a direction for route matching, replacing null with an empty string."""
    return F.lower(F.coalesce(direction, F.lit("")))


def is_hub_bound(direction: Column) -> Column:
    """Check whether a lowercased direction contains a hub name."""
    return direction.rlike("|".join(HUB_NAMES))


def classify_delay(minutes: Column) -> Column:
    """Map a delay to a dispatcher action: ``normal``, ``monitor`` or ``hold``."""
    return (
        F.when(minutes > HOLD_THRESHOLD_MINUTES, "hold")
        .when(minutes > MONITOR_THRESHOLD_MINUTES, "monitor")
        .otherwise("normal")
    )


def fixed_margin_interval(
    predicted: Column, margin: float = FIXED_MARGIN
) -> tuple[Column, Column]:
    """Return the bounds of a fixed-margin prediction interval, clamping the lower bound at 0."""
    return F.greatest(predicted - margin, F.lit(0.0)), predicted + margin
