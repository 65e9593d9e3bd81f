"""Row-wise expressions over ensemble predictions, stored in one column per member model."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.basics import total

# Ensemble members: boosted trees, random forest and ridge regression on Gaussian-kernel features.
BOOSTED, FOREST, RIDGE = MEMBERS = ("xgb", "rf", "gaussian")
ENSEMBLE = "ensemble"

# Two-sided z-scores by confidence level.
Z_BY_LEVEL = {0.68: 1.0, 0.95: 1.96, 0.99: 2.58}
DEFAULT_LEVEL = 0.95


def weighted_prediction(weights: Mapping[str, Column | float]) -> Column:
    """Return the weighted average of the member predictions. Weights must sum to 1.

    Floating-point error can push the sum just outside the members' range, so it is clamped to that range. This
    ensures that the ensemble matches the members exactly when they all agree.
    """
    predictions = F.array(*weights)
    weighted_sum = total(F.col(member) * weight for member, weight in weights.items())
    return F.greatest(
        F.array_min(predictions), F.least(F.array_max(predictions), weighted_sum)
    )


def member_stddev() -> Column:
    """Return the unweighted population standard deviation of the member predictions."""
    return F.sqrt(
        total((F.col(a) - F.col(b)) ** 2 for a, b in combinations(MEMBERS, 2))
    ) / len(MEMBERS)


def z_value(level: Column) -> Column:
    """Look up the z-score for a confidence level, defaulting to 95% if the level is unknown or null."""
    cases = [
        F.when(level == supported_level, z) for supported_level, z in Z_BY_LEVEL.items()
    ]
    return F.coalesce(*cases, F.lit(Z_BY_LEVEL[DEFAULT_LEVEL]))


def prediction_interval(
    predicted: Column, stddev: Column, z: Column | float
) -> tuple[Column, Column]:
    """Return the bounds of ``predicted +/- z * stddev``. The lower bound may be negative."""
    return predicted - stddev * z, predicted + stddev * z
