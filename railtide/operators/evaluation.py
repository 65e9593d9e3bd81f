"""Evaluate predictions on held-out data: metrics, ensemble weights, prediction intervals and advice classes.

Input rows have a ``split_name``, the label ``actual_minutes`` and one prediction per ensemble member, and can
span any number of training runs. All runs are scored together, in one aggregation per split.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import total
from railtide.functions.delays import (
    ADVICE_CLASSES,
    MONITOR_THRESHOLD_MINUTES,
    classify_delay,
    fixed_margin_interval,
)
from railtide.functions.ensemble import (
    DEFAULT_LEVEL,
    ENSEMBLE,
    MEMBERS,
    Z_BY_LEVEL,
    prediction_interval,
    member_stddev,
    weighted_prediction,
    z_value,
)
from railtide.operators.quantiles import compute_exact_quantiles
from railtide.operators.skew import join_with_skew_handling

ACTUAL = "actual_minutes"
# Tolerance for floating-point rounding in the weighted sum. Smaller differences are not prediction errors.
ROUNDING_ERROR = 1e-9


def r_squared(actual: str, predicted: str, tolerance: float = 0.0) -> Column:
    """Return an aggregate expression for R-squared. Constant labels score 1 for a perfect fit and 0 otherwise."""
    error = F.col(actual) - F.col(predicted)
    max_abs_error = F.max(F.abs(error))
    is_perfect = (max_abs_error == 0) | (max_abs_error < tolerance)
    r2 = 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    return F.when(F.min(actual) == F.max(actual), is_perfect.cast("double")).otherwise(
        r2
    )


def mean_absolute_error(actual: str, predicted: str | Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE), in minutes."""
    return F.avg(
        F.abs(
            F.col(actual)
            - (F.col(predicted) if isinstance(predicted, str) else predicted)
        )
    )


def compute_member_weights(
    validation_rows: DataFrame, keys: Sequence[str], actual: str = ACTUAL
) -> DataFrame:
    """Compute ``<member>_r2`` and ``<member>_weight`` per key.

    Weights are R-squared scores clipped at 0 and normalized, or uniform if no score is positive.
    """
    metrics = validation_rows.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        *(r_squared(actual, member).alias(f"{member}_r2") for member in MEMBERS),
    )
    clipped_r2 = {member: F.greatest(f"{member}_r2", F.lit(0.0)) for member in MEMBERS}
    weights = {
        member: F.try_divide(clipped_r2[member], total(clipped_r2.values()))
        for member in MEMBERS
    }
    return metrics.withColumns(
        {
            f"{member}_weight": _weight_or_uniform(weight)
            for member, weight in weights.items()
        }
    )


def score_models(
    predictions: DataFrame, keys: Sequence[str], actual: str = ACTUAL
) -> DataFrame:
    """Compute ``samples``, ``r2`` and ``mae`` per key and ``model`` (each member and the ensemble)."""
    metrics = [
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("samples"),
            r_squared(actual, model, ROUNDING_ERROR).alias("r2"),
            mean_absolute_error(actual, model).alias("mae"),
        )
        for model in (*MEMBERS, ENSEMBLE)
    ]
    return _aggregate_and_unpivot(predictions, keys, metrics)


def compute_run_weights(scores: DataFrame) -> DataFrame:
    """Return one row per run and member, with its validation R-squared and weight."""
    member_structs = [
        F.struct(
            F.lit(member).alias("model"),
            "samples",
            F.col(f"{member}_r2").alias("r2"),
            F.col(f"{member}_weight").alias("weight"),
        )
        for member in MEMBERS
    ]
    return compute_member_weights(
        _filter_split(scores, "validation"), ["run_id"]
    ).select("run_id", F.inline(F.array(*member_structs)))


def build_ensemble_test_rows(scores: DataFrame) -> DataFrame:
    """Return complete test rows with their run's validation metrics, the ``ensemble`` prediction and ``spread``."""
    weights = compute_member_weights(_filter_split(scores, "validation"), ["run_id"])
    ensemble_prediction = weighted_prediction(
        {member: _weight_or_uniform(F.col(f"{member}_weight")) for member in MEMBERS}
    )
    test_rows = join_with_skew_handling(
        _filter_split(scores, "test"), weights, "run_id"
    )
    return test_rows.withColumns(
        {ENSEMBLE: ensemble_prediction, "spread": member_stddev()}
    )


def prediction_intervals(
    predictions: DataFrame, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return each ensemble prediction with an interval based on the standard deviation across members."""
    lower, upper = prediction_interval(
        F.col(ENSEMBLE), F.col("spread"), z_value(F.lit(level))
    )
    bounds = (lower.alias("lower_bound"), upper.alias("upper_bound"))
    return predictions.select(
        "sample_id", "run_id", F.col(ENSEMBLE).alias("predicted"), "spread", *bounds
    )


def compute_interval_coverage(predictions: DataFrame) -> DataFrame:
    """Compute empirical coverage and mean width per run and interval kind."""
    predicted = F.col(ENSEMBLE)
    intervals = {
        f"z{level * 100:.0f}": prediction_interval(predicted, F.col("spread"), z)
        for level, z in Z_BY_LEVEL.items()
    }
    intervals["fixed"] = fixed_margin_interval(predicted)

    def build_metrics(kind: str, lower: Column, upper: Column) -> Column:
        covered_count = F.count_if(F.col(ACTUAL).between(lower, upper))
        return F.struct(
            F.lit(kind).alias("interval_kind"),
            F.count("*").alias("samples"),
            covered_count.alias("covered"),
            (covered_count / F.count("*")).alias("coverage"),
            F.avg(upper - lower).alias("mean_width"),
        )

    return _aggregate_and_unpivot(
        predictions,
        ["run_id"],
        [build_metrics(kind, *bounds) for kind, bounds in intervals.items()],
    )


def compute_required_margins(predictions: DataFrame) -> DataFrame:
    """Compute the fixed interval half-widths each model needs to cover 68%, 95% and 99% of actual delays."""
    models = (*MEMBERS, ENSEMBLE)
    abs_errors = predictions.select(
        [F.abs(F.col(ACTUAL) - F.col(model)).alias(model) for model in models]
    )
    margins = compute_exact_quantiles(
        abs_errors, models, {f"margin_{level * 100:.0f}": level for level in Z_BY_LEVEL}
    )
    return margins.withColumnRenamed("column_name", "model")


def advice_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Build the confusion matrix of actual versus predicted advice classes, including zero-count cells."""
    pair_counts = predictions.groupBy(
        classify_delay(F.col(ACTUAL)).alias("needed"),
        classify_delay(F.col(ENSEMBLE)).alias("advised"),
    ).count()

    def count_samples(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_cell(actual_class: str, predicted_class: str) -> Column:
        sample_count = count_samples(
            (F.col("needed") == actual_class) & (F.col("advised") == predicted_class)
        )
        return F.struct(
            F.lit(actual_class).alias("needed"),
            F.lit(predicted_class).alias("advised"),
            sample_count.alias("samples"),
            F.try_divide(
                sample_count, count_samples(F.col("needed") == actual_class)
            ).alias("share_of_needed"),
        )

    return _aggregate_and_unpivot(
        pair_counts,
        [],
        [build_cell(*pair) for pair in product(ADVICE_CLASSES, repeat=2)],
    )


def score_lateness_detection(
    predictions: DataFrame, threshold_minutes: float = MONITOR_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute recall for late and punctual trains, and balanced accuracy, per run and model.

    The classes are imbalanced: most trains are punctual, so a model that never predicts a late train would
    still have high plain accuracy.
    """
    is_late = F.col(ACTUAL) > threshold_minutes

    def build_metrics(model: str) -> Column:
        is_correct = (F.col(model) > threshold_minutes) == is_late
        late_recall, punctual_recall = (
            F.avg(F.when(in_class, is_correct.cast("int")))
            for in_class in (is_late, ~is_late)
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("samples"),
            F.count_if(is_late).alias("late_samples"),
            late_recall.alias("late_recall"),
            punctual_recall.alias("punctual_recall"),
            ((late_recall + punctual_recall) / 2).alias("balanced_accuracy"),
        )

    return _aggregate_and_unpivot(
        predictions,
        ["run_id"],
        [build_metrics(model) for model in (*MEMBERS, ENSEMBLE)],
    )


def compute_weighting_gain(predictions: DataFrame) -> DataFrame:
    """Compare the test MAE of the weighted mean, unweighted mean and best member for each run with both splits."""
    best_r2 = F.greatest(*(f"{member}_r2" for member in MEMBERS))
    best_member = F.coalesce(
        *(F.when(F.col(f"{member}_r2") == best_r2, member) for member in MEMBERS)
    )
    best_prediction = F.coalesce(
        *(F.when(F.col("best_member") == member, F.col(member)) for member in MEMBERS)
    )
    return (
        predictions.filter(F.col("samples").isNotNull())
        .withColumn("best_member", best_member)
        .groupBy("run_id", "best_member")
        .agg(
            F.count("*").alias("test_samples"),
            mean_absolute_error(ACTUAL, ENSEMBLE).alias("weighted_mae"),
            mean_absolute_error(
                ACTUAL, total(map(F.col, MEMBERS)) / len(MEMBERS)
            ).alias("equal_mae"),
            mean_absolute_error(ACTUAL, best_prediction).alias("best_member_mae"),
        )
        .select(
            "run_id",
            "test_samples",
            "best_member",
            "weighted_mae",
            "equal_mae",
            "best_member_mae",
        )
    )


def _filter_split(scores: DataFrame, split_name: str) -> DataFrame:
    is_complete = reduce(
        and_, (F.col(column).isNotNull() for column in (ACTUAL, *MEMBERS))
    )
    return scores.filter((F.col("split_name") == split_name) & is_complete)


def _weight_or_uniform(weight: Column) -> Column:
    return F.coalesce(weight, F.lit(1 / len(MEMBERS)))


def _aggregate_and_unpivot(
    df: DataFrame, keys: Sequence[str], structs: Sequence[Column]
) -> DataFrame:
    """Aggregate in wide format, then unpivot each struct into a row. This avoids exploding the input rows."""
    return (
        df.groupBy(*keys)
        .agg(F.array(*structs).alias("figures"))
        .select(*keys, F.inline_outer("figures"))
    )
