"""Entry points for weighting and comparing the ensemble members of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession

from railtide.functions.delays import MONITOR_THRESHOLD_MINUTES
from railtide.functions.ensemble import DEFAULT_LEVEL
from railtide.operators import evaluation
from railtide.sources.store import Store
from railtide.sources.tables import Tables, read_table


def ensemble_weights(spark: SparkSession, tables: Tables) -> DataFrame:
    """Weight each run's ensemble members by their validation R-squared."""
    return evaluation.compute_run_weights(read_table(spark, tables, "holdout_scores"))


def ensemble_intervals(
    spark: SparkSession, tables: Tables, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Combine the members' test predictions and derive a prediction interval from their spread."""
    return evaluation.prediction_intervals(_read_test_rows(spark, tables), level)


def model_comparison(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Compare each run's members and their ensemble by test R-squared and MAE, and save the result as CSV."""
    comparison = evaluation.score_models(_read_test_rows(spark, tables), ["run_id"])
    return Store(spark, output).publish("model_comparison", comparison, "csv")


def interval_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how often the ensemble's intervals and the dispatchers' fixed range cover the actual delay."""
    return evaluation.compute_interval_coverage(_read_test_rows(spark, tables))


def fixed_range_calibration(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the margin that the dispatchers' fixed range needs for each model and confidence level."""
    return evaluation.compute_required_margins(_read_test_rows(spark, tables))


def advice_confusion(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the confusion matrix of advice derived from predicted versus actual delays."""
    return evaluation.advice_confusion_matrix(_read_test_rows(spark, tables))


def late_train_detection(
    spark: SparkSession, tables: Tables, late_above: float = MONITOR_THRESHOLD_MINUTES
) -> DataFrame:
    """Score each run's models by their balanced accuracy in classifying trains as late or on time."""
    return evaluation.score_lateness_detection(
        _read_test_rows(spark, tables), late_above
    )


def weighted_vs_equal_ensemble(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare R-squared weighting with an unweighted average and the best single member for each run."""
    return evaluation.compute_weighting_gain(_read_test_rows(spark, tables))


def _read_test_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    return evaluation.build_ensemble_test_rows(
        read_table(spark, tables, "holdout_scores")
    )
