"""Retrain the ensemble on its existing training set plus new observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.models.ensemble import train_and_save
from railtide.models.features import split_examples
from railtide.operators.training_sets import is_complete, merge_observations
from railtide.plans.training_sets.table import replace_training_rows
from railtide.sources.schemas import OBSERVATION_COLUMNS
from railtide.sources.store import Update


def refresh(
    update: Update, existing: DataFrame, incoming: DataFrame, seed: int
) -> DataFrame:
    """Write the merged, deduplicated training set and an ensemble trained on it; return the model comparison.

    The split is keyed by the observations' values, so a held-out row stays held out across refreshes.
    """
    merged = replace_training_rows(update, merge_observations(existing, incoming))
    counts = merged.agg(
        F.sum("new_copies").alias("fresh_rows"),
        F.count("*").alias("merged_rows"),
        F.count_if(is_complete()).alias("usable_rows"),
    ).first()

    training_result = train_and_save(
        split_examples(merged, seed, OBSERVATION_COLUMNS), seed, update
    )
    comparison = training_result.comparison(update.spark)
    count_columns = [
        F.lit(count).cast("long").alias(name) for name, count in counts.asDict().items()
    ]
    return comparison.select("model", *count_columns, *comparison.columns[1:])
