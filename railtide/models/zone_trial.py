"""Evaluate whether adding a station's zone influence as a feature improves the ridge model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.models.features import RIDGE_FEATURES, with_features
from railtide.models.ridge import Moments
from railtide.operators.constraints import to_observation_columns
from railtide.operators.evaluation import mean_absolute_error, r_squared
from railtide.operators.training_sets import is_complete
from railtide.sources.schemas import LABEL

ZONE_FEATURE = "zone_influence"
VARIANTS = {"plain": RIDGE_FEATURES, "with_zones": (*RIDGE_FEATURES, ZONE_FEATURE)}


def compare_zone_feature(
    delays: DataFrame, influence: DataFrame, test_from: Column
) -> DataFrame:
    """Train both variants on delays observed before ``test_from`` and evaluate them on the remaining delays.

    Both variants share a single pass over the training set and a single pass over the test set.
    """
    observations = delays.select("station_id", *to_observation_columns()).filter(
        is_complete()
    )
    examples = with_features(observations.join(influence, "station_id"))
    moments = Moments.of(
        examples.filter(F.col("observed_at") < test_from), VARIANTS["with_zones"]
    )
    models = {
        variant: moments.ridge(features) for variant, features in VARIANTS.items()
    }

    def build_metrics(variant: str) -> Column:
        return F.struct(
            F.lit(variant).alias("variant"),
            F.lit(moments.count).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            F.when(F.min(LABEL) < F.max(LABEL), r_squared(LABEL, variant)).alias(
                "test_r2"
            ),
            mean_absolute_error(LABEL, variant).alias("test_mae"),
            F.lit(models[variant].terms.get(ZONE_FEATURE))
            .cast("double")
            .alias("zone_coefficient"),
        )

    test_set = examples.filter(F.col("observed_at") >= test_from)
    predictions = test_set.withColumns(
        {variant: model.prediction() for variant, model in models.items()}
    )
    return predictions.agg(
        F.array(*map(build_metrics, VARIANTS)).alias("variants")
    ).select(F.inline_outer("variants"))
