"""Store per-service readings so that fused results can be recomputed when a poll arrives late."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.fusion import get_earliest_readings
from railtide.operators.skew import broadcast_if_small
from railtide.sources.store import Store, Update

_READINGS_TABLE = "readings"


def append_readings(
    readings_df: DataFrame,
    keys: Sequence[str],
    range_key: str,
    store: Store,
    update: Update,
) -> DataFrame:
    """Append a batch's readings and return each service's earliest reading so far, for the batch's keys only.

    ``range_key`` is the key column that increases over time. Filtering on its range in the batch enables data skipping.
    """
    appended_df = update.append(
        _READINGS_TABLE, get_earliest_readings(readings_df, keys)
    )
    if _READINGS_TABLE not in store:
        return appended_df
    [bounds] = (
        appended_df.agg(F.min(range_key).alias("low"), F.max(range_key).alias("high"))
        .toArrow()
        .to_pylist()
    )
    in_range_df = store.read(_READINGS_TABLE).filter(
        F.col(range_key).between(F.lit(bounds["low"]), F.lit(bounds["high"]))
    )
    existing_df = in_range_df.join(
        broadcast_if_small(appended_df.select(*keys)), list(keys), "left_semi"
    )
    return get_earliest_readings(appended_df.unionByName(existing_df), keys)
