"""Bounded-size sampling for fitting models and indexes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Oversampling margin in standard deviations; keeps the probability of an undersized sample below 1e-14.
_MARGIN = 8


def bounded_sample(
    df: DataFrame, size: int, seed: int, *key_cols: Column | str
) -> DataFrame:
    """Return the ``size`` rows with the lowest seeded key hash, or all rows if there are fewer. Scans ``df`` twice.

    A plain sort and limit would send ``size`` rows from every partition to one task. Hashes are uniform, so rows that
    hash too high to be selected are filtered out before the shuffle. Rows with equal keys pass or fail the filter
    together, so the sample can be smaller when there are many duplicate keys.
    """
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    fraction = (math.sqrt(size) + _MARGIN) ** 2 / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
