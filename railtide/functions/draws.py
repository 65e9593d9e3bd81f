"""Deterministic random draws derived from a seed and a row key.

Unlike ``rand(seed)``, these draws do not depend on partitioning, so they are reproducible across task retries,
clusters and input orderings.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class RandomDraws:
    """Generator of independent per-row random draws, each identified by name."""

    def __init__(self, seed: int, *key: Column | str):
        self._identity = (F.lit(seed).cast("long"), *key)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), *self._identity), 11)
        return low + bits * ((high - low) / 2.0**53)

    def integer(self, name: str, upper_bound: int) -> Column:
        """Sample an integer uniformly from ``[0, upper_bound)``."""
        return self.uniform(name, high=upper_bound).cast("int")

    def chance(self, name: str, probability: float) -> Column:
        """Sample a Bernoulli variable that is true with the given probability."""
        return self.uniform(name) < probability

    def exponential(self, name: str, mean: float) -> Column:
        """Sample from an exponential distribution with the given mean, using the inverse CDF."""
        return -mean * F.log1p(-self.uniform(name))

    def normal(self, name: str, stddev: float) -> Column:
        """Sample from a zero-mean normal distribution, using the Box-Muller transform."""
        radius = F.sqrt(self.exponential(f"{name} radius", 2.0))
        return stddev * radius * F.cos(self.uniform(f"{name} angle", high=2 * math.pi))
