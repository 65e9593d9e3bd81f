"""Keyed merge-on-read tables that a stream updates by appending only the rows changed in each micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.skew import last_per_key
from railtide.sources.store import Store, Update


@dataclass(frozen=True)
class RevisionTable:
    """An output table where each key's highest ``revision`` is current, unless it is a tombstone (``withdrawn``).

    Superseded rows are removed when their directories are compacted.
    """

    name: str
    key: Sequence[str]

    def revise(
        self, upserts: DataFrame, update: Update, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert rows (at most one per key) and write tombstones for ``withdrawn`` keys that are not in ``upserts``."""
        changes = upserts.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            deleted_keys = withdrawn.select(*self.key).join(
                upserts, list(self.key), "left_anti"
            )
            changes = changes.unionByName(
                deleted_keys.withColumn("withdrawn", F.lit(True)),
                allowMissingColumns=True,
            )
        update.append(
            self.name,
            changes.withColumn("revision", F.lit(update.version)),
            condense=self._latest,
        )

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to the file scan."""
        return (
            self._latest(store.read(self.name))
            .filter("NOT withdrawn")
            .drop("withdrawn", "revision")
        )

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return last_per_key(revisions, self.key, ["revision"])


# The station table maintained by a stream. Other jobs can use it as their ``stations`` input.
STATION_REVISIONS = RevisionTable("station_revisions", ["name"])
