"""Externally owned tables that jobs only append to, stored in a database or in a folder used in place of one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railtide.sources.database import append_to_database, is_jdbc_url
from railtide.sources.schemas import TABLE_SCHEMAS
from railtide.sources.store import Store
from railtide.sources.tables import create_empty_table, read_if_present, read_table


@dataclass(frozen=True)
class Target:
    """An append-only sink for tables at a ``jdbc:`` URL or in an output folder."""

    spark: SparkSession
    location: str

    def create_absent(self, *names: str) -> None:
        """Create any missing tables. Raises without creating anything if the target is unreachable."""
        for name in [name for name in names if not self._has(name)]:
            self.append(name, create_empty_table(self.spark, name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents."""
        return read_table(self.spark, {name: self.location}, name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, selecting only its declared columns."""
        df = df.select(*TABLE_SCHEMAS[name])
        if is_jdbc_url(self.location):
            append_to_database(df, self.location, name)
        else:
            with Store(self.spark, self.location).update() as update:
                update.append(name, df)

    def _has(self, name: str) -> bool:
        if is_jdbc_url(self.location):
            return read_if_present(self.spark, {name: self.location}, name) is not None
        return name in Store(self.spark, self.location)
