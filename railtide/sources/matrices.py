"""Read a labelled square matrix from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.basics import typed_literal
from railtide.functions.text import read_number
from railtide.sources.files import READ_OPTIONS


def read_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Read and unpivot a matrix to one row per cell: ``zone1`` (first column), ``zone2`` (header), ``strength``."""
    wide_df = spark.read.options(**READ_OPTIONS["csv"]).csv(location)
    labels = wide_df.columns[1:]
    # Labels may contain dots or backticks, so rename the columns by position.
    cell_columns = [f"cell_{index}" for index in range(len(labels))]
    cell_map = F.map_from_arrays(
        typed_literal(labels, "array<string>"),
        F.array(*cell_columns).cast("array<string>"),
    )
    long_df = wide_df.toDF("zone1", *cell_columns).select(
        "zone1", F.explode(cell_map).alias("zone2", "strength")
    )
    return long_df.withColumn("strength", read_number(F.col("strength")))
