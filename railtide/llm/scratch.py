"""Materialise intermediate DataFrames in shared scratch storage."""

from pyspark.sql import DataFrame

from railtide.sources.workspace import new_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def persist_to_scratch(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage as Parquet and read it back, so that the data survives executor loss.

    Compared with a checkpoint, text takes half the space and reads benefit from column pruning. Upstream shuffle
    files are cleaned up immediately, so a job only needs local disk for one step at a time.
    """
    spark = df.sparkSession
    path = new_folder(spark, "scratch")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
