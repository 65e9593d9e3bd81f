"""Create a Spark session and share it between threads."""

from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs depend on. Reading an input table applies any that are not already set on the session.
REQUIRED_SETTINGS = {
    # Without this, a single duplicate key makes the entire JSON body fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Allow AQE to coalesce or split the partitions of cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has the statistics that timestamp filters need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs add no session artifacts, so generated classes can be compiled once and shared across sessions.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "railtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def apply_missing_settings(spark: SparkSession) -> None:
    """Apply any ``REQUIRED_SETTINGS`` that are not set on an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def submit(pool: Executor, spark: SparkSession, func: Callable, *args) -> Future:
    """Run ``func`` on a pool thread that inherits a copy of the caller's Spark job group and tags."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)
