"""Read and write station and delay tables in a relational database through Spark's JDBC source."""

from pyspark.sql import DataFrame, SparkSession

CONNECTIONS = 16
INSERT_BATCH_SIZE = 10_000
# SQLSTATE codes that different databases return for a missing table.
_MISSING_TABLE_SQL_STATES = ("42704", "42P01", "42S02", "42S04", "42X05", "S0002")


def is_jdbc_url(location: str) -> bool:
    """Return whether a location is a JDBC URL."""
    return location.startswith("jdbc:")


def is_missing_table(error: Exception) -> bool:
    """Return whether the error was caused by the database reporting that a table does not exist."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _MISSING_TABLE_SQL_STATES
        ):
            return True
        cause = cause.getCause()
    return False


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str | None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Read a JDBC table, range-partitioned across parallel connections if a numeric ``id_column`` is given."""
    if id_column is not None:
        bounds_query = f"(SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {table}) id_range"
        min_id, max_id = spark.read.jdbc(url, bounds_query).first()
        if min_id is not None:
            return spark.read.jdbc(
                url, table, id_column, min_id, max_id + 1, connections
            )
    return spark.read.jdbc(url, table)


def append_to_database(
    df: DataFrame, url: str, table: str, connections: int = CONNECTIONS
) -> None:
    """Insert rows in batches. A retried task inserts its rows again, so the table needs a primary key."""
    writer = df.write.options(numPartitions=connections, batchsize=INSERT_BATCH_SIZE)
    writer.jdbc(url, table, mode="append")
