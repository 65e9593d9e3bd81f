"""Locate input tables and read them with their declared schemas.

Every job takes ``tables``: either a folder that holds ``<name>.parquet`` for each table, or a mapping from
table names to locations. A location is one of

* a Parquet file or folder,
* a CSV file or glob pattern ending in ``.csv``,
* the output folder of another job that published a table of that name or a compatible fallback table,
* a ``jdbc:`` URL,
* for ``work_files``, a working folder containing ``raw/``, ``experiments/`` or ``probes/``.
"""

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.basics import typed_literal
from railtide.functions.clock import read_instant
from railtide.functions.text import read_number
from railtide.session import apply_missing_settings
from railtide.sources import files
from railtide.sources.database import is_jdbc_url, is_missing_table, read_database_table
from railtide.sources.revisions import STATION_REVISIONS
from railtide.sources.row_ids import with_row_ids
from railtide.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from railtide.sources.store import Store

Tables = str | Mapping[str, str]

log = logging.getLogger(__name__)

# Alternative column names used in CSV files and exports.
_COLUMN_ALIASES = {
    "observed_at": "timestamp",
    "listed_at": "timestamp",
    "row_id": "id",
    "record_id": "station_id",
}
# Outputs of other jobs that can be used as a fallback for an input table.
_FALLBACK_TABLES = {
    "station_records": ("network", "stations_live"),
    "training_rows": ("fused_observations", "observations"),
}


def resolve_table_locations(tables: Tables, **overrides: str | None) -> dict[str, str]:
    """Map table names to locations, applying any per-table overrides."""
    unknown_tables = overrides.keys() - TABLE_SCHEMAS.keys()
    if unknown_tables:
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
    defaults = (
        tables
        if isinstance(tables, Mapping)
        else {name: get_table_location(tables, name) for name in TABLE_SCHEMAS}
    )
    return {
        **defaults,
        **{name: location for name, location in overrides.items() if location},
    }


def get_table_location(tables: Tables, name: str) -> str:
    """Return a table's path or JDBC URL."""
    if not isinstance(tables, Mapping):
        return f"{str(tables).rstrip('/')}/{name}.parquet"
    if name not in tables:
        raise FileNotFoundError(f"no location was given for the table {name}")
    return str(tables[name])


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table from any supported source with exactly its declared columns and types."""
    apply_missing_settings(spark)
    location = get_table_location(tables, name)
    if is_jdbc_url(location):
        first_column, first_type = next(iter(TABLE_SCHEMAS[name].items()))
        id_column = first_column if first_type == "bigint" else None
        return _conform_to_schema(
            read_database_table(spark, location, name, id_column), name
        )
    if location.endswith(".csv"):
        return _conform_to_schema(
            spark.read.csv(location, header=True, escape='"', enforceSchema=False), name
        )
    if not location.endswith(".parquet"):
        store = Store(spark, location)
        if store.version:
            return _conform_to_schema(_read_published(store, name), name)
        if name == "work_files" and files.find_last_glob_match(
            spark, location + "/{raw,experiments,probes}"
        ):
            return files.read_working_folder(spark, location)
    return spark.read.schema(get_schema_ddl(name)).parquet(location)


def read_if_present(spark: SparkSession, tables: Tables, name: str) -> DataFrame | None:
    """Read a table, or return None if it is known not to exist. Raises if its database is unreachable."""
    try:
        return read_table(spark, tables, name)
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        if _is_missing_path(error) or is_missing_table(error):
            return None
        raise


def read_if_available(
    spark: SparkSession, tables: Tables, name: str
) -> DataFrame | None:
    """Read a table, or return None if it is missing or its database is unreachable. Only for jobs with a fallback."""
    try:
        return read_if_present(spark, tables, name)
    except (PySparkException, Py4JJavaError) as error:
        if not is_jdbc_url(get_table_location(tables, name)):
            raise
        log.warning("table %s is unavailable (%s)", name, type(error).__name__)
        return None


def read_or_empty(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it is unavailable."""
    df = read_if_available(spark, tables, name)
    return create_empty_table(spark, name) if df is None else df


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with a table's schema."""
    return create_small_table(spark, [], get_schema_ddl(name))


def read_current(store: Store, tables: Tables, name: str) -> DataFrame:
    """Read the latest version of a table that a job maintains, falling back to the input table on the first run."""
    return (
        _conform_to_schema(store.read(name), name)
        if name in store
        else read_table(store.spark, tables, name)
    )


def read_polls(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read ``board_polls`` with enough partitions to parse the response bodies in parallel."""
    return ensure_parallelism(read_table(spark, tables, "board_polls"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than cores, ahead of expensive per-row work.

    Raw response bodies compress so well that a single input split can take minutes to process. A large table
    already has enough splits and is returned unchanged, so its bodies are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= 2 * num_cores:
        # Spark splits a small input into about one partition per core, but only those with a row group are non-empty.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions <= num_cores / 2 else df


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as weights or coefficients."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def _is_missing_path(error: Exception) -> bool:
    if isinstance(error, AnalysisException):
        return error.getCondition() == "PATH_NOT_FOUND"
    return isinstance(error, FileNotFoundError)


def _read_published(store: Store, name: str) -> DataFrame:
    if name == "stations" and STATION_REVISIONS.name in store:
        return STATION_REVISIONS.read(store)
    output_name = next(
        (
            output
            for output in (name, *_FALLBACK_TABLES.get(name, ()))
            if output in store
        ),
        name,
    )
    df = store.read(output_name)
    return df.withColumn("city", F.col("zone_city")) if output_name == "network" else df


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    if table_name == "training_rows" and not {"row_id", "id"} & set(
        map(str.lower, df.columns)
    ):
        df = with_row_ids(df)
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}

    def conform_column(name: str, data_type: str) -> Column:
        source_name = name if name in source_types else _COLUMN_ALIASES.get(name)
        if source_name not in source_types:
            # A missing record_id is generated in input order.
            return (
                F.monotonically_increasing_id()
                if name == "record_id"
                else F.lit(None).cast(data_type)
            )
        if source_types[source_name] == "string" and data_type == "timestamp":
            return read_instant(F.col(source_name))
        if source_types[source_name] == "string" and data_type == "double":
            return read_number(F.col(source_name))
        return F.col(source_name).try_cast(data_type)

    return df.select(
        [
            conform_column(name, data_type).alias(name)
            for name, data_type in TABLE_SCHEMAS[table_name].items()
        ]
    )
