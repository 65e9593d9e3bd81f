"""Transformations for loading parsed departures into the station and delay tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.constraints import (
    MAX_LENGTH,
    to_storage_columns,
    violated_rules,
    observation_rules,
)
from railtide.operators.ordering import get_max_id, with_global_row_number
from railtide.sources.schemas import NUMERIC_COLUMNS, TABLE_SCHEMAS

# Ingest schemas: the base table columns plus lineage columns.
STATIONS_SCHEMA = {**TABLE_SCHEMAS["stations"], "added_by_ingest": "boolean"}
DELAYS_SCHEMA = {**TABLE_SCHEMAS["real_delays"], "poll_id": "bigint", "position": "int"}


def conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in schema.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols).select(*schema)


def validate_storage_constraints(parsed: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on entries that parsed successfully but violate table constraints."""
    rules = {
        **observation_rules(),
        "name_length": F.length("station_name") > MAX_LENGTH["name"],
    }
    return parsed.withColumn(
        "reason", F.coalesce("reason", F.nullif(violated_rules(rules), F.lit("")))
    )


def build_new_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Build station rows with new ids for observed names that are missing from the station table."""
    new_names = (
        observations.select(F.col("station_name").alias("name"))
        .distinct()
        .join(stations, "name", "left_anti")
    )
    generated_cols = {
        "id": F.col("position") + get_max_id(stations),
        "created_at": F.current_timestamp(),
        "updated_at": F.current_timestamp(),
        "added_by_ingest": F.lit(True),
    }
    return conform_to_schema(
        with_global_row_number(new_names, ["name"]).withColumns(generated_cols),
        STATIONS_SCHEMA,
    )


def to_delay_rows(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert observations that already have an ``id`` to delay table rows."""
    station_lookup = stations.select(
        F.col("name").alias("station_name"), F.col("id").alias("station_id")
    )
    delays = observations.join(station_lookup, "station_name").select(
        "id",
        "station_id",
        *to_storage_columns(),
        F.current_timestamp().alias("created_at"),
        "poll_id",
        "position"
    )
    return conform_to_schema(delays, DELAYS_SCHEMA)


def get_ingested_entries(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Return delay rows ingested from boards. ``stored_station_id`` is null for stations added by the ingest."""
    station_lookup = stations.select(
        F.col("id").alias("station_id"),
        F.col("name").alias("station_name"),
        F.when(F.col("added_by_ingest").isNull(), F.col("id")).alias(
            "stored_station_id"
        ),
    )
    return (
        delays.filter(F.col("poll_id").isNotNull())
        .join(station_lookup, "station_id")
        .select(
            "poll_id",
            "position",
            "station_name",
            "stored_station_id",
            *NUMERIC_COLUMNS,
            "source",
            "api_timestamp"
        )
    )
