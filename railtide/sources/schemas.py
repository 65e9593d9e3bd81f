"""Explicit schemas for the input tables. Schema inference is never used."""

# Journey features known before departure, and the label (the observed delay).
FLAGS = ("is_peak_hour", "is_cologne_bottleneck")
JOURNEY_COLUMNS = ("distance_km", "time_of_day", "day_of_week", *FLAGS)
LABEL = "delay_minutes"
NUMERIC_COLUMNS = (*JOURNEY_COLUMNS, LABEL)

OBSERVATION_SCHEMA = {
    "distance_km": "double",
    "time_of_day": "int",
    "day_of_week": "int",
    "is_peak_hour": "int",
    "is_cologne_bottleneck": "int",
    "delay_minutes": "double",
    "source": "string",
    "observed_at": "timestamp",
}
OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA)

TABLE_SCHEMAS = {
    "board_polls": {
        "poll_id": "bigint",
        "cycle_id": "bigint",
        "station_name": "string",
        "api": "string",
        "fetched_at": "timestamp",
        "landed_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "real_delays": {
        "id": "bigint",
        "station_id": "bigint",
        "distance_km": "decimal(6,2)",
        "time_of_day": "int",
        "day_of_week": "int",
        "is_peak_hour": "boolean",
        "is_cologne_bottleneck": "boolean",
        "delay_minutes": "decimal(6,2)",
        "source": "string",
        "api_timestamp": "timestamp",
        "created_at": "timestamp",
    },
    "stations": {
        "id": "bigint",
        "name": "string",
        "eva": "string",
        "ds100": "string",
        "latitude": "decimal(10,8)",
        "longitude": "decimal(11,8)",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "station_records": {
        "record_id": "bigint",
        "name": "string",
        "city": "string",
        "eva": "string",
        "ds100": "string",
        "latitude": "double",
        "longitude": "double",
        "listed_at": "timestamp",
    },
    "station_replies": {
        "reply_id": "bigint",
        "asked_name": "string",
        "api": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "name_fixes": {
        "fix_id": "bigint",
        "api_name": "string",
        "asked_name": "string",
        "correct_name": "string",
    },
    "route_distances": {
        "from_station": "string",
        "to_direction": "string",
        "distance_km": "double",
    },
    "zones": {
        "zone_name": "string",
        "latitude": "double",
        "longitude": "double",
        "population": "bigint",
    },
    "training_rows": {"row_id": "bigint", "batch_id": "bigint", **OBSERVATION_SCHEMA},
    "holdout_scores": {
        "sample_id": "bigint",
        "run_id": "bigint",
        "split_name": "string",
        "actual_minutes": "double",
        "xgb": "double",
        "rf": "double",
        "gaussian": "double",
    },
    "journey_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "station_name": "string",
        "distance_km": "double",
        "time_of_day": "int",
        "day_of_week": "int",
        "is_peak_hour": "boolean",
        "is_cologne_bottleneck": "boolean",
        "confidence_level": "double",
    },
    "work_files": {"path": "string", "modified_at": "timestamp", "content": "string"},
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
