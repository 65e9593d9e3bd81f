"""Test helpers for building input tables and comparing results."""

import csv
import io
import json
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railtide.sources import files
from railtide.sources.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, 8, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}

# Exercise large-scale code paths on small inputs: groups exceed the per-task row limit,
# and partition coalescing and automatic broadcast joins are disabled.
LARGE_SCALE_CONF = {
    "spark.railtide.maxRowsPerTask": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema, filling missing columns with null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


class LazyTables(dict):
    """Mapping of table name to a list of row dicts, loaded from a folder's Parquet files on first access."""

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder

    def __missing__(self, name: str) -> list[dict]:
        self[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self[name]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_cols: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def group_rows(rows, *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both lists contain the same rows, ignoring order and comparing floats within the tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_publishing():
    """Simulate a job failure after all output files are written but before the commit makes them visible."""
    with patch.object(
        files, "create_text", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_files(folder: str) -> list[list[list[str]]]:
    """Return the parsed rows of each CSV file in a folder, ordered by file name."""
    return [
        list(csv.reader(io.StringIO(path.read_text())))
        for path in sorted(Path(folder).glob("*.csv"))
    ]


def make_poll(poll_id: int, body: str | list, **overrides) -> dict:
    """Build a successful poll record. A list body is treated as board entries and serialized to JSON."""
    defaults = {
        "cycle_id": 1,
        "station_name": "A",
        "api": "v6",
        "http_status": 200,
        "landed_at": at(poll_id),
    }
    body_text = body if isinstance(body, str) else json.dumps(body)
    return (
        defaults
        | {"poll_id": poll_id, "fetched_at": at(poll_id), "body": body_text}
        | overrides
    )


def _sort_key(row: dict) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return 1, float(f"{value:.8g}")
        return (0, 0) if value is None else (1, value)

    return [to_sortable(row[name]) for name in sorted(row)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
