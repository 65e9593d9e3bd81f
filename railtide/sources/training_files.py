"""Read the collectors' observation CSV files, handling schema drift in their headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once
from railtide.functions.clock import read_instant
from railtide.functions.text import (
    split_csv_fields,
    is_blank,
    split_lines,
    read_integer,
    read_number,
)
from railtide.sources.schemas import OBSERVATION_SCHEMA

# Lines from files above this size are rebalanced across tasks before parsing.
LONG_FILE_BYTES = 4_000_000

_HEADER_ALIASES = {"observed_at": "timestamp"}
_PARSERS = {
    "double": read_number,
    "int": read_integer,
    "timestamp": read_instant,
    "string": lambda text: text,
}


def filter_training_files(work_files_df: DataFrame) -> DataFrame:
    """The working folder's ``raw/training_data_*.csv`` files."""
    path = F.col("path")
    return work_files_df.filter(
        path.startswith("raw/training_data_") & path.rlike(r"\Araw/[^/]*\.csv\z")
    )


def read_training_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-blank data line into a row with ``path``, the observation columns, ``reason`` and ``line``.

    Fields are mapped to columns using each file's own header. ``reason`` is null for a valid line; otherwise it
    holds the rejection reason, and ``line`` holds the raw text.
    """
    is_large = F.octet_length("content") > LONG_FILE_BYTES
    lines_df = _explode_data_lines(files_df.filter(~is_large)).unionByName(
        _explode_data_lines(files_df.filter(is_large)).hint("rebalance")
    )
    raw_fields = evaluate_once(split_csv_fields(F.col("line")), _map_fields_to_columns)
    parsed_fields = [
        _PARSERS[data_type](F.col("text")[name]).alias(name)
        for name, data_type in OBSERVATION_SCHEMA.items()
    ]
    # Use generators: downstream filters would be pushed through a plain projection and parse each field again.
    parsed_df = lines_df.withColumn("text", F.explode(F.array(raw_fields))).select(
        "*", F.inline(F.array(F.struct(*parsed_fields)))
    )

    parse_failures = {
        name: F.col("text")[name].isNotNull() & F.col(name).isNull()
        for name in OBSERVATION_SCHEMA
    }
    reason = F.coalesce(
        F.when(~F.col("text.fits_header"), "field_count"),
        *(
            F.when(parse_failed, f"unreadable_{name}")
            for name, parse_failed in parse_failures.items()
        ),
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return parsed_df.withColumn("reason", reason).select(
        "path", *OBSERVATION_SCHEMA, "reason", rejected_line
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    header = split_csv_fields(F.regexp_extract("content", "\\A\ufeff?([^\r\n]*)", 1))
    data_lines = F.filter(
        split_lines("content"), lambda line, index: (index > 0) & ~is_blank(line)
    )
    with_layout_df = files_df.withColumn("layout", evaluate_once(header, _parse_header))
    return with_layout_df.select("path", "layout", F.explode(data_lines).alias("line"))


def _parse_header(header: Column) -> Column:
    """Return a struct of the header's field count and each observation column's index (-1 if missing)."""
    indexes = [
        (F.array_position(header, _HEADER_ALIASES.get(name, name)) - 1)
        .cast("int")
        .alias(name)
        for name in OBSERVATION_SCHEMA
    ]
    return F.struct(F.size(header).alias("width"), *indexes)


def _map_fields_to_columns(fields: Column) -> Column:
    """Map a line's fields to a struct keyed by column name. Empty or missing fields become null."""
    raw_fields = [
        F.nullif(F.get(fields, F.col("layout")[name]), F.lit("")).alias(name)
        for name in OBSERVATION_SCHEMA
    ]
    return F.struct(
        (F.size(fields) == F.col("layout.width")).alias("fits_header"), *raw_fields
    )
