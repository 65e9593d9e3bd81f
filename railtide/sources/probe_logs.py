"""Read the collectors' headerless reachability logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.clock import read_instant
from railtide.functions.text import is_blank, split_lines

_PATH_PATTERN = r"\Aprobes/([^/]+)/api_connection_log\.csv\z"
_LINE_PATTERN = r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?),(?:True|False)\z"


def read_probe_logs(work_files: DataFrame) -> DataFrame:
    """Parse probe logs into one row per log: ``collector``, ``bad_lines`` and ``probes``.

    ``probes`` contains the distinct ``(at, reachable)`` pairs sorted by timestamp, with failures first on ties.
    """
    logs = work_files.filter(
        F.col("path").startswith("probes/") & F.col("path").rlike(_PATH_PATTERN)
    )
    codes = F.transform(
        F.filter(split_lines("content"), lambda line: ~is_blank(line)), _encode_probe
    )
    encoded_logs = logs.select(
        F.regexp_extract("path", _PATH_PATTERN, 1).alias("collector"),
        codes.alias("codes"),
    )
    valid_codes = F.array_compact("codes")
    return encoded_logs.select(
        "collector",
        (F.size("codes") - F.size(valid_codes)).cast("long").alias("bad_lines"),
        F.transform(F.sort_array(F.array_distinct(valid_codes)), _decode_probe).alias(
            "probes"
        ),
    )


def _encode_probe(line: Column) -> Column:
    """Encode a probe as a sortable long, because ``array_distinct`` hashes numbers but compares structs pairwise."""
    timestamp = read_instant(F.regexp_extract(line, _LINE_PATTERN, 1))
    return F.unix_micros(timestamp) * 2 + line.endswith("True").cast("long")


def _decode_probe(code: Column) -> Column:
    timestamp = F.timestamp_micros(F.shiftright(code, 1))
    return F.struct(timestamp.alias("at"), (code.bitwiseAND(1) == 1).alias("reachable"))
