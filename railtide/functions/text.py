"""Strict parsers for values in log lines and CSV fields. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_lines(content: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(content, r"\r?\n")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or return null if it is empty or unmatched."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def read_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``Infinity`` and ``1d``."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z") & (F.abs(number) < float("inf")),
        number,
    )


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits in ``data_type``. Both ``1.0`` and ``1e1`` are rejected."""
    return text.try_cast(data_type)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing any enclosing double quotes.

    ``from_csv`` needs the number of fields in advance and does not expose the actual field count.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*),")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
