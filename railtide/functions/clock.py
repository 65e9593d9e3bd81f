"""UTC date and time expressions, and timestamp string parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

_ISO_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_ISO_DATE_TIME = (
    r"\A(?:\d{4}-\d\d-\d\d|\d{8})[Tt ]"
    r"(?:[01]\d|2[0-3])(?:(:?)[0-5]\d(?:\1[0-5]\d(?:[.,]\d+)?)?)?"
    rf"{_ISO_OFFSET}?\z"
)
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round the timestamp down to a multiple of the period."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour in UTC (0-23)."""
    return F.pmod(periods_since_epoch(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the timestamp's weekday in UTC (Monday = 0)."""
    return F.weekday(utc_date(timestamp))


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the timestamp as ``HH:MM`` in UTC."""
    minute = F.pmod(periods_since_epoch(timestamp, MINUTE), F.lit(60))
    return F.format_string("%02d:%02d", utc_hour(timestamp), minute)


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether the time elapsed from ``start`` to ``end`` is strictly less than ``seconds``."""
    return F.unix_micros(end) - F.unix_micros(start) < seconds * 1_000_000


def parse_local_hour(text: Column) -> Column:
    """Extract the local hour from an ISO 8601 datetime string, or return null if it is invalid.

    The offset is intentionally ignored because peak hours are defined in the station's local time.
    """
    has_hyphens = text.substr(5, 1) == "-"
    hyphenated = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    day = F.when(has_hyphens, text.substr(1, 10)).otherwise(hyphenated).try_cast("date")
    hour = (
        F.when(has_hyphens, text.substr(12, 2))
        .otherwise(text.substr(10, 2))
        .try_cast("int")
    )
    return F.when(text.rlike(_ISO_DATE_TIME) & day.isNotNull(), hour)


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    with_offset = F.when(
        text.rlike(rf"{_ISO_INSTANT}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_ISO_INSTANT}{_ISO_OFFSET}\z"), text)
    return with_offset.try_cast("timestamp_ltz")
