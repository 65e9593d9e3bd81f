"""Parse raw responses from the departure APIs: JSON departure lists and XML timetables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import floor_double, evaluate_once
from railtide.functions.payloads import (
    first_xml_element,
    is_json_container,
    is_well_formed_xml,
    parse_json_document,
    json_integer,
    json_number,
    extract_json_path,
    is_json_present,
    json_string,
)
from railtide.functions.text import read_integer

XML_SERVICE = "iris"
PRIMARY_SERVICE = "v6"
BACKUP_SERVICE = "vbb"

TOO_MANY_REQUESTS = 429


class EntryField(NamedTuple):
    """A typed field of a departure entry: its source JSON keys and the function that parses it."""

    keys: Sequence[str]
    read: Callable[[Column], Column]


def _parse_delay_minutes(entry: Column) -> Column:
    """Return minutes from ``delay`` (seconds), else ``delayInMinutes``, else 0; null if the value is non-numeric."""
    return (
        F.when(
            is_json_present(entry["delay"]),
            evaluate_once(json_number(entry["delay"]) / 60, floor_double),
        )
        .when(
            is_json_present(entry["delayInMinutes"]),
            json_number(entry["delayInMinutes"]),
        )
        .otherwise(0.0)
    )


ENTRY_FIELDS = {
    "trip_id": EntryField(["tripId"], lambda entry: json_string(entry["tripId"])),
    "line_name": EntryField(["line"], lambda entry: json_string(entry["line"]["name"])),
    "direction": EntryField(
        ["direction"], lambda entry: json_string(entry["direction"])
    ),
    "when_text": EntryField(["when"], lambda entry: json_string(entry["when"])),
    "when_of_any_type": EntryField(
        ["when"], lambda entry: entry["when"].try_cast("string")
    ),
    "delay_seconds": EntryField(["delay"], lambda entry: json_integer(entry["delay"])),
    "delay_in_minutes": EntryField(
        ["delayInMinutes"], lambda entry: json_integer(entry["delayInMinutes"])
    ),
    "minutes_late": EntryField(["delay", "delayInMinutes"], _parse_delay_minutes),
}
_NESTED_KEYS = {"line": "struct<name: variant>"}


def is_http_ok() -> Column:
    """Return whether the HTTP status is 200; false rather than null if there was no response."""
    return F.col("http_status").eqNullSafe(200)


def is_rate_limited() -> Column:
    """Return whether the XML or primary API rate-limited the request, which does not count as a failure."""
    return F.col("http_status").eqNullSafe(TOO_MANY_REQUESTS) & F.col("api").isin(
        XML_SERVICE, PRIMARY_SERVICE
    )


def read_boards(polls: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the body of each successful JSON poll into ``entries`` containing only the requested fields.

    ``entries`` is null if the body has no departure list. For malformed JSON, ``readable`` is false and ``body``
    retains the raw text; all other bodies are set to null here, before any shuffle.
    """

    def parse_entry(entry: Column) -> Column:
        return F.when(
            entry.isNotNull(),
            F.struct(*(ENTRY_FIELDS[name].read(entry).alias(name) for name in fields)),
        )

    def parse_board(document: Column) -> Column:
        entries = F.transform(
            _extract_from_departure_list(
                document, "", _build_departure_list_schema(fields)
            ),
            parse_entry,
        )
        return F.struct(
            document.isNotNull().alias("readable"), entries.alias("entries")
        )

    # Use a generator: downstream filters would be pushed through a projection and re-parse each body.
    parsed = F.inline(
        F.transform(F.array(parse_json_document(F.col("body"))), parse_board)
    )
    successful_polls = polls.filter(is_http_ok() & (F.col("api") != XML_SERVICE))
    return successful_polls.select("*", parsed).withColumn(
        "body", F.when(~F.col("readable"), F.col("body"))
    )


def find_malformed_bodies(boards: DataFrame) -> DataFrame:
    """Return the distinct polls with a malformed or empty body, each with a ``reason``."""
    reason = F.when(F.col("body").rlike(r"\S"), "body_malformed").otherwise(
        "body_empty"
    )
    malformed = boards.filter(~F.col("readable"))
    return malformed.select(
        "poll_id", "station_name", "body", reason.alias("reason")
    ).distinct()


def has_departures(body: Column) -> Column:
    """Return whether a JSON body is well-formed and contains a non-empty departure list."""
    return evaluate_once(
        parse_json_document(body),
        lambda document: _extract_from_departure_list(document, "[0]").isNotNull(),
    )


def is_well_formed(api: Column, body: Column) -> Column:
    """Return whether a body is a well-formed document in its API's format, with or without departures."""
    return F.when(api == XML_SERVICE, is_well_formed_xml(body)).otherwise(
        is_json_container(body)
    )


def first_delay_seconds(api: Column, body: Column) -> Column:
    """Return the delay in seconds of the first train on a board, or null if it is missing or not an integer."""
    arrival = first_xml_element(body, "ar", ["tl"], having="tl")
    xml_delay = evaluate_once(arrival["tl"], lambda text: read_integer(text, "bigint"))
    json_delay = evaluate_once(
        parse_json_document(body),
        lambda document: json_integer(
            _extract_from_departure_list(document, "[0].delay")
        ),
    )
    return F.when(api == XML_SERVICE, xml_delay).otherwise(json_delay)


def _build_departure_list_schema(fields: Sequence[str]) -> str:
    """Build a departure list schema containing only the JSON keys required by ``fields``.

    Leaf fields are variants so that a type mismatch does not invalidate the enclosing entry or list. Entries
    that are not objects are parsed as null.
    """
    key_types = {
        key: _NESTED_KEYS.get(key, "variant")
        for name in fields
        for key in ENTRY_FIELDS[name].keys
    }
    return (
        "array<struct<"
        + ", ".join(f"`{key}`: {data_type}" for key, data_type in key_types.items())
        + ">>"
    )


def _extract_from_departure_list(
    document: Column, path: str, data_type: str = "variant"
) -> Column:
    """Extract ``path`` from a departure list that is a top-level array or wrapped as ``{"departures": [...]}``."""
    return F.coalesce(
        extract_json_path(document, f".departures{path}", data_type),
        extract_json_path(document, path, data_type),
    )
