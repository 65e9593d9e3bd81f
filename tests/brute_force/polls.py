"""Reference implementations of readings, fusion and the circuit breaker, using the stdlib JSON and XML parsers."""

import json
from datetime import UTC, datetime
from itertools import combinations
from statistics import fmean
from xml.etree import ElementTree

from tests.support import group_rows

WEIGHTS = {"iris": 0.7, "v6": 0.2}


def parse_body(response: dict):
    """Parse a response body as XML or JSON. Return None for a non-200 status or a missing or malformed body."""
    if response["http_status"] != 200 or response["body"] is None:
        return None
    try:
        return (
            ElementTree.fromstring(response["body"])
            if response["api"] == "iris"
            else json.loads(response["body"])
        )
    except (ElementTree.ParseError, ValueError):
        return None


def get_sorted_polls(tables) -> list[dict]:
    polls_by_id = {poll["poll_id"]: poll for poll in tables["board_polls"]}
    return sorted(
        polls_by_id.values(), key=lambda poll: (poll["fetched_at"], poll["poll_id"])
    )


def first_readings(tables):
    columns = (
        "cycle_id",
        "station_name",
        "api",
        "poll_id",
        "fetched_at",
        "reading_minutes",
    )
    return [
        {name: reading[name] for name in columns}
        for reading in _get_earliest_readings(tables, "cycle_id")
    ]


def fused_collection(tables):
    for (cycle, station), readings in group_rows(
        first_readings(tables), "cycle_id", "station_name"
    ).items():
        latest = max(reading["fetched_at"] for reading in readings)
        yield {
            "cycle_id": cycle,
            "station_name": station,
            "readings": len(readings),
            "distance_km": 50.0,
            "time_of_day": latest.hour,
            "day_of_week": latest.weekday(),
            "is_peak_hour": int(latest.hour in (7, 8, 9, 16, 17, 18)),
            "is_cologne_bottleneck": 0,
            "delay_minutes": _compute_fused_delay(readings),
            "source": "real_fused",
            "observed_at": latest,
        }


def period_fusion(tables):
    for (station, start), readings in group_rows(
        _get_earliest_readings(tables, "period"), "station_name", "period"
    ).items():
        yield {
            "station_name": station,
            "period_start": start,
            "readings": len(readings),
            "fused_delay": _compute_fused_delay(readings),
        }


def stream_window_fusion(tables):
    return period_fusion(tables)


def api_reading_agreement(tables):
    comparisons = [
        {
            "key": (station, a["api"], b["api"]),
            "difference": a["reading_minutes"] - b["reading_minutes"],
        }
        for (_, station), readings in group_rows(
            first_readings(tables), "cycle_id", "station_name"
        ).items()
        for a, b in combinations(
            sorted(readings, key=lambda reading: reading["api"]), 2
        )
    ]
    for (key,), rows in group_rows(comparisons, "key").items():
        differences = [row["difference"] for row in rows]
        yield dict(zip(("station_name", "api_a", "api_b"), key)) | {
            "comparisons": len(rows),
            "mean_difference": fmean(differences),
            "mean_abs_difference": fmean(map(abs, differences)),
            "max_abs_difference": max(map(abs, differences)),
            "within_one_share": fmean(
                abs(difference) <= 1 for difference in differences
            ),
        }


def api_circuit_breaker(tables):
    for (cycle, api), polls in group_rows(
        get_sorted_polls(tables), "cycle_id", "api"
    ).items():
        failures = 0
        for poll in polls:
            outcome = "failed"
            if isinstance(parse_body(poll), ElementTree.Element | list | dict):
                outcome = "ok"
            elif poll["http_status"] == 429 and api in ("iris", "v6"):
                outcome = "limited"
            skipped = failures == 3
            if not skipped:
                failures = {"ok": 0, "limited": failures, "failed": failures + 1}[
                    outcome
                ]
            key_fields = {"poll_id": poll["poll_id"], "cycle_id": cycle, "api": api}
            yield key_fields | {
                "outcome": outcome,
                "failures": failures,
                "skipped": skipped,
            }


def _parse_delay_seconds(poll: dict) -> int | None:
    document = parse_body(poll)
    if isinstance(document, ElementTree.Element):
        raw_delays = [
            arrival.get("tl")
            for arrival in document.iterfind(".//ar")
            if arrival.get("tl")
        ]
        return (
            int(raw_delays[0])
            if raw_delays and raw_delays[0].removeprefix("-").isdigit()
            else None
        )
    entries = document.get("departures") if isinstance(document, dict) else document
    if (
        isinstance(entries, list)
        and entries
        and isinstance(entries[0], dict)
        and type(entries[0].get("delay")) is int
    ):
        return entries[0]["delay"]
    return None


def _get_earliest_readings(tables, scope: str) -> list[dict]:
    readings = [
        poll
        | {
            "reading_minutes": seconds // 60,
            "period": _period_start(poll["fetched_at"]),
        }
        for poll in get_sorted_polls(tables)
        if (seconds := _parse_delay_seconds(poll)) is not None
    ]
    return [
        rows[0] for rows in group_rows(readings, scope, "station_name", "api").values()
    ]


def _period_start(event_time: datetime) -> datetime:
    return datetime.fromtimestamp(int(event_time.timestamp()) // 120 * 120, UTC)


def _compute_fused_delay(readings: list[dict]) -> float:
    weights = [WEIGHTS.get(reading["api"], 0.1) for reading in readings]
    return round(
        fmean([reading["reading_minutes"] for reading in readings], weights), 12
    )
