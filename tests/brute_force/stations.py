"""Reference implementations of station lists, sequential upserts and identity groups."""

from xml.etree import ElementTree

from tests.brute_force.polls import parse_body

_STATION_LIST_COLUMNS = (
    "name",
    "api_id",
    "eva",
    "ds100",
    "latitude",
    "longitude",
    "original_name",
    "correction_reason",
)


def station_download(tables):
    fixes = sorted(
        tables["name_fixes"],
        key=lambda fix: (fix["asked_name"] is not None, fix["fix_id"]),
    )
    for station in tables["stations"]:
        requested_name = station["name"]
        api_result = _latest(tables, requested_name, "v6") or _latest(
            tables, requested_name, "iris"
        )
        row = dict.fromkeys(_STATION_LIST_COLUMNS) | (
            api_result
            or {"source": "local", "name": requested_name, "eva": station["eva"]}
        )
        row.pop("reply_id", None)
        name = row["name"]
        rule = next(
            (
                fix
                for fix in fixes
                if api_result
                and name is not None
                and _fix_applies(fix, requested_name, name)
            ),
            None,
        )
        if rule:
            reason = f"API returned {name} for {requested_name}"
            row |= {
                "name": rule["correct_name"],
                "original_name": name,
                "correction_reason": reason,
            }
        yield row | {"station_id": station["id"], "corrected": rule is not None}


def downloaded_station_lookup(tables):
    columns = (
        "station_id",
        "source",
        "api_id",
        "eva",
        "ds100",
        "latitude",
        "longitude",
        "corrected",
    )
    stations = sorted(station_download(tables), key=lambda row: -row["station_id"])
    first_station_by_name = {
        row["name"]: row for row in stations if row["name"] is not None
    }
    for request_id, name in {
        (row["request_id"], row["station_name"]) for row in tables["journey_requests"]
    }:
        station_fields = {
            column: first_station_by_name.get(name, {}).get(column)
            for column in columns
        }
        yield {
            "request_id": request_id,
            "station_name": name,
            "found": name in first_station_by_name,
        } | station_fields


def station_info(tables):
    for station in tables["stations"]:
        fallback = {name: station[name] for name in ("name", "eva", "ds100")} | {
            "source": "local",
            "reply_id": None,
        }
        yield {"station_id": station["id"]} | (
            _latest(tables, station["name"], "iris") or fallback
        )


def replay_records(tables) -> tuple[list[dict], list[dict]]:
    """Upsert the records in order and return each record's outcome and the final stations, oldest first."""
    stations = [
        dict(station)
        for station in sorted(tables["stations"], key=lambda station: station["id"])
    ]
    report = []
    for record in sorted(tables["station_records"], key=_listing_sort_key):
        outcome, station = (
            _upsert_record(record, stations) if _is_valid(record) else ("invalid", {})
        )
        state_after = {"station_name": station.get("name")} | {
            f"{key}_after": station.get(key) for key in ("eva", "ds100")
        }
        report.append(
            {"record_id": record["record_id"], "outcome": outcome} | state_after
        )
    return report, stations


def station_upsert_replay(tables):
    return replay_records(tables)[0]


def station_identity_groups(tables):
    unvisited = sorted(
        tables["station_records"], key=lambda record: record["record_id"]
    )
    while unvisited:
        group = [unvisited.pop(0)]
        for member in group:
            neighbors = [
                other
                for other in unvisited
                if _has_same_value(member, other, "name")
                or _has_same_value(member, other, "eva")
            ]
            unvisited = [other for other in unvisited if other not in neighbors]
            group += neighbors
        counts = {
            f"{key}_count": len({member[key] for member in group} - {None})
            for key in ("name", "eva")
        }
        counts["group_size"] = len(group)
        for member in group:
            yield {
                "record_id": member["record_id"],
                "group_id": group[0]["record_id"],
            } | counts


def _latest(tables, requested_name: str, api: str) -> dict | None:
    replies = [
        reply
        for reply in tables["station_replies"]
        if (reply["asked_name"], reply["api"]) == (requested_name, api)
    ]
    for reply in sorted(
        replies,
        key=lambda reply: (reply["fetched_at"], reply["reply_id"]),
        reverse=True,
    ):
        document = parse_body(reply)
        provenance = {"source": api, "reply_id": reply["reply_id"]}
        if isinstance(document, list) and document:
            first = document[0]
            return (
                provenance
                | {"name": first.get("name"), "api_id": first.get("id")}
                | first.get("location", {})
            )
        if (
            isinstance(document, ElementTree.Element)
            and (first := document.find(".//station")) is not None
        ):
            return provenance | {
                name: first.get(name) for name in ("name", "eva", "ds100")
            }
    return None


def _fix_applies(fix: dict, requested_name: str, name: str) -> bool:
    if fix["asked_name"] is None:
        return fix["api_name"] == name
    return fix["asked_name"] == requested_name and fix["api_name"] in name


def _listing_sort_key(record: dict) -> tuple:
    return (
        record["listed_at"].timestamp() if record["listed_at"] else float("-inf")
    ), record["record_id"]


def _is_valid(record: dict) -> bool:
    lengths_valid = all(
        len(record[name] or "") <= max_length
        for name, max_length in (("name", 100), ("eva", 10), ("ds100", 5))
    )
    coordinates_in_range = (
        abs(record["latitude"] or 0) < 100 and abs(record["longitude"] or 0) < 1000
    )
    return record["name"] is not None and lengths_valid and coordinates_in_range


def _has_same_value(a: dict, b: dict, key: str) -> bool:
    return a.get(key) is not None and a.get(key) == b.get(key)


def _upsert_record(record: dict, stations: list[dict]) -> tuple[str, dict]:
    non_null_fields = {
        name: record[name]
        for name in ("eva", "ds100", "latitude", "longitude")
        if record[name] is not None
    }
    matches = [
        station
        for station in stations
        if _has_same_value(record, station, "name")
        or _has_same_value(record, station, "eva")
    ]
    if not matches:
        stations.append({"name": record["name"]} | non_null_fields)
        return "inserted", stations[-1]
    if any(_has_same_value(record, other, "eva") for other in matches[1:]):
        return "conflict", matches[0]
    matches[0].update(non_null_fields)
    return "updated", matches[0]
