"""Parse raw responses from the station lookup APIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once
from railtide.functions.payloads import (
    first_xml_element,
    parse_json_document,
    json_number,
    extract_json_path,
    json_string,
)
from railtide.sources.boards import PRIMARY_SERVICE, XML_SERVICE, is_http_ok

JSON_STATION_SCHEMA = "struct<id: variant, name: variant, location: struct<latitude: variant, longitude: variant>>"
XML_STATION_FIELDS = ("name", "eva", "ds100")

_REPLY_SCHEMA = {
    "name": "string",
    "api_id": "string",
    "eva": "string",
    "ds100": "string",
    "latitude": "double",
    "longitude": "double",
}


def parse_replies(replies: DataFrame) -> DataFrame:
    """Return successful responses that contain a station, with the first station in the ``replied`` struct."""
    body = F.col("body")
    json_station = evaluate_once(
        extract_json_path(parse_json_document(body), "[0]", JSON_STATION_SCHEMA),
        _parse_json_station,
    )
    xml_station = evaluate_once(
        first_xml_element(body, "station", XML_STATION_FIELDS), _parse_xml_station
    )
    station = F.when(F.col("api") == PRIMARY_SERVICE, json_station).when(
        F.col("api") == XML_SERVICE, xml_station
    )
    non_null_station = F.explode(F.array_compact(F.array(station))).alias("replied")
    return replies.filter(is_http_ok()).select(
        "reply_id", "asked_name", "api", "fetched_at", non_null_station
    )


def _parse_json_station(station: Column) -> Column:
    return _build_reply_struct(
        station,
        name=json_string(station["name"]),
        api_id=station["id"].try_cast("string"),
        latitude=json_number(station["location"]["latitude"]),
        longitude=json_number(station["location"]["longitude"]),
    )


def _parse_xml_station(station: Column) -> Column:
    return _build_reply_struct(
        station, **{name: station[name] for name in XML_STATION_FIELDS}
    )


def _build_reply_struct(station: Column, **values: Column) -> Column:
    """Normalize a station from either API to a common schema, filling missing fields with null."""
    fields = [
        values.get(name, F.lit(None).cast(data_type)).alias(name)
        for name, data_type in _REPLY_SCHEMA.items()
    ]
    return F.when(station.isNotNull(), F.struct(*fields))
