"""Tests for using one job's output folder as the next job's input."""

import pytest

from railtide.plans.departures.jobs import fused_collection, parse_departures
from railtide.plans.stations.jobs import (
    downloaded_station_lookup,
    station_download,
    station_lookup,
)
from railtide.plans.training_sets.jobs import training_set_collect
from railtide.plans.zones.jobs import network_build, zone_feature_build
from tests.support import assert_same_rows, collect_rows, write_tables


def test_zone_features_fall_back_to_saved_network_zone(spark, tmp_path, output):
    zones = [
        {
            "zone_name": "North",
            "latitude": 52.0,
            "longitude": 7.0,
            "population": 2_000_000,
        }
    ]
    records = [
        {"record_id": 1, "name": " north gate", "city": "elsewhere"},
        {"record_id": 2, "city": "North"},
    ]
    network_build(
        spark, write_tables(tmp_path, zones=zones, station_records=records), output
    )
    features_df = zone_feature_build(
        spark, {"zones": str(tmp_path / "zones.parquet")}, network=output
    )
    assert features_df.collect() == [
        (1, "North", " north gate", "North", 52.0, 7.0, 2.0)
    ]


def test_station_lookup_uses_saved_station_list(spark, tiny, output):
    station_download(spark, tiny, output)
    requests = {"journey_requests": f"{tiny}/journey_requests.parquet"}
    reused_df = downloaded_station_lookup(spark, requests, output)
    assert_same_rows(
        collect_rows(reused_df), collect_rows(downloaded_station_lookup(spark, tiny))
    )
    lookup_df = station_lookup(spark, requests | {"station_records": output})
    lookup_df = lookup_df.withColumnRenamed("record_id", "station_id")
    assert_same_rows(
        collect_rows(lookup_df), collect_rows(reused_df.select(*lookup_df.columns))
    )
