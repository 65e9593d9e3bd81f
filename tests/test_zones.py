"""Tests for zone job outputs and edge cases."""

from decimal import Decimal

import pytest

from railtide.plans.zones import jobs
from railtide.sources.store import Store
from tests.support import (
    LazyTables,
    at,
    collect_by_key,
    read_csv_files,
    collect_rows,
    write_tables,
)

ZONES = [
    {
        "zone_name": "St. Anna, Nord",
        "latitude": 48.0,
        "longitude": 11.0,
        "population": 500_000,
    },
    {
        "zone_name": "Über`see",
        "latitude": 48.1,
        "longitude": 11.0,
        "population": 2_000_000,
    },
    {"zone_name": "007", "latitude": -48.0, "longitude": -169.0, "population": 1},
]


def test_each_zone_gets_placeholder_station_without_station_records(
    spark, tmp_path, output
):
    network = collect_by_key(
        jobs.network_build(spark, write_tables(tmp_path, zones=ZONES), output),
        "zone_city",
    )
    assert {
        (row["name"], row["latitude"], row["longitude"]) for row in network.values()
    } == {(zone["zone_name"] + " Hbf", 0, 0) for zone in ZONES}
    jobs.network_build(
        spark,
        write_tables(tmp_path, station_records=[{"record_id": 1, "name": "ÜBER`SEE"}]),
        output,
    )
    assert read_csv_files(Store(spark, output).location("network"))[0][1:] == [
        ["Über`see", "1", "ÜBER`SEE", "", "", "", ""]
    ]


def test_wide_feature_table_matches_long_format_influences(spark, awkward, output):
    long_features = collect_by_key(
        jobs.zone_feature_build(spark, awkward, output), "record_id", "zone_name"
    )
    wide_features = collect_by_key(
        Store(spark, output).read("zone_features"), "record_id"
    )
    assert all(
        wide_features[record_id][zone] == pytest.approx(row["influence"])
        for (record_id, zone), row in long_features.items()
    )

    rejected_records = collect_by_key(
        Store(spark, output).read("unplaced_records"), "record_id"
    )
    assert {row["reason"] for row in rejected_records.values()} == {
        "no_position",
        "position_out_of_range",
    }
    assert sorted([*wide_features, *rejected_records]) == sorted(
        row["record_id"] for row in LazyTables(awkward)["station_records"]
    )


def test_saved_matrix_is_square_and_loads_as_ranked_edges(spark, tmp_path, output):
    pairs = collect_by_key(
        jobs.zone_interaction_matrix(
            spark, write_tables(tmp_path, zones=ZONES), output
        ),
        "zone1",
        "zone2",
    )
    [(header, *csv_rows)] = read_csv_files(
        Store(spark, output).location(jobs.MATRIX_OUTPUT)
    )
    assert (
        header
        == ["", *(row[0] for row in csv_rows)]
        == ["", "007", "St. Anna, Nord", "Über`see"]
    )

    edges = collect_by_key(jobs.saved_matrix_edges(spark, output), "zone1", "zone2")
    assert {key: row["strength"] for key, row in edges.items()} == {
        (zone1, zone2): row["strength"]
        for (zone1, zone2), row in pairs.items()
        if zone1 != zone2
    }
    ranks = {key: row["neighbour_rank"] for key, row in edges.items()}
    assert (ranks["Über`see", "St. Anna, Nord"], ranks["Über`see", "007"]) == (1, 2)
    assert (ranks["007", "St. Anna, Nord"], ranks["007", "Über`see"]) == (1, 2)


def test_delays_propagate_to_neighbours_but_not_isolated_zones(spark, tmp_path):
    stations = [
        {"id": index, "name": str(index)}
        | {column: Decimal(str(zone[column])) for column in ("latitude", "longitude")}
        for index, zone in enumerate(ZONES)
    ]
    delays = [
        {
            "id": key,
            "station_id": key,
            "delay_minutes": Decimal(6),
            "api_timestamp": at(0),
        }
        for key in (0, 2)
    ]
    tables = write_tables(tmp_path, zones=ZONES, stations=stations, real_delays=delays)
    propagated_delays = collect_rows(jobs.zone_delay_propagation(spark, tables))
    assert {
        row["zone_name"]: row["settled_delay"] for row in propagated_delays
    } == pytest.approx({"St. Anna, Nord": 4, "Über`see": 2, "007": 6})


def test_influences_and_strengths_match_reference_values_for_real_cities(
    spark, tmp_path, output
):
    # City centre coordinates and populations.
    cities = [
        ("Dortmund", 51.5136, 7.4653, 588_000),
        ("Essen", 51.4556, 7.0116, 583_000),
        ("Cologne", 50.9422, 6.9581, 1_086_000),
    ]
    tables = write_tables(
        tmp_path, zones=[dict(zip(ZONES[0], city)) for city in cities]
    )
    features = collect_by_key(
        jobs.network_zone_features(spark, tables, output), "zone_city", "zone_name"
    )
    pairs = collect_by_key(
        jobs.zone_interaction_matrix(spark, tables), "zone1", "zone2"
    )
    # Each value is (influence on the first city's main station, interaction strength between the two cities).
    reference_values = {
        ("Dortmund", "Dortmund"): (0.588, 0.0),
        ("Dortmund", "Essen"): (0.4746021984326013, 0.5647245151780754),
        ("Dortmund", "Cologne"): (0.37744118182563813, 0.053095051987061145),
        ("Essen", "Dortmund"): (0.4786725431875979, 0.5647245151780754),
        ("Essen", "Cologne"): (0.5643538636202566, 0.1623072773491464),
    }
    for key, expected in reference_values.items():
        assert (features[key]["influence"], pairs[key]["strength"]) == pytest.approx(
            expected, abs=1e-12
        )


def test_zone_jobs_handle_more_than_1000_zones(spark, tmp_path, output):
    zones = [dict(zip(ZONES[0], (f"Z{n}", 48 + n / 100, 11.0, 1))) for n in range(1001)]
    station = {"id": 1, "name": "A", "latitude": Decimal(48), "longitude": Decimal(11)}
    delay = {
        "id": 1,
        "station_id": 1,
        "delay_minutes": Decimal(6),
        "api_timestamp": at(0),
    }
    records = [{"record_id": 1, "city": "Z7"}]
    tables = write_tables(
        tmp_path,
        zones=zones,
        stations=[station],
        real_delays=[delay],
        station_records=records,
    )
    assert jobs.zone_feature_build(spark, tables).count() == 1001
    assert jobs.zone_interaction_matrix(spark, tables, output).count() == 1001 * 1001
    assert jobs.saved_matrix_edges(spark, output).count() == 1001 * 1000
    propagated_delays = collect_by_key(
        jobs.zone_delay_propagation(spark, tables), "zone_name"
    )
    assert len(propagated_delays) == 1001
    assert (
        6
        > propagated_delays["Z0"]["settled_delay"]
        > 3
        > propagated_delays["Z1"]["settled_delay"]
        > propagated_delays["Z50"]["settled_delay"]
        > 0
    )
