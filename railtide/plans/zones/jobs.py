"""Entry points for the regional network, zone features and delays by zone."""

from pyspark.sql import DataFrame, SparkSession

from railtide.operators import zones
from railtide.operators.constraints import filter_accepted, filter_rejected
from railtide.sources.matrices import read_matrix
from railtide.sources.store import Store
from railtide.sources.tables import (
    Tables,
    read_if_present,
    read_table,
    ensure_parallelism,
    resolve_table_locations,
)

MATRIX_OUTPUT = "zone_interaction_matrix"


def network_build(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    station_list: str | None = None,
) -> DataFrame:
    """Assign each station to every zone whose name appears in the station name, and save the network as CSV.

    ``station_list`` is the location of the list and defaults to the ``station_records`` table. If the list is
    missing, each zone gets its main station as a placeholder.
    """
    zone_table = read_table(spark, tables, "zones")
    records = read_if_present(
        spark,
        resolve_table_locations(tables, station_records=station_list),
        "station_records",
    )
    stations = (
        zones.build_placeholder_records(zone_table) if records is None else records
    )
    return Store(spark, output).publish(
        "network", zones.assign_zones_by_name(stations, zone_table), "csv"
    )


def zone_feature_build(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    sigma_km: float = zones.INFLUENCE_SIGMA_KM,
    network: str | None = None,
) -> DataFrame:
    """Compute every zone's population-weighted influence on every listed station.

    The saved CSV is in wide format (one column per zone) and the result in long format (one row per record and
    zone). Records whose coordinates cannot be resolved are saved separately with a reason. If ``network`` (the
    output directory of ``network_build``) is set, its rows replace the station list, with the zone as the city.
    """
    zone_table = read_table(spark, tables, "zones")
    records = read_table(
        spark,
        resolve_table_locations(tables, station_records=network),
        "station_records",
    )
    validated = zones.resolve_coordinates(ensure_parallelism(records), zone_table)
    with Store(spark, output).update() as update:
        update.replace(
            "zone_features",
            zones.compute_zone_influences_wide(
                filter_accepted(validated), zone_table, sigma_km
            ),
            "csv",
        )
        update.replace("unplaced_records", filter_rejected(validated), "csv")
    return zones.compute_zone_influences(
        filter_accepted(validated), zone_table, sigma_km
    ).select(
        "record_id",
        "zone_name",
        "station_name",
        "station_city",
        "latitude",
        "longitude",
        "influence",
    )


def network_zone_features(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Build and save the regional network, then compute and save its zone features.

    A station is included once per zone it belongs to. Missing coordinates default to that zone's centre.
    """
    output = Store(spark, output).folder
    network_build(spark, tables, output)
    features = zone_feature_build(
        spark, tables, output, network=output
    ).withColumnRenamed("station_city", "zone_city")
    return features.select(
        "zone_city",
        "record_id",
        "zone_name",
        "station_name",
        "latitude",
        "longitude",
        "influence",
    )


def zone_interaction_matrix(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    sigma_km: float = zones.INTERACTION_SIGMA_KM,
) -> DataFrame:
    """Save zone interaction strengths as a labelled CSV matrix and return one row per zone pair."""
    zone_table = read_table(spark, tables, "zones")
    Store(spark, output).publish(
        MATRIX_OUTPUT, zones.build_interaction_matrix(zone_table, sigma_km), "csv"
    )
    return zones.compute_zone_interactions(zone_table, sigma_km)


def saved_matrix_edges(spark: SparkSession, matrix: str) -> DataFrame:
    """Read a labelled zone matrix from a CSV file or output directory and return a ranked edge list."""
    location = (
        matrix
        if matrix.endswith(".csv")
        else Store(spark, matrix).location(MATRIX_OUTPUT)
    )
    return zones.rank_neighbours(read_matrix(spark, location))


def zone_delay_exposure(spark: SparkSession, tables: Tables) -> DataFrame:
    """Attribute daily delays to zones, weighted by each zone's influence on the affected stations."""
    return zones.compute_daily_exposure(*_read_history_inputs(spark, tables))


def zone_delay_propagation(
    spark: SparkSession, tables: Tables, spillover: float = zones.SPILLOVER
) -> DataFrame:
    """Return each zone's daily mean delay and its steady-state delay after spillover from neighbouring zones."""
    delays, stations, zone_table = _read_history_inputs(spark, tables)
    return zones.propagate_delays(
        zones.compute_daily_zone_delays(delays, stations, zone_table),
        zone_table,
        spillover,
    )


def _read_history_inputs(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    return [
        read_table(spark, tables, name) for name in ("real_delays", "stations", "zones")
    ]
