"""City zone operators: station assignment, distance-weighted influence and delay propagation."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from railtide.functions.basics import typed_literal
from railtide.functions.clock import utc_date
from railtide.functions.geo import gaussian_decay, great_circle_km, has_position
from railtide.operators.ordering import with_global_row_number

# Gaussian decay scales for zone-to-station influence and zone-to-zone interaction.
INFLUENCE_SIGMA_KM = 50.0
INTERACTION_SIGMA_KM = 30.0
POPULATION_UNIT = 1_000_000
# Fraction of a zone's steady-state delay contributed by the other zones.
SPILLOVER = 0.5

# Maximum number of zones to inline in the query plan as an array literal.
MAX_LITERAL_ZONES = 1_000


def cross_join_zones(
    df: DataFrame, zones: DataFrame, literal_limit: int = MAX_LITERAL_ZONES
) -> DataFrame:
    """Cross join ``df`` with ``zones``, adding each zone as the struct column ``zone``.

    Up to ``literal_limit`` zones are exploded from an array literal, which avoids a join and a shuffle. Larger
    zone tables are numbered and equi-joined on the row number.
    """
    zone_rows = zones.limit(literal_limit + 1).collect()
    if len(zone_rows) <= literal_limit:
        return df.withColumn("zone", F.explode(_as_literal(zone_rows, zones)))
    numbered = with_global_row_number(zones, ["zone_name"], "_zone").select(
        "_zone", F.struct(*zones.columns).alias("zone")
    )
    zone_index = F.explode(F.sequence(F.lit(1), F.lit(zones.count())))
    return df.withColumn("_zone", zone_index).join(numbered, "_zone").drop("_zone")


def collect_matrix_zones(zones: DataFrame) -> list[Row]:
    """Collect the zones sorted by name, for wide outputs whose schema needs one column per zone."""
    return sorted(zones.collect(), key=lambda zone: zone["zone_name"])


def distance_to(zone: Column) -> Column:
    """Return the distance in kilometres from a row's ``latitude`` and ``longitude`` to a zone's centre."""
    return great_circle_km(
        F.col("latitude"), F.col("longitude"), zone["latitude"], zone["longitude"]
    )


def compute_influence(zone: Column, sigma_km: float = INFLUENCE_SIGMA_KM) -> Column:
    """Return a zone's population in millions, weighted by Gaussian decay over its distance from the row."""
    return (
        zone["population"]
        / POPULATION_UNIT
        * gaussian_decay(distance_to(zone), sigma_km)
    )


def build_placeholder_records(zones: DataFrame) -> DataFrame:
    """Build a placeholder record for each zone's main station, with (0, 0) marking unknown coordinates."""
    return with_global_row_number(zones, ["zone_name"], "record_id").select(
        "record_id",
        F.concat("zone_name", F.lit(" Hbf")).alias("name"),
        F.col("zone_name").alias("city"),
        F.lit(None).cast("string").alias("eva"),
        F.lit(0.0).alias("latitude"),
        F.lit(0.0).alias("longitude"),
    )


def assign_zones_by_name(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per record and zone whose name is a case-insensitive substring of the record's name."""
    zone_names = zones.select("zone_name", F.lower("zone_name").alias("lower_name"))
    return (
        cross_join_zones(records.withColumn("lower_name", F.lower("name")), zone_names)
        .filter(F.col("lower_name").contains(F.col("zone.lower_name")))
        .withColumn("zone_city", F.col("zone.zone_name"))
        .select(
            "zone_city", "record_id", "name", "city", "eva", "latitude", "longitude"
        )
    )


def resolve_coordinates(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Fill missing coordinates from the city centre; set ``reason`` if the result is missing or out of range."""
    coords = F.struct("latitude", "longitude")
    centres = zones.select(F.col("zone_name").alias("city"), coords.alias("centre"))
    resolved = F.when(
        has_position(F.col("latitude"), F.col("longitude")), coords
    ).otherwise(F.col("centre"))
    is_out_of_range = (F.abs(resolved["latitude"]) > 90) | (
        F.abs(resolved["longitude"]) > 180
    )
    return records.join(centres, "city", "left").select(
        "record_id",
        F.col("name").alias("station_name"),
        F.col("city").alias("station_city"),
        resolved["latitude"].alias("latitude"),
        resolved["longitude"].alias("longitude"),
        F.when(resolved.isNull(), "no_position")
        .when(is_out_of_range, "position_out_of_range")
        .alias("reason"),
    )


def compute_zone_influences(
    locations: DataFrame, zones: DataFrame, sigma_km: float = INFLUENCE_SIGMA_KM
) -> DataFrame:
    """Return one row per location and zone, with ``zone_name`` and ``influence``."""
    influence = compute_influence(F.col("zone"), sigma_km).alias("influence")
    return cross_join_zones(locations, zones).select(
        *locations.columns, "zone.zone_name", influence
    )


def compute_zone_influences_wide(
    locations: DataFrame, zones: DataFrame, sigma_km: float = INFLUENCE_SIGMA_KM
) -> DataFrame:
    """Compute zone influences with one column per zone, avoiding the shuffle that a pivot requires."""
    zone_rows = collect_matrix_zones(zones)
    influences = F.transform(
        _as_literal(zone_rows, zones), lambda zone: compute_influence(zone, sigma_km)
    )
    return _expand_to_zone_columns(locations, locations.columns, influences, zone_rows)


def compute_zone_interactions(
    zones: DataFrame, sigma_km: float = INTERACTION_SIGMA_KM
) -> DataFrame:
    """Compute distance and interaction strength for every ordered pair of zones; self-pairs have strength 0."""
    return cross_join_zones(zones, zones).select(
        F.col("zone_name").alias("zone1"),
        F.col("zone.zone_name").alias("zone2"),
        distance_to(F.col("zone")).alias("distance_km"),
        _interaction_strength(F.col("zone"), sigma_km).alias("strength"),
    )


def build_interaction_matrix(
    zones: DataFrame, sigma_km: float = INTERACTION_SIGMA_KM
) -> DataFrame:
    """Build the square strength matrix in a single partition, with row labels in an unnamed first column."""
    zone_rows = collect_matrix_zones(zones)
    sorted_zones = zones.coalesce(1).sortWithinPartitions("zone_name")
    strengths = F.transform(
        _as_literal(zone_rows, zones),
        lambda zone: _interaction_strength(zone, sigma_km),
    )
    return _expand_to_zone_columns(
        sorted_zones, [F.col("zone_name").alias("")], strengths, zone_rows
    )


def rank_neighbours(interactions: DataFrame) -> DataFrame:
    """Rank each zone's neighbours by descending interaction strength, excluding self-pairs."""
    by_strength = Window.partitionBy("zone1").orderBy(F.desc("strength"), "zone2")
    return interactions.filter("zone1 <> zone2").withColumn(
        "neighbour_rank", F.row_number().over(by_strength)
    )


def get_stations_with_coordinates(stations: DataFrame) -> DataFrame:
    """Return ``station_id``, ``latitude`` and ``longitude`` for stored stations with known coordinates."""
    return stations.filter(has_position(F.col("latitude"), F.col("longitude"))).select(
        F.col("id").alias("station_id"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
    )


def compute_total_influence(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum the influence of all zones into ``zone_influence`` for each station with known coordinates."""
    influences = compute_zone_influences(get_stations_with_coordinates(stations), zones)
    return influences.groupBy("station_id").agg(
        F.sum("influence").alias("zone_influence")
    )


def compute_daily_exposure(
    delays: DataFrame, stations: DataFrame, zones: DataFrame
) -> DataFrame:
    """Aggregate delays per zone and day, weighted by the zone's influence on each station."""
    # Collect one array per station, bounded by the zone count, to avoid recomputing distances for each day.
    influences = compute_zone_influences(
        get_stations_with_coordinates(stations), zones
    ).groupBy("station_id")
    totals = (
        _aggregate_by_station_day(delays)
        .join(
            influences.agg(
                F.collect_list(F.struct("zone_name", "influence")).alias("by_zone")
            ),
            "station_id",
        )
        .select("report_date", "trains", "minutes", F.inline("by_zone"))
        .groupBy("zone_name", "report_date")
        .agg(
            F.sum(F.col("influence") * F.col("trains")).alias("exposure"),
            F.sum(F.col("influence") * F.col("minutes")).alias("delay_load"),
        )
    )
    return totals.withColumn("weighted_delay", F.try_divide("delay_load", "exposure"))


def compute_daily_zone_delays(
    delays: DataFrame, stations: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the mean delay per zone and day as ``own_delay``, assigning each station to its nearest zone."""
    distance_key = F.struct(distance_to(F.col("zone")), "zone.zone_name")
    zones_by_station = cross_join_zones(
        get_stations_with_coordinates(stations), zones
    ).groupBy("station_id")
    return (
        _aggregate_by_station_day(delays)
        .join(
            zones_by_station.agg(F.min(distance_key)["zone_name"].alias("zone_name")),
            "station_id",
        )
        .groupBy("zone_name", "report_date")
        .agg((F.sum("minutes") / F.sum("trains")).alias("own_delay"))
    )


def propagate_delays(
    own_delays: DataFrame, zones: DataFrame, spillover: float = SPILLOVER
) -> DataFrame:
    """Compute each day's steady-state zone delays after spillover between neighbouring zones.

    The steady state is a linear combination of the zones' own delays, with the same weights for every day.
    The zone-by-zone system is independent of history size, so it is solved once and applied with a single join.
    """
    pairs = (
        compute_zone_interactions(zones)
        .drop("distance_km")
        .orderBy("zone1", "zone2")
        .toArrow()
    )
    n_zones = math.isqrt(len(pairs))
    weight_matrix = _compute_steady_state_matrix(
        pairs["strength"].to_numpy().reshape(n_zones, n_zones), spillover
    )
    weight_table = pa.table(
        {
            "zone_name": pairs["zone1"],
            "origin": pairs["zone2"],
            "share": weight_matrix.ravel(),
        }
    )
    weights = zones.sparkSession.createDataFrame(weight_table)
    own_delay = F.col("own_delay")
    steady_state = F.sum(F.col("share") * own_delay)
    # Missing zones count as 0. Clamping only corrects rounding error: a weighted mean lies within its input range.
    missing_zone_delay = F.when(F.count("*") < n_zones, 0.0)
    lower_bound = F.least(F.min(own_delay), missing_zone_delay)
    upper_bound = F.greatest(F.max(own_delay), missing_zone_delay)
    return (
        own_delays.withColumnRenamed("zone_name", "origin")
        .join(weights, "origin")
        .groupBy("zone_name", "report_date")
        .agg(
            F.sum(
                F.when(F.col("origin") == F.col("zone_name"), own_delay).otherwise(0.0)
            ).alias("own_delay"),
            F.greatest(lower_bound, F.least(upper_bound, steady_state)).alias(
                "settled_delay"
            ),
        )
    )


def _compute_steady_state_matrix(strengths: np.ndarray, spillover: float) -> np.ndarray:
    """Solve for ``M`` such that ``settled_delay = M @ own_delay``. An isolated zone keeps its own delay."""
    if not 0 <= spillover < 1:
        raise ValueError("spillover must be at least 0 and below 1")
    identity = np.eye(len(strengths))
    row_sums = strengths.sum(axis=1, keepdims=True)
    neighbour_weights = np.divide(
        strengths, row_sums, out=identity.copy(), where=row_sums > 0
    )
    return np.linalg.solve(
        identity - spillover * neighbour_weights, (1 - spillover) * identity
    )


def _aggregate_by_station_day(delays: DataFrame) -> DataFrame:
    """Pre-aggregate the delay history to one row per station and day before joining it to zones."""
    return (
        delays.filter(
            "station_id IS NOT NULL AND delay_minutes IS NOT NULL AND api_timestamp IS NOT NULL"
        )
        .groupBy("station_id", utc_date("api_timestamp").alias("report_date"))
        .agg(
            F.count("*").alias("trains"),
            F.sum("delay_minutes").cast("double").alias("minutes"),
        )
    )


def _interaction_strength(zone: Column, sigma_km: float) -> Column:
    is_other_zone = zone["zone_name"] != F.col("zone_name")
    return F.when(is_other_zone, gaussian_decay(distance_to(zone), sigma_km)).otherwise(
        0.0
    )


def _as_literal(zone_rows: Sequence[Row], zones: DataFrame) -> Column:
    return typed_literal(
        [zone.asDict() for zone in zone_rows], f"array<{zones.schema.simpleString()}>"
    )


def _expand_to_zone_columns(
    df: DataFrame, keep_columns: Sequence, values: Column, zone_rows: Sequence[Row]
) -> DataFrame:
    zone_columns = [
        F.col("_values")[index].alias(zone["zone_name"])
        for index, zone in enumerate(zone_rows)
    ]
    return df.withColumn("_values", values).select(*keep_columns, *zone_columns)
