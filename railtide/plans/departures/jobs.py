"""Entry points for decoding, parsing, fusing and storing departure boards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from railtide.functions.draws import DEFAULT_SEED
from railtide.operators import delay_ingest, departures, fusion, trips
from railtide.operators.constraints import filter_accepted
from railtide.operators.departures import OBSERVATION_FIELDS
from railtide.plans.departures import ingest
from railtide.sources.boards import read_boards
from railtide.sources.store import Store
from railtide.sources.tables import Tables, read_polls, read_table
from railtide.sources.targets import Target
from railtide.sources.workspace import cached


def decode_departures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flatten the JSON departure boards into one typed row per listed train."""
    return departures.decode_entries(read_polls(spark, tables))


def parse_departures(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Parse each departure into a training observation with its delay, hour, flags and distance.

    Malformed response bodies and invalid entries are written to ``quarantine`` with a reason.
    """
    boards = departures.deduplicate_boards(
        read_boards(read_polls(spark, tables), OBSERVATION_FIELDS)
    )
    with cached(boards), Store(spark, output).update() as update:
        validated = departures.parse_observations(
            boards, read_table(spark, tables, "route_distances")
        )
        observations = update.replace("observations", filter_accepted(validated))
        update.replace(
            "quarantine", departures.get_quarantine_records(boards, validated)
        )
    return observations


def departure_ingest(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Append one board per station visit to the delay table, inserting any new stations.

    ``stations`` and ``real_delays`` are initialized in ``output`` from the input tables of the same name, or empty if
    those do not exist; an unreachable input fails the job. New rows, quarantine records and processed poll ids are
    committed atomically, so a rerun parses only unprocessed polls and never duplicates a visit. Returns all rows
    ingested from boards.
    """
    store = Store(spark, output)
    ingest.create_managed_tables(store, tables)
    polls = read_table(spark, tables, "board_polls")
    routes = read_table(spark, tables, "route_distances")
    ingest.append_to_managed_tables(polls, routes, store)
    return delay_ingest.get_ingested_entries(
        store.read("real_delays"), store.read("stations")
    )


def append_delays(
    spark: SparkSession, tables: Tables, target: str, output: str
) -> DataFrame:
    """Ingest boards like ``departure_ingest``, but into external station and delay tables, using their schemas.

    ``target`` is a ``jdbc:`` URL or a directory. Each run appends only new rows, stations first. ``output`` stores the
    quarantine and the write-ahead journal, so it must be the same across runs. Returns the delay
    table as read back from the target.
    """
    if not target or not output:
        raise ValueError(
            "both the target and an output folder for the journal are needed"
        )
    sink = Target(spark, target)
    polls = read_table(spark, tables, "board_polls")
    routes = read_table(spark, tables, "route_distances")
    ingest.append_to_target(polls, routes, sink, Store(spark, output))
    return sink.read("real_delays")


def first_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each service's earliest delay reading per station visit, in whole minutes."""
    return fusion.get_earliest_readings(
        fusion.extract_readings(read_polls(spark, tables))
    )


def fused_collection(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    weights: Mapping[str, float] = fusion.RELIABILITY_WEIGHTS,
    other_weight: float = fusion.DEFAULT_RELIABILITY_WEIGHT,
) -> DataFrame:
    """Fuse the services' readings into one reliability-weighted observation per station visit, and save them.

    A late-arriving poll can change a visit's observation, so a rerun overwrites the table instead of appending.
    """
    fused = fusion.fuse_polls(read_polls(spark, tables), weights, other_weight)
    return Store(spark, output).publish("fused_observations", fused)


def period_fusion(
    spark: SparkSession, tables: Tables, period_seconds: int = fusion.PERIOD_SECONDS
) -> DataFrame:
    """Compute one fused delay per station and tumbling window from stored polls."""
    readings = fusion.extract_period_readings(read_polls(spark, tables), period_seconds)
    return fusion.fuse_period_readings(
        fusion.get_earliest_readings(readings, fusion.PERIOD_KEY)
    )


def live_departure_board(
    spark: SparkSession, tables: Tables, slots: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each station's next departures as of its latest visit, or synthetic ones if no service responded."""
    stations = read_table(spark, tables, "stations")
    polls = read_table(spark, tables, "board_polls")
    return departures.build_live_boards(stations, polls, slots, seed)


def line_delay_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each train line's mean delay over the day in 15-minute buckets, for charting."""
    return departures.build_line_history(read_polls(spark, tables))


def route_distance_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the routes on the boards and whether each has a known distance or uses the default."""
    return departures.summarize_routes(
        read_polls(spark, tables), read_table(spark, tables, "route_distances")
    )


def approx_distinct_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the distinct trip count per station and day; the same trip appears in many polls."""
    return departures.count_daily_trips(read_polls(spark, tables))


def trip_delay_tracking(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate each trip's sightings at a station into its latest delay and revision statistics."""
    return trips.track_trips(trips.sightings(read_polls(spark, tables)))
