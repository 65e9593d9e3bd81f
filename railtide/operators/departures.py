"""Transform decoded departure boards into entries, training observations and per-line or per-route summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.clock import (
    QUARTER_HOUR,
    format_utc_time,
    periods_since_epoch,
    utc_date,
    utc_weekday,
    parse_local_hour,
)
from railtide.functions.delays import (
    DEFAULT_DISTANCE_KM,
    is_hub_bound,
    is_peak_hour,
    normalize_direction,
    floor_to_minutes,
)
from railtide.functions.draws import RandomDraws
from railtide.operators.constraints import filter_rejected
from railtide.operators.skew import first_per_key, can_broadcast, last_per_key
from railtide.operators.synthetic import generate_synthetic_values
from railtide.sources.boards import (
    BACKUP_SERVICE,
    PRIMARY_SERVICE,
    read_boards,
    find_malformed_bodies,
)
from railtide.sources.schemas import OBSERVATION_COLUMNS
from railtide.sources.workspace import materialize

VISIT_KEY = ["cycle_id", "station_name"]
POLL_ORDER = ["fetched_at", "poll_id"]
ENTRY_KEY = ["poll_id", "position", "station_name"]

DESCRIPTIVE_FIELDS = (
    "trip_id",
    "line_name",
    "direction",
    "when_text",
    "delay_seconds",
    "delay_in_minutes",
)
OBSERVATION_FIELDS = ("minutes_late", "when_of_any_type", "direction")

HOUR_IF_MISSING = 0
HOUR_IF_UNREADABLE = 12
# 2**13 registers give the trip sketch a standard error of about 1%.
TRIP_SKETCH_BITS = 13


def explode_entries(boards: DataFrame) -> DataFrame:
    """Explode boards into one row per ``entry``, with its 1-based ``position``."""
    exploded = boards.select(
        "*", F.posexplode("entries").alias("position", "entry")
    ).drop("entries")
    return exploded.withColumn("position", F.col("position") + 1)


def explode_distinct_entries(boards: DataFrame, *poll_cols: str | Column) -> DataFrame:
    """Deduplicate redelivered polls and explode their entries, keeping the given poll columns."""
    non_empty_boards = boards.filter(F.size("entries") > 0)
    return explode_entries(
        non_empty_boards.select("poll_id", *poll_cols, "entries").distinct()
    )


def decode_entries(polls: DataFrame) -> DataFrame:
    """Return one typed row per departure entry, skipping entries that are not JSON objects."""
    entries = explode_distinct_entries(
        read_boards(polls, DESCRIPTIVE_FIELDS), "station_name", "api", "fetched_at"
    )
    return entries.filter(F.col("entry").isNotNull()).select(
        *ENTRY_KEY, "api", "fetched_at", "entry.*"
    )


def with_route_distance(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``known`` and ``distance_km`` by joining on ``station_name`` and ``direction``. Routes are directional."""
    route_lookup = routes.withColumnsRenamed(
        {"from_station": "station_name", "to_direction": "direction"}
    )
    return df.join(route_lookup, ["station_name", "direction"], "left").select(
        *df.columns,
        F.col("distance_km").isNotNull().alias("known"),
        F.coalesce("distance_km", F.lit(DEFAULT_DISTANCE_KM)).alias("distance_km"),
    )


def deduplicate_boards(boards: DataFrame) -> DataFrame:
    """Deduplicate boards, keeping only the columns needed for parsing and quarantine."""
    return boards.select(
        "poll_id", "station_name", "fetched_at", "readable", "body", "entries"
    ).distinct()


def parse_observations(boards: DataFrame, routes: DataFrame) -> DataFrame:
    """Parse boards with the ``OBSERVATION_FIELDS`` into observations, setting ``reason`` on invalid entries."""
    entry = F.col("entry")
    reason = F.when(entry.isNull(), "entry_not_object").when(
        entry["minutes_late"].isNull(), "delay_not_number"
    )
    parsed = explode_entries(boards).select(
        *ENTRY_KEY,
        normalize_direction(entry["direction"]).alias("direction"),
        _departure_hour(entry).alias("time_of_day"),
        _delay_minutes(entry).alias("delay_minutes"),
        F.col("fetched_at").alias("observed_at"),
        reason.alias("reason"),
    )
    derived_cols = {
        "day_of_week": utc_weekday("observed_at"),
        "is_peak_hour": is_peak_hour(F.col("time_of_day")).cast("int"),
        "is_cologne_bottleneck": is_hub_bound(F.col("direction")).cast("int"),
        "source": F.lit("real"),
    }
    return (
        with_route_distance(parsed, routes)
        .withColumns(derived_cols)
        .select(*ENTRY_KEY, *OBSERVATION_COLUMNS, "reason")
    )


def get_quarantine_records(boards: DataFrame, validated: DataFrame) -> DataFrame:
    """Return rejected entries and malformed bodies (raw text, no position), each with its ``reason``."""
    return (
        filter_rejected(validated)
        .select(*ENTRY_KEY, "reason")
        .unionByName(find_malformed_bodies(boards), allowMissingColumns=True)
    )


def filter_board_polls(polls: DataFrame) -> DataFrame:
    """Keep only polls of the primary and backup departure board services."""
    return polls.filter(F.col("api").isin(PRIMARY_SERVICE, BACKUP_SERVICE))


def choose_boards(boards: DataFrame) -> DataFrame:
    """Select each visit's earliest non-empty board from the primary service, falling back to the backup."""
    candidates = (
        filter_board_polls(boards)
        .filter(F.size("entries") > 0)
        .select(*VISIT_KEY, "api", *POLL_ORDER, "entries")
    )
    return first_per_key(
        candidates, VISIT_KEY, [F.col("api") != PRIMARY_SERVICE, *POLL_ORDER]
    )


def build_live_boards(
    stations: DataFrame, polls: DataFrame, num_slots: int, seed: int
) -> DataFrame:
    """Return each station's first departures in its latest cycle, or synthetic values if it has no board."""
    latest_visits = materialize(
        last_per_key(
            polls.select(*VISIT_KEY, *POLL_ORDER), ["station_name"], POLL_ORDER
        ).select(*VISIT_KEY)
    )
    valid_entries = F.slice(
        F.filter("entries", lambda entry: entry["minutes_late"].isNotNull()),
        1,
        num_slots,
    )
    boards = _get_boards_for_visits(polls, latest_visits).select(
        "station_name", "api", valid_entries.alias("entries")
    )

    has_board = F.col("api").isNotNull()
    entry = F.get("entries", F.col("slot") - 1)
    synthetic_values = generate_synthetic_values(
        RandomDraws(seed, "station_name", "slot")
    )
    return (
        stations.select(F.col("name").alias("station_name"))
        .join(boards, "station_name", "left")
        .withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(num_slots))))
        .filter(~has_board | entry.isNotNull())
        .select(
            "station_name",
            "slot",
            F.coalesce("api", F.lit("synthetic")).alias("source"),
            F.when(has_board, _departure_hour(entry)).alias("time_of_day"),
            F.when(has_board, _delay_minutes(entry)).alias("delay_minutes"),
            F.when(~has_board, synthetic_values["time_of_day"]).alias("filler_hour"),
            F.when(~has_board, synthetic_values["delay_minutes"]).alias("filler_delay"),
        )
    )


def build_line_history(polls: DataFrame) -> DataFrame:
    """Compute each line's mean delay per 15-minute slot, filling gaps between each day's first and last slot."""
    entries = explode_distinct_entries(
        read_boards(polls, ["line_name", "delay_seconds"]),
        periods_since_epoch("fetched_at", QUARTER_HOUR).alias("slot"),
    )
    delay_minutes = F.greatest(floor_to_minutes(F.col("delay_seconds")), F.lit(0))
    slot_metrics = (
        entries.select("slot", "entry.*")
        .dropna()
        .groupBy("line_name", "slot")
        .agg(
            F.struct(
                F.count("*").alias("entries"), F.avg(delay_minutes).alias("mean_delay")
            ).alias("figures")
        )
    )
    slot_start = F.timestamp_seconds(F.col("slot") * QUARTER_HOUR)
    # The map size is bounded by the 96 slots in a day.
    daily_slots = slot_metrics.groupBy("line_name", utc_date(slot_start)).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "figures"))).alias(
            "by_slot"
        ),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    metrics = F.try_element_at("by_slot", F.col("slot"))
    return daily_slots.withColumn(
        "slot", F.explode(F.sequence("first_slot", "last_slot"))
    ).select(
        "line_name",
        slot_start.alias("slot_start"),
        format_utc_time(slot_start).alias("slot_label"),
        F.coalesce(metrics["entries"], F.lit(0)).alias("entries"),
        metrics["mean_delay"].alias("mean_delay"),
    )


def summarize_routes(polls: DataFrame, routes: DataFrame) -> DataFrame:
    """Count departures per station and direction, adding the distance that parsing would assign."""
    entries = explode_distinct_entries(
        read_boards(polls, ["direction"]), "station_name"
    )
    counts = (
        entries.filter(F.col("entry").isNotNull())
        .groupBy(
            "station_name",
            normalize_direction(F.col("entry.direction")).alias("direction"),
        )
        .agg(F.count("*").alias("departures"))
    )
    return with_route_distance(counts, routes)


def count_daily_trips(polls: DataFrame) -> DataFrame:
    """Count trip entries per station and day, and estimate distinct trips with HyperLogLog."""
    report_date = utc_date("fetched_at").alias("report_date")
    entries = explode_distinct_entries(
        read_boards(polls, ["trip_id"]), "station_name", report_date
    )
    trip_id = F.col("entry.trip_id")
    # Hash the id first because the sketch ignores empty strings.
    approx_trip_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(trip_id), TRIP_SKETCH_BITS)
    )
    return (
        entries.filter(trip_id.isNotNull())
        .groupBy("station_name", "report_date")
        .agg(
            F.count("*").alias("sightings"),
            F.least(approx_trip_count, F.count("*")).alias("trips"),
        )
    )


def _get_boards_for_visits(polls: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the selected board for each given visit. Response bodies are parsed map-side and never shuffled.

    If the visits can be broadcast, filter the polls before parsing. Otherwise, parse all bodies and then join.
    """
    candidates = filter_board_polls(polls)
    if can_broadcast(visits):
        return choose_boards(
            read_boards(
                candidates.join(F.broadcast(visits), VISIT_KEY, "left_semi"),
                OBSERVATION_FIELDS,
            )
        )
    return choose_boards(read_boards(candidates, OBSERVATION_FIELDS)).join(
        visits, VISIT_KEY
    )


def _departure_hour(entry: Column) -> Column:
    raw_time = entry["when_of_any_type"]
    hour = F.coalesce(parse_local_hour(raw_time), F.lit(HOUR_IF_UNREADABLE))
    return F.when(raw_time != "", hour).otherwise(HOUR_IF_MISSING)


def _delay_minutes(entry: Column) -> Column:
    return F.greatest(entry["minutes_late"], F.lit(0.0))
