"""Track each trip's delay across successive departure boards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.delays import floor_to_minutes
from railtide.operators.departures import POLL_ORDER, explode_distinct_entries
from railtide.operators.ordering import OrderedGroups
from railtide.sources.boards import read_boards
from railtide.sources.workspace import materialize

TRIP_KEY = ["station_name", "trip_id"]
SIGHTING_ORDER = [*POLL_ORDER, "position"]


def sightings(polls: DataFrame) -> DataFrame:
    """Extract board entries that have a trip id and a ``delay``, in whole minutes with negatives clamped to 0."""
    boards = read_boards(
        polls,
        ("trip_id", "line_name", "direction", "delay_seconds", "delay_in_minutes"),
    )
    entries = explode_distinct_entries(
        boards, "station_name", "api", "fetched_at"
    ).select("*", "entry.*")
    minutes = F.coalesce(floor_to_minutes(F.col("delay_seconds")), "delay_in_minutes")
    return entries.filter(F.col("trip_id").isNotNull() & minutes.isNotNull()).select(
        *TRIP_KEY,
        "api",
        *SIGHTING_ORDER,
        "line_name",
        "direction",
        F.greatest(minutes, F.lit(0)).alias("delay")
    )


def track_trips(trip_sightings: DataFrame) -> DataFrame:
    """Aggregate sightings per station and trip. A *revision* is a change from the same service's previous delay."""
    sort_key = F.struct(*SIGHTING_ORDER)

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)

    by_service = OrderedGroups.of(
        materialize(trip_sightings), [*TRIP_KEY, "api"], SIGHTING_ORDER
    )
    lagged = by_service.with_previous("previous", "delay").rows
    return lagged.groupBy(*TRIP_KEY).agg(
        last_non_null("line_name"),
        last_non_null("direction"),
        F.count("*").alias("sightings"),
        F.count_if(F.col("delay") != F.col("previous.delay")).alias("revisions"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.min_by("delay", sort_key).alias("first_delay"),
        F.max_by("delay", sort_key).alias("last_delay"),
        F.max("delay").alias("max_delay"),
    )
