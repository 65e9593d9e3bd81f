"""Departure service monitoring: failover, outages, availability and cache simulation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.clock import QUARTER_HOUR, is_within_seconds, period_start
from railtide.operators.departures import POLL_ORDER, VISIT_KEY
from railtide.operators.ordering import OrderedGroups
from railtide.sources.boards import (
    BACKUP_SERVICE,
    PRIMARY_SERVICE,
    TOO_MANY_REQUESTS,
    has_departures,
    is_http_ok,
    is_rate_limited,
    is_well_formed,
)

MAX_FAILURES = 3
CACHE_SECONDS = 300

CACHE_KEY = ["station_name", "api"]
HEALTH_PERIOD_KEY = ["api", "period_start"]
_HEALTH_COUNTS = ("requests", "answered", "limited", "failed", "late_polls")


def count_board_sources(polls: DataFrame) -> DataFrame:
    """Count each station's visits served by the primary service, by the backup, or by neither."""
    can_serve = is_http_ok() & F.col("api").isin(PRIMARY_SERVICE, BACKUP_SERVICE)
    serving_api = F.when(can_serve & has_departures(F.col("body")), F.col("api"))
    visits = (
        polls.withColumn("supplier", serving_api)
        .groupBy(*VISIT_KEY)
        .agg(
            F.bool_or(F.col("supplier").eqNullSafe(PRIMARY_SERVICE)).alias(
                "by_primary"
            ),
            F.max(F.when(F.col("supplier").isNotNull(), F.col("fetched_at"))).alias(
                "served_at"
            ),
        )
    )
    is_served = F.col("served_at").isNotNull()
    return visits.groupBy("station_name").agg(
        F.count("*").alias("visits"),
        F.count_if("by_primary").alias(f"{PRIMARY_SERVICE}_visits"),
        F.count_if(is_served & ~F.col("by_primary")).alias(f"{BACKUP_SERVICE}_visits"),
        F.count_if(~is_served).alias("unserved_visits"),
        F.max("served_at").alias("last_served_at"),
    )


def apply_circuit_breaker(
    polls: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Return each poll's outcome, the failure count after it, and whether the circuit breaker was already open."""
    outcome = (
        F.when(is_http_ok() & is_well_formed(F.col("api"), F.col("body")), "ok")
        .when(is_rate_limited(), "limited")
        .otherwise("failed")
    )
    outcomes = polls.select("cycle_id", "api", *POLL_ORDER, outcome.alias("outcome"))
    is_failure = F.col("outcome") == "failed"
    cycles = OrderedGroups.of(outcomes, ["cycle_id", "api"], POLL_ORDER, distinct=True)
    trip_flag = (is_failure & (_streak_length() == max_failures)).cast("int")
    counted = _with_streaks(cycles, F.col("outcome") == "ok", is_failure).running(
        sums={"trips": trip_flag}
    )
    return counted.rows.select(
        "poll_id",
        "cycle_id",
        "api",
        "outcome",
        F.when(F.col("trips") > 0, max_failures)
        .otherwise(_streak_length())
        .cast("int")
        .alias("failures"),
        (F.col("trips") > trip_flag).alias("skipped"),
    )


def find_outages(polls: DataFrame, min_failures: int = MAX_FAILURES) -> DataFrame:
    """Find each service's runs of consecutive failures across all collectors, with their recovery times."""
    affected_station = F.when(~is_http_ok(), F.col("station_name")).alias("station_hit")
    attempts = polls.filter(~is_rate_limited()).select(
        "api", *POLL_ORDER, is_http_ok().alias("ok"), affected_station
    )
    is_ok = F.col("ok")
    fetched_at = F.col("fetched_at")
    history = _with_streaks(
        OrderedGroups.sliced(attempts.distinct(), ["api"], POLL_ORDER), is_ok, ~is_ok
    ).rows
    is_failure_or_recovery = F.col("streak") == F.col("successes") - is_ok.cast("int")
    return (
        history.filter(is_failure_or_recovery)
        .groupBy("api", "streak")
        .agg(
            F.max(F.when(_streak_length() == 1, F.col("poll_id"))).alias(
                "first_poll_id"
            ),
            F.min(fetched_at).alias("started_at"),
            F.max(F.when(_streak_length() == min_failures, fetched_at)).alias(
                "tripped_at"
            ),
            F.max(F.when(~is_ok, fetched_at)).alias("last_failed_at"),
            F.max(F.when(is_ok, fetched_at)).alias("recovered_at"),
            F.count_if(~is_ok).alias("failures"),
            F.count_distinct("station_hit").alias("stations_hit"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("streak")
    )


def compute_probe_availability(
    probe_logs: DataFrame, min_failures: int = MAX_FAILURES
) -> DataFrame:
    """Compute probe availability and failure streak statistics for each collector."""
    successful_probes = F.filter("probes", lambda probe: probe["reachable"])
    # Encode each probe as one character, so that splitting on successes yields the runs of failures.
    status_bits = F.array_join(
        F.transform("probes", lambda probe: probe["reachable"].cast("int")), ""
    )
    streak_lengths = F.transform(
        F.split(status_bits, "1"), lambda failures: F.length(failures)
    )
    return probe_logs.withColumns(
        {"reached": successful_probes, "streaks": streak_lengths}
    ).select(
        "collector",
        F.size("probes").cast("long").alias("probes"),
        (F.size("probes") - F.size("reached")).cast("long").alias("failures"),
        "bad_lines",
        F.try_divide(F.size("reached"), F.size("probes")).alias("availability"),
        F.array_max("streaks").cast("long").alias("longest_streak"),
        F.size(F.filter("streaks", lambda length: length >= min_failures))
        .cast("long")
        .alias("outages"),
        F.array_max("reached.at").alias("last_ok_at"),
    )


def lookup_cached_boards(
    requests: DataFrame, polls: DataFrame, ttl_seconds: int = CACHE_SECONDS
) -> DataFrame:
    """Match each request to the primary service's latest response for its station and report the cache status.

    This is an as-of join: writes and reads share one timeline per station, writes first on ties, and the
    latest write is forward-filled. Each request matches at most one poll.
    """
    writes = polls.filter(is_http_ok() & (F.col("api") == PRIMARY_SERVICE)).select(
        "station_name", "fetched_at", F.lit(False), "poll_id"
    )
    reads = requests.select("station_name", "requested_at", F.lit(True), "request_id")
    events = writes.union(reads).toDF("station_name", "at", "is_read", "id")
    timelines = OrderedGroups.of(
        events, ["station_name"], ["at", "is_read", "id"], distinct=True
    )
    forward_filled = timelines.running(
        maxima={"entry": F.when(~F.col("is_read"), F.struct("at", "id"))}
    ).rows
    is_hit = is_within_seconds("entry.at", "at", ttl_seconds)
    return forward_filled.filter("is_read").select(
        F.col("id").alias("request_id"),
        F.when(is_hit, "hit")
        .when(~is_hit, "expired")
        .otherwise("miss")
        .alias("status"),
        F.col("entry.at").alias("cached_at"),
        F.when(is_hit, F.col("entry.id")).alias("poll_id"),
    )


def get_latest_responses(polls: DataFrame) -> DataFrame:
    """Return the latest successful response and last poll time per station and service. Supports streaming."""
    response = F.when(is_http_ok(), F.struct(*POLL_ORDER, "body"))
    return polls.groupBy(*CACHE_KEY).agg(
        F.max(response).alias("answer"), F.max("fetched_at").alias("last_asked_at")
    )


def read_cache(
    responses: DataFrame, now: Column, ttl_seconds: int = CACHE_SECONDS
) -> DataFrame:
    """Return the cache entries with their freshness as of ``now``. Stale entries have a null ``body``."""
    entries = responses.filter(F.col("answer").isNotNull())
    return entries.withColumn(
        "fresh", is_within_seconds("answer.fetched_at", now, ttl_seconds)
    ).select(
        "station_name",
        "api",
        "answer.poll_id",
        F.col("answer.fetched_at").alias("cached_at"),
        "fresh",
        F.when(F.col("fresh"), F.col("answer.body")).alias("body"),
    )


def build_health_counts(
    distinct_polls: DataFrame, period_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Convert each poll to a row of 0/1 health counters for its service and period."""
    is_throttled = F.col("http_status").eqNullSafe(TOO_MANY_REQUESTS)
    is_late = ~is_within_seconds("fetched_at", "landed_at", CACHE_SECONDS)
    flags = (
        F.lit(True),
        is_http_ok(),
        is_throttled,
        ~is_http_ok() & ~is_throttled,
        is_late,
    )
    return distinct_polls.select(
        "api",
        period_start("fetched_at", period_seconds).alias("period_start"),
        *(flag.cast("long").alias(name) for name, flag in zip(_HEALTH_COUNTS, flags)),
    )


def add_up_health(tallies: DataFrame) -> DataFrame:
    """Compute totals and availability per service and period from per-poll counters, previous totals or both."""
    totals = tallies.groupBy(*HEALTH_PERIOD_KEY).agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTS)
    )
    availability = (F.col("answered") / F.col("requests")).alias("availability")
    return totals.select(
        *HEALTH_PERIOD_KEY,
        "requests",
        "answered",
        "limited",
        "failed",
        availability,
        "late_polls",
    )


def _with_streaks(
    attempts: OrderedGroups, is_ok: Column, is_failure: Column
) -> OrderedGroups:
    """Add the running counts for ``_streak_length`` and a ``streak`` id: the success count at the latest failure."""
    counted = attempts.running(
        sums={"successes": is_ok.cast("int"), "all_failures": is_failure.cast("int")}
    )
    return counted.running(
        maxima={
            "forgiven": F.when(is_ok, F.col("all_failures")),
            "streak": F.when(is_failure, F.col("successes")),
        }
    )


def _streak_length() -> Column:
    """Return the number of failures since the latest success, including the current attempt."""
    return F.col("all_failures") - F.coalesce("forgiven", F.lit(0))
