"""Collector request metrics: rate limit compliance and retry effectiveness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.clock import is_within_seconds, utc_date
from railtide.operators.departures import POLL_ORDER, VISIT_KEY
from railtide.operators.ordering import OrderedGroups
from railtide.sources.boards import is_http_ok, is_rate_limited

# Minimum interval between requests to a service, and the backoff after a rate-limited response.
MIN_INTERVAL_SECONDS = 10
PAUSE_SECONDS = 60
MAX_ATTEMPTS = 3


def summarize_request_pacing(
    polls: DataFrame,
    min_interval_seconds: int = MIN_INTERVAL_SECONDS,
    pause_seconds: int = PAUSE_SECONDS,
) -> DataFrame:
    """Count pacing violations per service and day, comparing each request with the previous one in its cycle.

    ``too_soon`` counts requests within the minimum interval, ``limited`` counts rate-limited requests, and
    ``too_soon_limited`` is their overlap. ``pauses_cut_short`` counts requests sent during the backoff after
    a rate-limited response.
    """
    requests = polls.select(
        "cycle_id", "api", *POLL_ORDER, is_rate_limited().alias("is_limited")
    )
    cycles = OrderedGroups.of(requests, ["cycle_id", "api"], POLL_ORDER, distinct=True)
    violates_interval = is_within_seconds(
        "previous.fetched_at", "fetched_at", min_interval_seconds
    )
    violates_backoff = F.col("previous.is_limited") & is_within_seconds(
        "previous.fetched_at", "fetched_at", pause_seconds
    )
    return (
        cycles.with_previous("previous", "is_limited")
        .rows.groupBy("api", utc_date("fetched_at").alias("report_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(violates_interval).alias("too_soon"),
            F.count_if("is_limited").alias("limited"),
            F.count_if(violates_interval & F.col("is_limited")).alias(
                "too_soon_limited"
            ),
            F.count_if(violates_backoff).alias("pauses_cut_short"),
        )
    )


def summarize_attempts(polls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Summarize request outcomes per service and ``attempt``, the request's sequence number within a visit.

    A request is ``needed`` if no earlier attempt succeeded, and ``success_rate`` is the fraction of needed
    requests that succeeded. Attempts beyond ``max_attempts`` are grouped under ``max_attempts + 1``.
    """
    requests = polls.select(
        *VISIT_KEY, "api", *POLL_ORDER, is_http_ok().cast("int").alias("answer")
    )
    visits = OrderedGroups.of(requests, [*VISIT_KEY, "api"], POLL_ORDER, distinct=True)
    attempts = visits.running(
        sums={"number": F.lit(1), "answers": F.col("answer")}
    ).rows
    is_needed = F.col("answers") == F.col("answer")
    first_success_count = F.count_if(is_needed & (F.col("answer") == 1))
    return attempts.groupBy(
        "api", F.least("number", F.lit(max_attempts + 1)).cast("int").alias("attempt")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_needed).alias("needed"),
        first_success_count.alias("first_answers"),
        F.try_divide(first_success_count, F.count_if(is_needed)).alias("success_rate"),
    )
