"""Entry points for monitoring the reliability of the departure services."""

from pyspark.sql import DataFrame, SparkSession

from railtide.operators import collectors, fusion, services
from railtide.sources.probe_logs import read_probe_logs
from railtide.sources.tables import Tables, read_polls, read_table


def board_source_choice(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count how often the primary service, the backup or neither supplied each station's departure board."""
    return services.count_board_sources(read_polls(spark, tables))


def api_circuit_breaker(
    spark: SparkSession, tables: Tables, max_failures: int = services.MAX_FAILURES
) -> DataFrame:
    """Flag the requests that a circuit breaker would skip after consecutive service failures within a cycle."""
    return services.apply_circuit_breaker(read_polls(spark, tables), max_failures)


def api_outages(
    spark: SparkSession, tables: Tables, min_failures: int = services.MAX_FAILURES
) -> DataFrame:
    """Find each service's outages (consecutive failed requests across all collectors) and their end times."""
    return services.find_outages(read_table(spark, tables, "board_polls"), min_failures)


def request_pacing(
    spark: SparkSession,
    tables: Tables,
    min_interval_seconds: int = collectors.MIN_INTERVAL_SECONDS,
    pause_seconds: int = collectors.PAUSE_SECONDS,
) -> DataFrame:
    """Count request interval violations and rate-limited requests per service and day."""
    return collectors.summarize_request_pacing(
        read_table(spark, tables, "board_polls"), min_interval_seconds, pause_seconds
    )


def retry_outcomes(
    spark: SparkSession, tables: Tables, max_attempts: int = collectors.MAX_ATTEMPTS
) -> DataFrame:
    """Report how often board requests succeeded, by service and attempt number."""
    return collectors.summarize_attempts(
        read_table(spark, tables, "board_polls"), max_attempts
    )


def api_reading_agreement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure agreement between the services' readings per station, to inform the fusion weights."""
    return fusion.compute_reading_agreement(
        fusion.get_earliest_readings(fusion.extract_readings(read_polls(spark, tables)))
    )


def connection_log_outages(
    spark: SparkSession, tables: Tables, min_failures: int = services.MAX_FAILURES
) -> DataFrame:
    """Compute each collector's availability and consecutive failures from its probe log."""
    return services.compute_probe_availability(
        read_probe_logs(read_table(spark, tables, "work_files")), min_failures
    )


def cache_lookup(
    spark: SparkSession, tables: Tables, lifetime_seconds: int = services.CACHE_SECONDS
) -> DataFrame:
    """Simulate the board cache lookup for each request and classify it as a hit, an expired entry or a miss."""
    requests = read_table(spark, tables, "journey_requests")
    polls = read_table(spark, tables, "board_polls")
    return services.lookup_cached_boards(requests, polls, lifetime_seconds)
