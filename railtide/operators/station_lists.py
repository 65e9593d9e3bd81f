"""Station enrichment, name correction, search and lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.skew import first_per_key, last_per_key, join_with_skew_handling
from railtide.sources.boards import PRIMARY_SERVICE, XML_SERVICE
from railtide.sources.replies import XML_STATION_FIELDS, parse_replies
from railtide.sources.workspace import materialize


def build_live_station_list(
    stations: DataFrame, replies: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Enrich each station with the preferred service's latest reply and correct known wrong names.

    A station without a reply falls back to its stored name and EVA number.
    """
    preferred_replies = _with_correct_name(
        materialize(_get_preferred_replies(replies)), fixes
    )
    is_corrected = F.col("correct_name").isNotNull()
    reason = F.concat(
        F.lit("API returned "), "replied.name", F.lit(" for "), "asked_name"
    )
    return stations.join(
        preferred_replies, F.col("name") == F.col("asked_name"), "left"
    ).select(
        F.col("id").alias("station_id"),
        F.coalesce("correct_name", _reply_value_or_stored("name")).alias("name"),
        _source(),
        "replied.api_id",
        _reply_value_or_stored("eva").alias("eva"),
        "replied.ds100",
        "replied.latitude",
        "replied.longitude",
        F.when(is_corrected, F.col("replied.name")).alias("original_name"),
        is_corrected.alias("corrected"),
        F.when(is_corrected, reason).alias("correction_reason"),
    )


def describe_stations(stations: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each station's name and codes, all from its latest XML reply or, without one, all from the table."""
    latest_replies = _get_preferred_replies(replies.filter(F.col("api") == XML_SERVICE))
    return stations.join(
        latest_replies, F.col("name") == F.col("asked_name"), "left"
    ).select(
        F.col("id").alias("station_id"),
        *(_reply_value_or_stored(name).alias(name) for name in XML_STATION_FIELDS),
        _source(),
        "reply_id",
    )


def search_records(records: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Match record names against case-insensitive regexes in one scan, returning a row per pattern and match."""
    patterns = [patterns] if isinstance(patterns, str) else dict.fromkeys(patterns)
    matches = F.array(
        *(
            F.when(F.col("name").rlike(f"(?iud){pattern}"), pattern)
            for pattern in patterns
        )
    )
    matched_pattern = F.explode(F.array_compact(matches.cast("array<string>"))).alias(
        "pattern"
    )
    return records.select(matched_pattern, "record_id", "name", "city")


def resolve_requests(
    requests: DataFrame, stations: DataFrame, id_col: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Look up each request's station by exact name, returning the id and details of the lowest-id match, if any."""
    candidates = stations.select(
        F.col("name").alias("station_name"), id_col, *detail_cols
    )
    lookup = first_per_key(candidates, ["station_name"], [id_col])
    resolved = join_with_skew_handling(
        requests.select("request_id", "station_name").distinct(), lookup, "station_name"
    )
    is_found = F.col(id_col).isNotNull().alias("found")
    return resolved.select("request_id", "station_name", is_found, id_col, *detail_cols)


def _get_preferred_replies(replies: DataFrame) -> DataFrame:
    priority_order = [F.col("api") == PRIMARY_SERVICE, "fetched_at", "reply_id"]
    return last_per_key(parse_replies(replies), ["asked_name"], priority_order)


def _with_correct_name(replies: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``correct_name`` from the oldest exact-match rule, falling back to the oldest substring rule."""
    oldest_fix = F.min_by("correct_name", "fix_id")
    global_fixes = fixes.filter(F.col("asked_name").isNull())
    exact_fixes = global_fixes.groupBy("api_name").agg(
        oldest_fix.alias("by_whole_name")
    )
    # One station may have very many rules, so the rules are the skewed side of the join.
    station_fixes = join_with_skew_handling(
        fixes, replies.select("asked_name", "replied.name"), "asked_name", "inner"
    )
    substring_fixes = (
        station_fixes.filter(F.contains("name", "api_name"))
        .groupBy("asked_name")
        .agg(oldest_fix.alias("by_fragment"))
    )

    joined = replies.join(substring_fixes, "asked_name", "left").withColumn(
        "api_name", F.col("replied.name")
    )
    correct_name = F.coalesce("by_whole_name", "by_fragment").alias("correct_name")
    return join_with_skew_handling(joined, exact_fixes, "api_name").select(
        *replies.columns, correct_name
    )


def _reply_value_or_stored(name: str) -> Column:
    return F.when(F.col("replied").isNotNull(), F.col("replied")[name]).otherwise(
        F.col(name)
    )


def _source() -> Column:
    return F.coalesce("api", F.lit("local")).alias("source")
