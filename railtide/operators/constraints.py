"""Station and delay table constraints. File storage does not enforce them, so rows are validated before writing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.skew import join_with_skew_handling
from railtide.sources.schemas import NUMERIC_COLUMNS, OBSERVATION_SCHEMA, TABLE_SCHEMAS

# Maximum lengths of the string columns, in characters.
MAX_LENGTH = {"name": 100, "eva": 10, "ds100": 5, "source": 20}
# The smallest magnitude that rounds to 10,000.00 and so overflows decimal(6,2).
_DECIMAL_OVERFLOW = 9999.995


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules whose condition is true. Null is not a violation."""
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def station_rules() -> dict[str, Column]:
    """Return the station table's row-level violation conditions, keyed by rule name."""
    return {
        "name_null": F.col("name").isNull(),
        "name_length": F.length("name") > MAX_LENGTH["name"],
        "eva_length": F.length("eva") > MAX_LENGTH["eva"],
        "ds100_length": F.length("ds100") > MAX_LENGTH["ds100"],
        "latitude_range": F.abs("latitude") >= 100,
        "longitude_range": F.abs("longitude") >= 1000,
    }


def observation_rules() -> dict[str, Column]:
    """Return the delay table's row-level violation conditions, keyed by rule name."""
    return {
        "hour_range": ~F.col("time_of_day").between(0, 23),
        "weekday_range": ~F.col("day_of_week").between(0, 6),
        "distance_overflow": F.abs("distance_km") >= _DECIMAL_OVERFLOW,
        "delay_overflow": F.abs("delay_minutes") >= _DECIMAL_OVERFLOW,
        "source_length": F.length("source") > MAX_LENGTH["source"],
    }


def with_validation_result(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons`` (the violated rules) and ``valid`` (true if there are none)."""
    return df.withColumn("reasons", violated_rules(rules)).withColumn(
        "valid", F.col("reasons") == ""
    )


def validate_station_records(records: DataFrame) -> DataFrame:
    """Apply the station rules and flag records that duplicate an earlier record's name or EVA number."""
    rules, joined = station_rules(), records
    for column in ("name", "eva"):
        grouped = records.filter(F.col(column).isNotNull()).groupBy(column)
        key_counts = grouped.agg(
            F.min("record_id").alias(f"first_with_{column}"), F.count("*").alias("uses")
        )
        joined = join_with_skew_handling(
            joined, key_counts.filter("uses > 1").drop("uses"), column
        )
        rules[f"{column}_repeated"] = F.col(f"first_with_{column}") < F.col("record_id")
    return with_validation_result(joined, rules).select(
        *records.columns, "valid", "reasons"
    )


def validate_stored_delays(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Validate delay rows against the table's rules and the ``station_id`` foreign key."""
    station_ids = stations.select(
        F.col("id").alias("station_id"), F.lit(True).alias("has_station")
    )
    is_orphaned = F.col("station_id").isNotNull() & F.col("has_station").isNull()
    rules = {"station_unknown": is_orphaned, **observation_rules()}
    validated = with_validation_result(
        delays.join(station_ids, "station_id", "left"), rules
    )
    return validated.select(*delays.columns, "valid", "reasons")


def to_storage_columns() -> list[Column]:
    """Map observation columns to the delay table's names and types: two decimal places and boolean flags."""
    numeric_cols = [
        F.col(name).cast(TABLE_SCHEMAS["real_delays"][name]).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    return [*numeric_cols, F.col("source"), F.col("observed_at").alias("api_timestamp")]


def to_observation_columns() -> list[Column]:
    """Map delay table columns to the training schema: doubles and 0/1 flags."""
    numeric_cols = [
        F.col(name).cast(OBSERVATION_SCHEMA[name]).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    return [*numeric_cols, F.col("source"), F.col("api_timestamp").alias("observed_at")]
