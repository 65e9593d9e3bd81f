"""Upsert station records into the station table, matching by name or EVA number (``eva``).

The records are first aggregated into *claims*: one row per target station and EVA number, holding the latest value
of every attribute. Claims are small, use partial aggregation regardless of how many records a station has, and
can be merged with other claims in any order. This lets the batch and streaming jobs share all steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.constraints import violated_rules, station_rules
from railtide.operators.ordering import get_max_id, with_global_row_number
from railtide.operators.skew import join_with_skew_handling
from railtide.sources.schemas import TABLE_SCHEMAS

ATTRIBUTES = ("eva", "ds100", "latitude", "longitude")
# Ascending, so records with a null ``listed_at`` sort first.
RECORD_ORDER = ("listed_at", "record_id")
EVA_CONFLICT_REASON = "eva_of_another_station"
REPORT_COLUMNS = ("name", "stored_id", *ATTRIBUTES, "action")


def resolve_record_targets(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each record's ``target`` station name, ``new_eva`` flag and, if it is permanently rejected, ``reason``.

    ``new_eva`` flags an EVA number not assigned to any stored station. Its owner depends on the other records.
    """
    station_ref = F.struct("id", "name")
    by_name = stations.select("name", station_ref.alias("namesake"))
    by_eva = stations.filter(F.col("eva").isNotNull()).select(
        "eva", station_ref.alias("holder")
    )
    matched = records.join(by_name, "name", "left").join(by_eva, "eva", "left")

    target = F.coalesce(F.least("namesake", "holder")["name"], "name")
    violations = F.nullif(violated_rules(station_rules()), F.lit(""))
    return matched.select(
        *records.columns,
        target.alias("target"),
        (F.col("eva").isNotNull() & F.col("holder").isNull()).alias("new_eva"),
        F.coalesce(
            violations, F.when(F.col("holder.name") != target, EVA_CONFLICT_REASON)
        ).alias("reason"),
    )


def aggregate_claims(records: DataFrame) -> DataFrame:
    """Aggregate records that have a ``target`` into claims."""
    record_claims = records.select(
        "target",
        F.col("eva").alias("claimed_eva"),
        F.struct(*RECORD_ORDER).alias("first_claimed"),
        F.current_timestamp().alias("merged_at"),
        *(_value_with_sort_key(name).alias(name) for name in ATTRIBUTES),
    )
    return combine_claims(record_claims)


def combine_claims(claims: DataFrame) -> DataFrame:
    """Merge claims into one per target and EVA number."""
    return claims.groupBy("target", "claimed_eva").agg(
        F.min("first_claimed").alias("first_claimed"), *_latest()
    )


def resolve_eva_owners(claims: DataFrame) -> DataFrame:
    """Return the ``owner`` of each ``claimed_eva``: the target that claimed it first."""
    eva_claims = claims.filter(F.col("claimed_eva").isNotNull())
    return eva_claims.groupBy("claimed_eva").agg(
        F.min_by("target", "first_claimed").alias("owner")
    )


def get_granted_claims(claims: DataFrame) -> DataFrame:
    """Return the claims whose EVA number is null or owned by their target."""
    with_owner = join_with_skew_handling(
        claims, resolve_eva_owners(claims), "claimed_eva"
    )
    return with_owner.filter(
        F.col("owner").isNull() | (F.col("owner") == F.col("target"))
    ).drop("owner")


def get_rejected_records(resolved_records: DataFrame) -> DataFrame:
    """Return the permanently rejected records with their ``reason``."""
    return resolved_records.filter(F.col("reason").isNotNull()).select(
        *TABLE_SCHEMAS["station_records"], "reason"
    )


def get_new_eva_records(resolved_records: DataFrame) -> DataFrame:
    """Return valid records with a new EVA number. They apply only if that number is assigned to their target."""
    return resolved_records.filter(F.col("reason").isNull() & F.col("new_eva"))


def get_eva_conflict_records(
    new_eva_records: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the records whose new EVA number was assigned to another station, with their ``reason``."""
    with_owner = join_with_skew_handling(
        new_eva_records,
        resolve_eva_owners(claims).withColumnRenamed("claimed_eva", "eva"),
        "eva",
        "inner",
    )
    conflicts = with_owner.filter(F.col("owner") != F.col("target"))
    return conflicts.select(
        *TABLE_SCHEMAS["station_records"], F.lit(EVA_CONFLICT_REASON).alias("reason")
    )


def apply_claims(stations: DataFrame, claims: DataFrame) -> DataFrame:
    """Upsert claims into the stations, adding ``stored_id`` and ``action``. Inserted stations have no id yet."""
    changes = claims.groupBy(F.col("target").alias("name")).agg(
        F.struct(*_latest()).alias("change")
    )
    change = F.col("change")
    schema = TABLE_SCHEMAS["stations"]
    action = (
        F.when(F.col("id").isNull(), "inserted")
        .when(change.isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return stations.join(changes, "name", "full").select(
        "id",
        "name",
        *(
            F.coalesce(change[name]["value"].try_cast(schema[name]), name).alias(name)
            for name in ATTRIBUTES
        ),
        F.when(F.col("id").isNull(), change["merged_at"])
        .otherwise(F.col("created_at"))
        .alias("created_at"),
        F.coalesce(change["merged_at"], "updated_at").alias("updated_at"),
        F.col("id").alias("stored_id"),
        action.alias("action"),
    )


def assign_new_station_ids(merged: DataFrame, last_id: int) -> DataFrame:
    """Return only the new stations, with sequential ids after ``last_id`` assigned in name order."""
    numbered = with_global_row_number(merged.filter(F.col("id").isNull()), ["name"])
    return numbered.withColumn("id", F.col("position") + last_id).drop("position")


def fill_missing_ids(merged: DataFrame) -> DataFrame:
    """Return all merged stations, assigning unused ids to the new ones."""
    return merged.filter(F.col("id").isNotNull()).unionByName(
        assign_new_station_ids(merged, get_max_id(merged))
    )


def _value_with_sort_key(name: str) -> Column:
    """Wrap a value in a struct with its record's sort key, so that ``max`` selects the latest non-null value."""
    return F.when(
        F.col(name).isNotNull(), F.struct(*RECORD_ORDER, F.col(name).alias("value"))
    )


def _latest() -> list[Column]:
    return [F.max(name).alias(name) for name in ("merged_at", *ATTRIBUTES)]
