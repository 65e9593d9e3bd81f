"""Incrementally maintain the station table from records that arrive out of order.

A late record can be the earliest claim to an EVA number, which reassigns that number from its current owner.
Station rows are therefore never updated in place. Claims are accumulated instead, and each batch recomputes
the potentially affected stations from those claims and the initial snapshot. Only those rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators import station_merge
from railtide.operators.constraints import filter_accepted
from railtide.operators.ordering import get_max_id
from railtide.operators.skew import broadcast_if_small
from railtide.sources.revisions import STATION_REVISIONS, RevisionTable
from railtide.sources.store import Store, Update
from railtide.sources.tables import Tables, read_table
from railtide.sources.workspace import materialize

EVA_CONFLICT_REVISIONS = RevisionTable("outbid_revisions", ["record_id"])

_INITIAL_STATIONS_TABLE = "starting_stations"
_ASSIGNED_IDS_TABLE = "assigned_ids"
_LAST_ID_KEY = "last_station_id"


def start(store: Store, tables: Tables) -> None:
    """Snapshot the station table on the first run; all records are matched against this snapshot."""
    if _INITIAL_STATIONS_TABLE not in store:
        with store.update() as update:
            stations = update.replace(
                _INITIAL_STATIONS_TABLE, read_table(store.spark, tables, "stations")
            )
            initial_columns = {"stored_id": F.col("id"), "action": F.lit("unchanged")}
            STATION_REVISIONS.revise(stations.withColumns(initial_columns), update)
            update.notes[_LAST_ID_KEY] = get_max_id(stations)


def merge_batch(records: DataFrame, store: Store, update: Update) -> None:
    """Append a batch's claims, then recompute its target stations and any others claiming the same EVA numbers.

    Rejections in ``rejected_records`` are permanent. ``EVA_CONFLICT_REVISIONS`` holds records whose new EVA number
    went to another station; they are re-evaluated whenever that number is claimed.
    """
    stations = store.read(_INITIAL_STATIONS_TABLE)
    resolved = materialize(station_merge.resolve_record_targets(records, stations))
    new_claims = update.append(
        "claims",
        station_merge.aggregate_claims(filter_accepted(resolved)),
        condense=station_merge.combine_claims,
    )
    update.append("rejected_records", station_merge.get_rejected_records(resolved))
    update.append("bids", station_merge.get_new_eva_records(resolved))

    claims = update.read("claims")
    competing_claims = _filter_by_values(
        claims, "claimed_eva", new_claims.select("claimed_eva")
    )
    targets = materialize(
        new_claims.unionByName(competing_claims)
        .select(F.col("target").alias("name"))
        .distinct()
    )
    target_claims = materialize(_filter_by_values(claims, "target", targets))
    # The union may duplicate a claim, which affects neither EVA ownership nor a station's latest values.
    related_claims = materialize(
        target_claims.unionByName(
            _filter_by_values(
                claims, "claimed_eva", target_claims.select("claimed_eva")
            )
        )
    )

    eva_records = _filter_by_values(
        update.read("bids"), "eva", new_claims.select("claimed_eva")
    )
    EVA_CONFLICT_REVISIONS.revise(
        station_merge.get_eva_conflict_records(eva_records, related_claims),
        update,
        withdrawn=eva_records,
    )
    granted_claims = _filter_by_values(
        station_merge.get_granted_claims(related_claims), "target", targets
    )
    merged = materialize(
        station_merge.apply_claims(
            _filter_by_values(stations, "name", targets), granted_claims
        )
    )
    STATION_REVISIONS.revise(
        _with_stable_ids(merged, store, update), update, withdrawn=targets
    )


def build_report(store: Store) -> DataFrame:
    """Return the current stations and how each compares with the initial snapshot."""
    return STATION_REVISIONS.read(store).select(*station_merge.REPORT_COLUMNS)


def _filter_by_values(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``values`` on ``column``, broadcasting them if small to avoid a shuffle."""
    return df.join(broadcast_if_small(values.toDF(column)), column, "left_semi")


def _with_stable_ids(merged: DataFrame, store: Store, update: Update) -> DataFrame:
    """Assign ids to new stations, preserving each one's original id and creation time across batches."""
    names, without_id = merged.select("name"), merged
    if _ASSIGNED_IDS_TABLE in store:
        without_id = merged.join(
            _filter_by_values(store.read(_ASSIGNED_IDS_TABLE), "name", names),
            "name",
            "left_anti",
        )
    new_stations = station_merge.assign_new_station_ids(
        without_id, update.notes[_LAST_ID_KEY]
    )
    update.notes[_LAST_ID_KEY] += update.append(
        _ASSIGNED_IDS_TABLE, new_stations.select("name", "id", "created_at")
    ).count()
    assigned = _filter_by_values(
        update.read(_ASSIGNED_IDS_TABLE), "name", names
    ).select("name", F.struct("id", "created_at").alias("assigned"))
    stable_columns = {
        name: F.coalesce(f"assigned.{name}", name) for name in ("id", "created_at")
    }
    return (
        merged.join(assigned, "name", "left")
        .withColumns(stable_columns)
        .select(*merged.columns)
    )
