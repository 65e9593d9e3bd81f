"""Incrementally ingest polls into the station and delay tables, skipping processed polls and stored visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators import delay_ingest, departures
from railtide.operators.constraints import filter_accepted
from railtide.operators.departures import OBSERVATION_FIELDS, VISIT_KEY
from railtide.operators.ordering import get_max_id, with_sequential_id
from railtide.operators.skew import broadcast_if_small
from railtide.sources.boards import read_boards
from railtide.sources.store import Store, Update
from railtide.sources.tables import (
    Tables,
    create_empty_table,
    get_table_location,
    read_if_present,
    ensure_parallelism,
)
from railtide.sources.targets import Target
from railtide.sources.workspace import cached, materialize

# Listed in write order, because delay rows reference their station.
_TABLES = {
    "stations": delay_ingest.STATIONS_SCHEMA,
    "real_delays": delay_ingest.DELAYS_SCHEMA,
}
_PENDING_WRITE_KEY = "undelivered"


def create_managed_tables(store: Store, tables: Tables) -> None:
    """Initialize missing store tables from the input tables, or as empty tables if there is no input.

    A Parquet delay history is referenced in place. All other inputs are copied.
    """
    inputs = {
        name: read_if_present(store.spark, tables, name)
        for name in _TABLES
        if name not in store
    }
    if not inputs:
        return
    with store.update() as update:
        for name, df in inputs.items():
            initial_df = delay_ingest.conform_to_schema(
                create_empty_table(store.spark, name) if df is None else df,
                _TABLES[name],
            )
            if (
                name == "real_delays"
                and df is not None
                and get_table_location(tables, name).endswith(".parquet")
            ):
                update.adopt(name, get_table_location(tables, name), initial_df.schema)
            else:
                update.replace(name, initial_df)


def append_to_managed_tables(polls: DataFrame, routes: DataFrame, store: Store) -> None:
    """Commit the new station and delay rows atomically with the ingestion state."""
    with store.update() as update:
        for name, df in _prepare_new_rows(polls, routes, store, store, update).items():
            update.append(name, df)


def append_to_target(
    polls: DataFrame, routes: DataFrame, target: Target, journal: Store
) -> None:
    """Append new rows to external tables that cannot be committed atomically with the ingestion state.

    Rows and their ids are first committed to a write-ahead journal. If a run is interrupted while appending,
    the next run writes only the missing ids. No other writer may append to the target in between.
    """
    target.create_absent(*_TABLES)
    if journal.notes.get(_PENDING_WRITE_KEY):
        _flush_journal(journal, target)
    with journal.update() as update:
        for name, df in _prepare_new_rows(
            polls, routes, target, journal, update
        ).items():
            update.replace(f"latest_{name}", df)
        update.notes[_PENDING_WRITE_KEY] = True
    _flush_journal(journal, target)


def _flush_journal(journal: Store, target: Target) -> None:
    for name in _TABLES:
        pending = journal.read(f"latest_{name}")
        min_id = pending.agg(F.min("id")).first()[0]
        if min_id is not None:
            existing_ids = materialize(
                target.read(name).filter(F.col("id") >= min_id).select("id")
            )
            target.append(
                name, pending.join(broadcast_if_small(existing_ids), "id", "left_anti")
            )
    with journal.update() as update:
        update.notes[_PENDING_WRITE_KEY] = False


def _prepare_new_rows(
    polls: DataFrame,
    routes: DataFrame,
    tables: Store | Target,
    store: Store,
    update: Update,
) -> dict[str, DataFrame]:
    """Return the new rows per table, and stage quarantine records, stored visits and processed polls in ``update``."""
    polls = _get_unprocessed_polls(polls, store)
    stations = tables.read("stations")
    with (
        cached(read_boards(ensure_parallelism(polls), OBSERVATION_FIELDS)) as boards,
        cached(
            store.unseen(departures.choose_boards(boards), "stored_visits", VISIT_KEY)
        ) as selected_boards,
    ):
        validated = delay_ingest.validate_storage_constraints(
            departures.parse_observations(selected_boards, routes)
        )
        accepted = with_sequential_id(
            filter_accepted(validated), "id", get_max_id(tables.read("real_delays"))
        )
        update.append(
            "quarantine",
            store.unseen(
                departures.get_quarantine_records(boards, validated),
                "quarantine",
                ["poll_id"],
            ),
        )
        ingested_visits = selected_boards.select(*VISIT_KEY, "poll_id").join(
            accepted.select("poll_id").distinct(), "poll_id", "left_semi"
        )
        # A selected poll with no accepted rows leaves its visit open and must be re-evaluated against later polls.
        pending_polls = selected_boards.join(
            update.append("stored_visits", ingested_visits), "poll_id", "left_anti"
        )
        update.append(
            "handled_polls",
            polls.select("poll_id").join(pending_polls, "poll_id", "left_anti"),
        )

    new_stations = delay_ingest.build_new_stations(accepted, stations)
    station_lookup = stations.select("id", "name").union(
        new_stations.select("id", "name")
    )
    return {
        "stations": new_stations,
        "real_delays": delay_ingest.to_delay_rows(accepted, station_lookup),
    }


def _get_unprocessed_polls(polls: DataFrame, store: Store) -> DataFrame:
    """Find unprocessed polls by id alone, then filter on their id range so the scan can skip older response bodies."""
    if "handled_polls" not in store:
        return polls
    new_ids = materialize(
        store.unseen(polls.select("poll_id"), "handled_polls", ["poll_id"])
    )
    min_id, max_id = new_ids.agg(F.min("poll_id"), F.max("poll_id")).first()
    in_range = polls.filter(F.col("poll_id").between(F.lit(min_id), F.lit(max_id)))
    return in_range.join(broadcast_if_small(new_ids), "poll_id", "left_semi")
