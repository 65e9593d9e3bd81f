"""Ensemble refresh in two parts: a stream that fuses polls, and a trainer that consumes its output.

Each part publishes to its own folder. The trainer reads the latest published snapshot of the observations, so
training never blocks the stream.
"""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators import fusion
from railtide.operators.departures import VISIT_KEY
from railtide.plans.prediction.refresh import refresh
from railtide.sources.revisions import RevisionTable
from railtide.sources.store import Store, Update
from railtide.sources.tables import (
    Tables,
    read_table,
    create_small_table,
    ensure_parallelism,
)
from railtide.streaming.readings import append_readings

log = logging.getLogger(__name__)

FUSED_REVISIONS = RevisionTable("fused_revisions", VISIT_KEY)
# The current event time is the latest timestamp with this many distinct request times at or after it.
EVENT_TIME_QUORUM = 5


def fuse_batch(polls_df: DataFrame, store: Store, update: Update) -> None:
    """Append a batch's readings, write a new revision of each affected visit, and advance event time."""
    readings_df = append_readings(
        fusion.extract_readings(ensure_parallelism(polls_df)),
        VISIT_KEY,
        "cycle_id",
        store,
        update,
    )
    FUSED_REVISIONS.revise(fusion.fused_observations(readings_df), update)
    request_times_df = readings_df.select(
        F.unix_seconds("fetched_at").alias("seconds")
    ).distinct()
    latest_times = {
        row["seconds"]
        for row in request_times_df.orderBy(F.desc("seconds")).head(EVENT_TIME_QUORUM)
    }
    update.notes["newest_times"] = sorted(
        latest_times.union(update.notes.get("newest_times", []))
    )[-EVENT_TIME_QUORUM:]


def retrain_if_due(
    model_store: Store,
    fusion_folder: str,
    tables: Tables,
    interval_seconds: int,
    seed: int,
) -> None:
    """Train and publish a new ensemble if one is due. On failure, record the error and keep serving the old ensemble."""
    fusion_store = Store(model_store.spark, fusion_folder)
    if FUSED_REVISIONS.name not in fusion_store:
        return
    event_time = min(fusion_store.notes["newest_times"], default=0)
    attempt = {
        "version": fusion_store.version,
        "data_clock": event_time,
        "wall_clock": time.time(),
    }
    if not _is_retrain_due(attempt, model_store.notes, interval_seconds):
        return
    generation = model_store.notes.get("generation", 0) + 1
    metadata_columns = [
        F.lit(generation).alias("generation"),
        F.timestamp_seconds(F.lit(event_time)).alias("trained_through"),
    ]
    try:
        with model_store.update() as update:
            comparison_df = refresh(
                update,
                read_table(model_store.spark, tables, "training_rows"),
                FUSED_REVISIONS.read(fusion_store),
                seed,
            )
            update.append("trainings", comparison_df.select(*metadata_columns, "*"))
            update.notes.update(generation=generation, last_attempt=attempt)
    except Exception as error:
        log.exception("training generation %d failed", generation)
        failure_df = create_small_table(
            model_store.spark,
            [{"error": f"{type(error).__name__}: {error}"}],
            "error string",
        )
        with model_store.update() as update:
            update.append("failed_trainings", failure_df.select(*metadata_columns, "*"))
            update.notes["last_attempt"] = attempt


def read_training_history(model_store: Store) -> DataFrame:
    """Return the per-model results of each training run, with a ``serving`` flag marking the current ensemble."""
    if "trainings" not in model_store:
        raise RuntimeError(
            f"no training has succeeded: {model_store.read('failed_trainings').first()['error']}"
        )
    return model_store.read("trainings").withColumn(
        "serving", F.col("generation") == model_store.notes["generation"]
    )


def _is_retrain_due(attempt: dict, notes: dict, interval_seconds: int) -> bool:
    """Return whether there is new data and event time or wall-clock time has moved by the interval.

    The interval is ignored while no ensemble is serving.
    """
    last_attempt = notes.get("last_attempt")
    if last_attempt is None:
        return True
    elapsed_seconds = max(
        abs(attempt[clock] - last_attempt[clock])
        for clock in ("data_clock", "wall_clock")
    )
    return attempt["version"] > last_attempt["version"] and (
        elapsed_seconds >= interval_seconds or "generation" not in notes
    )
