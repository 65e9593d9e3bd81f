"""Entry points for the streaming jobs.

Each job stores its tables and checkpoint in ``output`` and resumes from there. By default it processes all
available files and returns its table. If ``every`` sets a trigger interval, such as ``"1 minute"``, it runs
indefinitely. ``files_per_batch`` limits the size of a micro-batch.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.clock import DAY, utc_date
from railtide.functions.draws import DEFAULT_SEED
from railtide.functions.ensemble import FOREST
from railtide.models.ensemble import load_member
from railtide.models.scoring import ADVICE_COLUMNS, with_advice
from railtide.operators import departures, fusion, services
from railtide.operators.constraints import filter_accepted
from railtide.operators.training_sets import normalize_observations
from railtide.plans.prediction.jobs import with_forest
from railtide.plans.training_sets.table import append_training_rows
from railtide.sources.boards import read_boards
from railtide.sources.revisions import RevisionTable
from railtide.sources.schemas import FLAGS, LABEL, OBSERVATION_COLUMNS
from railtide.sources.store import Store, Update
from railtide.sources.tables import Tables, read_table, ensure_parallelism
from railtide.streaming import model_refresh, station_table
from railtide.streaming.readings import append_readings
from railtide.streaming.runner import (
    deduplicate_stream,
    first_deliveries,
    merge_into_partitions,
    read_stream,
    run_stream,
)

RESPONSE_REVISIONS = RevisionTable("answer_revisions", services.CACHE_KEY)
PERIOD_REVISIONS = RevisionTable("period_revisions", fusion.PERIOD_KEY)

_MAX_POLLS_PER_TASK = 200_000


def stream_departure_ingest(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming departure boards and append each observation exactly once."""
    store = Store(spark, output)

    def ingest_batch(polls_df: DataFrame, update: Update) -> None:
        with first_deliveries(
            _get_distinct_boards(polls_df), store, update
        ) as boards_df:
            parsed_df = departures.parse_observations(
                boards_df, read_table(spark, tables, "route_distances")
            )
            update.append("observations", filter_accepted(parsed_df))
            update.append(
                "quarantine", departures.get_quarantine_records(boards_df, parsed_df)
            )

    run_stream(
        read_stream(spark, tables, "board_polls", files_per_batch),
        store,
        ingest_batch,
        every,
    )
    return store.read("observations")


def stream_departure_scoring(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score incoming departures and append a recommendation for each.

    On the first run the forest model is copied from ``models`` if given, or trained otherwise. It is saved in the
    output folder, so the stream scores with the same model after every restart.
    """
    store = Store(spark, output)
    if models and FOREST not in store:
        with store.update() as update:
            load_member(Store(spark, models), FOREST).save(update)
    forest = load_member(with_forest(store, tables), FOREST)

    def score_batch(polls_df: DataFrame, update: Update) -> None:
        with first_deliveries(
            _get_distinct_boards(polls_df), store, update
        ) as boards_df:
            observations_df = filter_accepted(
                departures.parse_observations(
                    boards_df, read_table(spark, tables, "route_distances")
                )
            )
            scored_df = with_advice(observations_df, forest)
            update.append(
                "scored_departures",
                scored_df.select(*departures.ENTRY_KEY, *FLAGS, LABEL, *ADVICE_COLUMNS),
            )

    run_stream(
        read_stream(spark, tables, "board_polls", files_per_batch),
        store,
        score_batch,
        every,
    )
    return store.read("scored_departures")


def stream_window_fusion(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    period_seconds: int = fusion.PERIOD_SECONDS,
) -> DataFrame:
    """Maintain one fused delay per station and period. A late-arriving poll updates the period it belongs to.

    Each batch recomputes and writes only the stations and periods that it has readings for.
    """
    store = Store(spark, output)

    def fuse_batch(polls_df: DataFrame, update: Update) -> None:
        readings_df = fusion.extract_period_readings(
            ensure_parallelism(polls_df), period_seconds
        )
        affected_readings_df = append_readings(
            readings_df, fusion.PERIOD_KEY, "period_start", store, update
        )
        PERIOD_REVISIONS.revise(
            fusion.fuse_period_readings(affected_readings_df), update
        )

    run_stream(
        read_stream(spark, tables, "board_polls", files_per_batch),
        store,
        fuse_batch,
        every,
    )
    return PERIOD_REVISIONS.read(store)


def stream_api_health(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain availability and late-delivery metrics per service and 15-minute window."""
    store = Store(spark, output)
    partition_date = utc_date("period_start")

    def aggregate_batch(polls_df: DataFrame, update: Update) -> None:
        with first_deliveries(polls_df.distinct(), store, update) as new_polls_df:
            counts_df = services.build_health_counts(new_polls_df)
            merge_into_partitions(
                "api_health",
                counts_df,
                partition_date,
                services.add_up_health,
                store,
                update,
            )

    polls_df = read_stream(spark, tables, "board_polls", files_per_batch)
    run_stream(
        polls_df.select("poll_id", "api", "fetched_at", "landed_at", "http_status"),
        store,
        aggregate_batch,
        every,
    )
    return store.read("api_health")


def stream_board_cache(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    lifetime_seconds: int = services.CACHE_SECONDS,
) -> DataFrame:
    """Cache the latest response per station and service, and serve it until its TTL expires.

    The state has one entry per station and service, and each batch writes only the entries it updated. Expiry is
    evaluated on read, here as of the latest poll time.
    """
    store = Store(spark, output)
    responses_df = services.get_latest_responses(
        read_stream(spark, tables, "board_polls", files_per_batch)
    )
    run_stream(responses_df, store, RESPONSE_REVISIONS.revise, every, mode="update")
    latest_poll_time = (
        store.read(RESPONSE_REVISIONS.name).agg(F.max("last_asked_at")).scalar()
    )
    return services.read_cache(
        RESPONSE_REVISIONS.read(store), latest_poll_time, lifetime_seconds
    )


def stream_training_dedup(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming observations to a training set, dropping exact duplicates.

    Synthetic rows have no event time, so neither a watermark nor partition pruning can narrow the search for
    duplicates. The disk-backed state store serves as the index instead, at a cost of one lookup per row.
    """
    store = Store(spark, output)
    deduplicated_df = deduplicate_stream(
        normalize_observations(
            read_stream(spark, tables, "training_rows", files_per_batch)
        )
    )
    run_stream(
        deduplicated_df,
        store,
        lambda batch_df, update: append_training_rows(update, batch_df),
        every,
    )
    return store.read("training_rows").select(*OBSERVATION_COLUMNS)


def stream_station_upsert(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming records into the station table. The result matches a single merge of all records so far."""
    store = Store(spark, output)
    station_table.start(store, tables)
    records_df = read_stream(spark, tables, "station_records", files_per_batch)
    run_stream(
        records_df,
        store,
        lambda batch_df, update: station_table.merge_batch(batch_df, store, update),
        every,
    )
    return station_table.build_report(store)


def stream_model_refresh(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    retrain_after_seconds: int = DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fuse incoming polls into observations and retrain the serving ensemble on a schedule.

    Retraining is due when new polls have arrived and ``retrain_after_seconds`` have elapsed since the last attempt, in
    either wall-clock time or event time. A single poll cannot advance event time on its own. The stream writes its
    tables to ``<output>/fusion`` and keeps running during training and after training failures, which are recorded in
    ``failed_trainings``. Each new ensemble is published atomically, so scoring jobs that use ``output`` as their model
    folder always load a complete one. Returns the training history.
    """
    model_store = Store(spark, output)
    fusion_store = Store(spark, f"{model_store.folder}/fusion")
    run_stream(
        read_stream(spark, tables, "board_polls", files_per_batch),
        fusion_store,
        lambda polls_df, update: model_refresh.fuse_batch(
            polls_df, fusion_store, update
        ),
        every,
        alongside=lambda: model_refresh.retrain_if_due(
            model_store, fusion_store.folder, tables, retrain_after_seconds, seed
        ),
    )
    return model_refresh.read_training_history(model_store)


def _get_distinct_boards(polls_df: DataFrame) -> DataFrame:
    """Deduplicate a batch's boards, repartitioning a large backlog to a multiple of the core count to limit task size.

    Cached boards take several times their shuffle size, so the session's shuffle partitions would be too large.
    """
    boards_df = departures.deduplicate_boards(
        read_boards(ensure_parallelism(polls_df), departures.OBSERVATION_FIELDS)
    )
    num_polls = polls_df.count()
    num_cores = polls_df.sparkSession.sparkContext.defaultParallelism
    if num_polls <= _MAX_POLLS_PER_TASK:
        return boards_df
    return boards_df.repartition(
        math.ceil(num_polls / (num_cores * _MAX_POLLS_PER_TASK)) * num_cores, "poll_id"
    )
