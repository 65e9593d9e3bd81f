"""Entry points for ingesting observations into a training set."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.draws import DEFAULT_SEED
from railtide.operators import training_sets
from railtide.operators.constraints import (
    filter_accepted,
    to_observation_columns,
    to_storage_columns,
    validate_stored_delays,
    observation_rules,
    filter_rejected,
    with_validation_result,
)
from railtide.operators.fusion import fuse_polls
from railtide.operators.ordering import with_global_row_number
from railtide.operators.synthetic import TRAFFIC_PROFILES
from railtide.plans.training_sets.table import (
    append_training_rows,
    replace_training_rows,
)
from railtide.sources.row_ids import with_row_ids
from railtide.sources.schemas import OBSERVATION_COLUMNS
from railtide.sources.store import Store
from railtide.sources.tables import (
    Tables,
    get_table_location,
    read_current,
    read_if_available,
    read_or_empty,
    read_polls,
    read_table,
    ensure_parallelism,
)
from railtide.sources.training_files import read_training_lines, filter_training_files
from railtide.sources.workspace import cached, materialize, new_folder

log = logging.getLogger(__name__)


def training_set_collect(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    size: int | None = None,
    real_share: float = 0.3,
    seed: int = DEFAULT_SEED,
    traffic: str = "independent",
) -> DataFrame:
    """Build a training set from fused real observations, capped at ``real_share`` and padded with synthetic rows.

    ``size`` defaults to one row per poll. The set is saved as a timestamped CSV snapshot that becomes the current
    ``training_rows`` in ``output``; earlier snapshots are retained. Row counts are logged and stored in ``notes``.
    """
    if size is None:
        size = (
            read_table(spark, tables, "board_polls")
            .select("poll_id")
            .distinct()
            .count()
        )
    fused = materialize(fuse_polls(read_polls(spark, tables)))
    dataset, real_count = training_sets.pad_with_synthetic(
        fused, size, real_share, seed, TRAFFIC_PROFILES[traffic]
    )
    with Store(spark, output).update() as update:
        update.replace("training_rows", with_row_ids(dataset), "csv")
        update.notes.update(real_rows=real_count, synthetic_rows=size - real_count)
    log.info("collected %d real and %d synthetic rows", real_count, size - real_count)
    return dataset


def training_file_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Incrementally load the collectors' CSV files, whose headers may differ, into one typed table.

    Invalid lines are written to ``rejected_lines`` with a reason. Previously loaded files are skipped.
    """
    store = Store(spark, output)
    new_files = store.unseen(
        filter_training_files(
            ensure_parallelism(read_table(spark, tables, "work_files"))
        ),
        "loaded_files",
        ["path"],
    )
    with cached(read_training_lines(new_files)) as lines, store.update() as update:
        append_training_rows(update, filter_accepted(lines).drop("line"))
        update.append(
            "rejected_lines", filter_rejected(lines).select("path", "line", "reason")
        )
        update.append("loaded_files", new_files.select("path", "modified_at"))
    return store.read("training_rows").select("path", *OBSERVATION_COLUMNS)


def training_merge_dedup(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge the collectors' CSV files into the training set and deduplicate the observations.

    The first run starts from the ``training_rows`` input, later runs from the set in ``output``.
    """
    store = Store(spark, output)
    incoming = filter_accepted(
        read_training_lines(
            filter_training_files(
                ensure_parallelism(read_table(spark, tables, "work_files"))
            )
        )
    )
    merged = training_sets.merge_observations(
        read_current(store, tables, "training_rows"), incoming
    )
    with store.update() as update:
        saved = replace_training_rows(update, merged)
    return saved.select(*merged.columns)


def delay_history_export(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the stored delays in the training schema, numbered and written in timestamp order.

    Null timestamps sort last. If the delay table is unavailable, the export is empty.
    """
    history = read_or_empty(spark, tables, "real_delays").select(
        "id", "station_id", *to_observation_columns()
    )
    numbered = with_global_row_number(history, [F.asc_nulls_last("observed_at"), "id"])
    export = numbered.select("id", "position", "station_id", *OBSERVATION_COLUMNS)
    return Store(spark, output).publish("training_rows", export, file_format)


def observation_constraint_check(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Validate observations against the delay table's constraints.

    Valid rows are cast to the table's column types and saved; rejected rows are saved separately.
    """
    validated = with_validation_result(
        read_table(spark, tables, "training_rows"), observation_rules()
    )
    with Store(spark, output).update() as update:
        update.replace(
            "valid_observations",
            validated.filter("valid").select("row_id", *to_storage_columns()),
        )
        update.replace(
            "rejected_observations", validated.filter("NOT valid").drop("valid")
        )
    return validated.select("row_id", "valid", "reasons")


def delay_table_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate stored delays against the constraints a database would enforce, including the station foreign key."""
    delays = read_table(spark, tables, "real_delays")
    stations = read_table(spark, tables, "stations")
    return validate_stored_delays(delays, stations).select("id", "valid", "reasons")


def load_training_data(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load all observations from the delay store or, if it is missing or empty, from the saved training set.

    The two sources are never combined; ``origin`` is ``store`` or ``file``.
    """
    sources = (
        ("store", "real_delays", to_observation_columns()),
        ("file", "training_rows", OBSERVATION_COLUMNS),
    )
    for origin, table, columns in sources:
        df = read_if_available(spark, tables, table)
        if df is not None and not df.isEmpty():
            log.info("training data comes from %s", table)
            return df.select(*columns, F.lit(origin).alias("origin"))
    raise FileNotFoundError(
        "no training data: real_delays and training_rows are both missing or empty"
    )


def training_source_fallback(spark: SparkSession, tables: Tables) -> DataFrame:
    """Simulate a failover by summarizing the training data loaded with and without the delay store."""
    failover_tables = {
        "real_delays": new_folder(spark),
        "training_rows": get_table_location(tables, "training_rows"),
    }
    summaries = [
        training_sets.summarize_load(load_training_data(spark, inputs)).select(
            F.lit(scenario).alias("scenario"), "*"
        )
        for scenario, inputs in (("store_up", tables), ("store_down", failover_tables))
    ]
    return reduce(DataFrame.unionByName, summaries)
