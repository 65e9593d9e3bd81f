"""Find the *moves* in an ordered list of station records: those that add a station or change its EVA number.

A record is a move if its EVA number (``eva``) is unassigned at that point or, if it has none, if its name is new.
This depends on earlier moves, so the records must be replayed in order. Three techniques keep this parallel:

* records whose EVA number provably is never reassigned are filtered out;
* the rest form groups (connected components) that share no name or EVA number and are replayed independently;
* a group too large for one task is split into chunks (the ``stretch`` column). These are replayed in parallel from
  an assumed start state, then again from the state that their moves imply, until the states converge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.operators.components import connected_components
from railtide.operators.skew import broadcast_if_small, last_per_key, max_task_rows
from railtide.sources.workspace import materialize

# Record steps start at 1. Rows at step 0 hold the state of the stations before the first record.
INITIAL_STEP = 0
_CHUNK_KEY = ["group", "stretch"]


def find_moves(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records that are moves. Both inputs and the result have the columns ``step``, ``name`` and ``eva``."""
    max_rows = max_task_rows(records.sparkSession)
    grouped = _with_component_id(
        materialize(stored.unionByName(_find_candidate_moves(stored, records)))
    )
    oversized_groups = materialize(
        grouped.groupBy("group")
        .count()
        .filter(F.col("count") > max_rows)
        .select("group")
    )
    moves = _step_through(
        grouped.join(oversized_groups, "group", "left_anti").withColumn(
            "stretch", F.lit(0)
        )
    )
    if not oversized_groups.isEmpty():
        moves = moves.unionByName(
            _resolve_moves_in_chunks(grouped.join(oversized_groups, "group"), max_rows)
        )
    return materialize(moves.select(*records.columns))


def _find_candidate_moves(stored: DataFrame, records: DataFrame) -> DataFrame:
    with_eva = records.filter(F.col("eva").isNotNull())
    # A stored station never listed under another EVA number keeps its own, so that number cannot be reassigned.
    eva_ranges = with_eva.groupBy("name").agg(
        F.min("eva").alias("lowest"), F.max("eva").alias("highest")
    )
    has_single_eva = F.least("eva", "lowest") == F.greatest("eva", "highest")
    stable_evas = (
        stored.join(eva_ranges, "name", "left").filter(has_single_eva).select("eva")
    )
    # A record without an EVA number can only add a new name, so only the first one per name is a candidate.
    without_eva = (
        records.filter(F.col("eva").isNull())
        .groupBy("name", "eva")
        .agg(F.min("step").alias("step"))
    )
    return with_eva.join(stable_evas, "eva", "left_anti").unionByName(without_eva)


def _with_component_id(steps: DataFrame) -> DataFrame:
    # A hash collision only merges two groups, which does not affect the result.
    name_node = F.xxhash64(F.lit("name"), "name")
    eva_node = F.xxhash64(F.lit("eva"), "eva")
    edges = steps.filter(F.col("eva").isNotNull()).select(
        name_node.alias("a"), eva_node.alias("b")
    )
    labelled = steps.join(
        connected_components(edges), name_node == F.col("node"), "left"
    )
    return labelled.select(
        F.coalesce("component", name_node).alias("group"), *steps.columns
    )


def _resolve_moves_in_chunks(steps: DataFrame, length: int) -> DataFrame:
    """Find the moves in oversized groups by fixed-point iteration over chunks of ``length`` steps.

    A chunk with the correct start state yields the correct moves, so each iteration finalizes at least one more
    chunk, and converged states are correct. An iteration replays only the chunks whose start state changed, so
    each record is processed about twice even when a chain of EVA changes spans all chunks.
    """
    chunked = materialize(steps.withColumn("stretch", F.ceil(F.col("step") / length)))
    stored = chunked.filter(F.col("step") == INITIAL_STEP)
    records = chunked.filter(F.col("step") > INITIAL_STEP)
    states = _get_chunk_start_states(records, stored)
    moves = materialize(_step_through(states.unionByName(records)))
    while True:
        new_states = _get_chunk_start_states(records, stored.unionByName(moves))
        state_diff = (
            states.union(new_states)
            .groupBy(*new_states.columns)
            .count()
            .filter(F.col("count") == 1)
        )
        stale_chunks = materialize(state_diff.select(*_CHUNK_KEY).distinct())
        if stale_chunks.isEmpty():
            return moves
        stale_chunks = broadcast_if_small(stale_chunks)
        new_moves = _step_through(
            new_states.unionByName(records).join(stale_chunks, _CHUNK_KEY, "left_semi")
        )
        states = new_states
        moves = materialize(
            moves.join(stale_chunks, _CHUNK_KEY, "left_anti").unionByName(new_moves)
        )


def _get_chunk_start_states(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return each chunk's start state: the stations that hold one of its names or EVA numbers when it begins.

    Only a station's last move in each chunk matters, so the windows process about one row per chunk.
    """
    next_move_chunk = F.lead("stretch").over(
        Window.partitionBy("name").orderBy("stretch")
    )
    last_moves = last_per_key(history, ["name", "stretch"], ["step"]).withColumn(
        "until", next_move_chunk
    )
    assignments = last_moves.withColumn(
        "tenure", F.struct("step", "name", "eva", "until")
    )

    def find_owners(key: str) -> DataFrame:
        lookups = (
            records.filter(F.col(key).isNotNull()).select(*_CHUNK_KEY, key).distinct()
        )
        assigned = assignments.filter(F.col(key).isNotNull()).select(
            "stretch", key, "tenure"
        )
        window = (
            Window.partitionBy(key)
            .orderBy("stretch")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        matched = lookups.unionByName(assigned, allowMissingColumns=True).withColumn(
            "last", F.max("tenure").over(window)
        )
        is_active = F.col("last").isNotNull() & (
            F.coalesce("last.until", "stretch") >= F.col("stretch")
        )
        return matched.filter(F.col("group").isNotNull() & is_active).select(
            *_CHUNK_KEY, "last.name", "last.eva"
        )

    return materialize(
        find_owners("name")
        .union(find_owners("eva"))
        .distinct()
        .withColumn("step", F.lit(INITIAL_STEP))
    )


def _step_through(steps: DataFrame) -> DataFrame:
    """Replay each chunk in step order and return its moves, keeping only the chunk's EVA assignments as state."""

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def filter_moves(batches):
        current_key = None
        eva_by_name = {}
        used_evas = set()
        for batch in batches:
            is_move = []
            for *chunk_key, step, name, eva in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if chunk_key != current_key:
                    current_key = chunk_key
                    eva_by_name = {}
                    used_evas = set()
                is_move.append(
                    step != INITIAL_STEP
                    and (
                        name not in eva_by_name if eva is None else eva not in used_evas
                    )
                )
                if step == INITIAL_STEP or is_move[-1]:
                    used_evas.discard(eva_by_name.get(name))
                    used_evas.add(eva)
                    eva_by_name[name] = eva
            yield batch.filter(is_move)

    df = steps.select(*_CHUNK_KEY, "step", "name", "eva")
    return (
        df.repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY, "step")
        .mapInArrow(filter_moves, df.schema)
    )
