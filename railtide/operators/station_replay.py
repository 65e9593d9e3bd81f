"""Replay station records with sequential semantics: each record sees the effects of all earlier ones.

Once the records that insert a station or change its EVA number are known (see ``station_moves``), every outcome
can be derived with joins and running aggregates, which spread a skewed station across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.constraints import station_rules, with_validation_result
from railtide.operators.ordering import OrderedGroups, with_global_row_number
from railtide.operators.skew import join_with_skew_handling
from railtide.operators.station_merge import RECORD_ORDER
from railtide.operators.station_moves import INITIAL_STEP, find_moves

_CODE_COLUMNS = ("eva", "ds100")
# Non-record rows have a null record_id, so they sort before the record with the same step.
_REPLAY_ORDER = ["step", "record_id"]


def resolve_record_outcomes(stations: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record with its replay ``step``, ``outcome`` and ``target`` station name."""
    validated = with_validation_result(records, station_rules())
    valid = with_global_row_number(
        validated.filter("valid").select(*records.columns), RECORD_ORDER, "step"
    )
    existing = stations.select(
        F.lit(INITIAL_STEP).cast("long").alias("step"), "name", "eva", "id"
    )
    moves = find_moves(existing.drop("id"), valid.select("step", "name", "eva"))

    history = existing.unionByName(moves, allowMissingColumns=True)
    # Struct comparison gives creation order: existing stations by id, then new ones by insertion step.
    creation_order = history.groupBy("name").agg(
        F.min(F.struct("step", "id", "name")).alias("station")
    )
    matched = join_with_skew_handling(
        _with_eva_owner(
            valid, join_with_skew_handling(history, creation_order, "name")
        ),
        creation_order,
        "name",
    )

    name_match = F.when(F.col("station.step") <= F.col("step"), F.col("station"))
    target = F.least(name_match, "holder")["name"]
    outcome = (
        F.when(F.col("station.step") == F.col("step"), "inserted")
        .when(F.col("holder.name") != target, "conflict")
        .otherwise("updated")
    )
    outcomes = matched.select(
        *valid.columns, outcome.alias("outcome"), target.alias("target")
    )
    invalid = validated.filter("NOT valid").select(
        *records.columns, F.lit("invalid").alias("outcome")
    )
    return outcomes.unionByName(invalid, allowMissingColumns=True)


def get_applied_records(outcomes: DataFrame) -> DataFrame:
    """Return the records that inserted or updated their target station."""
    return outcomes.filter(F.col("outcome").isin("inserted", "updated"))


def build_replay_report(stations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report each record's outcome and its station's codes immediately after that record."""

    def code_update(code: str) -> Column:
        is_applied = F.col("target").isNotNull() & ~F.col("outcome").eqNullSafe(
            "conflict"
        )
        return F.when(is_applied & F.col(code).isNotNull(), F.struct("step", code))

    initial_state = stations.select(
        F.col("name").alias("target"), F.lit(INITIAL_STEP).alias("step"), *_CODE_COLUMNS
    )
    steps = outcomes.select("record_id", "outcome", *initial_state.columns).unionByName(
        initial_state, allowMissingColumns=True
    )
    code_updates = {f"last_{code}": code_update(code) for code in _CODE_COLUMNS}
    forward_filled = (
        OrderedGroups.of(steps, ["target"], _REPLAY_ORDER)
        .running(maxima=code_updates)
        .rows
    )
    return forward_filled.filter(F.col("record_id").isNotNull()).select(
        "record_id",
        "outcome",
        F.col("target").alias("station_name"),
        *(
            F.col(f"last_{code}.{code}").alias(f"{code}_after")
            for code in _CODE_COLUMNS
        ),
    )


def _with_eva_owner(records: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``holder`` with an as-of join: the station that owns the record's EVA number just after that record."""
    assignments = history.filter(F.col("eva").isNotNull()).select(
        "eva", "step", F.struct("step", "station").alias("to")
    )
    timelines = OrderedGroups.sliced(
        records.unionByName(assignments, allowMissingColumns=True),
        ["eva"],
        _REPLAY_ORDER,
    )
    matched = timelines.running(maxima={"last": F.col("to")}).rows.filter(
        F.col("record_id").isNotNull()
    )
    return matched.select(*records.columns, F.col("last.station").alias("holder"))
