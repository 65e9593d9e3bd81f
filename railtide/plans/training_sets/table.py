"""Write observations to the ``training_rows`` table consumed by the model jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.ordering import with_sequential_id
from railtide.sources.row_ids import null_aware_hash
from railtide.sources.schemas import OBSERVATION_COLUMNS
from railtide.sources.store import Update

_APPENDED_ROWS_KEY = "appended_rows"


def replace_training_rows(update: Update, observations: DataFrame) -> DataFrame:
    """Overwrite the training set with already deduplicated observations and return the written rows."""
    row_id = null_aware_hash(*OBSERVATION_COLUMNS).alias("row_id")
    return update.replace(
        "training_rows", observations.select(row_id, _batch_id(update), "*")
    )


def append_training_rows(update: Update, observations: DataFrame) -> None:
    """Append observations as a new batch, continuing the row id sequence from the previous batch."""
    offset = update.notes.get(_APPENDED_ROWS_KEY, 0)
    numbered = with_sequential_id(observations, "row_id", offset).select(
        "row_id", _batch_id(update), *observations.columns
    )
    update.notes[_APPENDED_ROWS_KEY] = (
        offset + update.append("training_rows", numbered).count()
    )


def _batch_id(update: Update) -> Column:
    return F.lit(update.version).cast("long").alias("batch_id")
