"""Helpers for building small test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from railtide.llm.quality_rules import STOP_WORDS

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Column names that the operators use themselves, plus two that require escaping.
CONFLICTING_COLUMN_NAMES = "key tag row spans size node copies shard score kept n_words n_tokens n_bytes removed_runs a.b `c".split()


def frame(spark, rows: list[dict], schema: pa.Schema):
    """Create a DataFrame from the rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return frame(
        spark, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int) -> str:
    """Generate text from random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    stop_words = STOP_WORDS["en"].split()

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        return rng.choice(stop_words) if rng.random() < 0.25 else pseudo_word

    return " ".join(generate_word() for _ in range(n_words))
