"""Corpus table reader, word splitting, and keys for joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.sources.tables import Tables, get_table_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["key", "tag"]

_NULL_ID_SORT_KEY = 2**63 - 1


def read_corpus_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table with its stored schema."""
    return spark.read.parquet(get_table_location(tables, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def wrap_with_key(docs: DataFrame, *extra_hash_columns: Column) -> DataFrame:
    """Return ``(key, tag, row)``, nesting each document in a struct to avoid collisions with an operator's columns.

    ``KEY_COLUMNS`` orders documents by ``doc_id``, nulls last. Rows with duplicate or null ids are distinguished by a
    hash of their text and ``extra_hash_columns``, so only duplicate rows share a key.
    """
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(_NULL_ID_SORT_KEY)).alias("key"),
        F.xxhash64(doc_id.isNull(), "text", *extra_hash_columns).alias("tag"),
        F.struct("*").alias("row"),
    )


def unwrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which are computed first to avoid name shadowing."""
    extra_struct = F.struct(
        *(value.alias(name) for name, value in extra_columns.items())
    )
    return df.select("row", extra_struct.alias("added")).select("row.*", "added.*")
