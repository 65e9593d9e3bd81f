"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage's result is written as Parquet to the shared folder and read back by the next.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.llm.bpe import Tokenizer, encode_documents
from railtide.llm.corpus import WORD_PATTERN, read_corpus_table, text_or_empty
from railtide.llm.jaccard_join import jaccard_join
from railtide.llm.line_dedup import remove_repeated_lines
from railtide.llm.quality_rules import passes_rules
from railtide.llm.queries import training_mix
from railtide.llm.scratch import persist_to_scratch
from railtide.session import build_session
from railtide.sources.tables import ensure_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including null and empty texts. Other rows are unchanged."""
    return docs.filter(passes_rules(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents that lose all their words, and update ``n_chars``.

    Documents with no removed lines pass through unchanged, including null, empty and duplicate ones.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", other_columns), min_lines=1
    )
    is_unchanged = F.col("n_removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of similar documents, and a repeated row once. Texts without words stay."""
    return jaccard_join(docs).representatives()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document up to twice, so that the sources reach their weights. Texts without words are not taken."""
    return training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, packed ``token_ids``, ``n_tokens`` and a ``decodes_to_text`` flag per row.

    Null or empty text yields no tokens. Duplicate rows are encoded separately.
    """
    rows = ensure_parallelism(docs).select(
        "doc_id",
        "source",
        "text",
        F.xxhash64(text_or_empty().cast("binary")).alias("checksum"),
    )
    encoded = encode_documents(
        rows, Tokenizer.load(), keep=("doc_id", "source", "checksum"), round_trip=True
    )
    checksum_matches = F.xxhash64("decoded") == F.col("checksum")
    return encoded.select(
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        checksum_matches.alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = persist_to_scratch(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
