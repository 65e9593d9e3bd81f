"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtide.llm.bpe import Tokenizer, encode_documents
from railtide.llm.corpus import read_corpus_table
from railtide.llm.html_extraction import extract_main_text
from railtide.llm.jaccard_join import jaccard_join
from railtide.llm.line_dedup import remove_repeated_lines
from railtide.llm.mixing import Mix, mix_sources
from railtide.llm.nearest_neighbours import find_nearest_neighbours
from railtide.llm.quality_classifier import classify_quality
from railtide.llm.quality_rules import BASE_RULES, apply_rules
from railtide.llm.substring_dedup import remove_repeated_substrings
from railtide.llm.token_counts import count_tokens, split_title_and_body
from railtide.sources.tables import Tables, ensure_parallelism


def substring_removals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, tables, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_mix(docs: DataFrame) -> Mix:
    """Build a training mix with a budget of 150% of the corpus, using each document at most twice.

    Source weights cycle through 3, 1, 2 in name order, nulls last.
    """
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % 3
    return mix_sources(
        docs, weights=F.lit([3, 1, 2])[weight_index], budget=1.5, max_repeats=2
    )


def mix_usage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its assigned shards."""
    return training_mix(read_corpus_table(spark, tables, "documents")).usage()


def near_duplicate_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, tables, "documents"), n=5, threshold=0.75
    ).components()


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score document quality from text and site. There is no URL, so ``source`` is the host and ``lang`` the path."""
    labels = read_corpus_table(spark, tables, "labels")
    return classify_quality(
        _read_documents(spark, tables), labels, host="source", path="lang"
    )


def rule_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's text counts, whether it fails a base rule, and whether it passes all default rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(_read_documents(spark, tables)).select(
        "doc_id", *count_cols, base_failed, "kept", "failed_rules"
    )


def deduplicated_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's text without previously seen lines or runs of lines, along with the removed ranges."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, tables, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def embedding_neighbours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def page_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, tables, "pages"))


def section_token_counts(
    spark: SparkSession, tables: Tables, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and split by title (first line) and body."""
    return count_tokens(
        _read_documents(spark, tables),
        Tokenizer.load(rank_file),
        split_title_and_body(),
    )


def bpe_round_trip(
    spark: SparkSession, tables: Tables, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        _read_documents(spark, tables), Tokenizer.load(rank_file), round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def _read_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, tables, "documents"))
