"""Deduplicate repeated runs of lines using a suffix array over the documents' line hashes.

Only DataFrame operations are used, and texts are shuffled just once, to apply the deletions. A unique line cannot be
part of a repeat, so the suffix array covers only the *sequences* of repeated lines between unique lines, and indexes
each distinct sequence once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once
from railtide.llm.corpus import KEY_COLUMNS, WORD_PATTERN, wrap_with_key, unwrap_rows
from railtide.llm.scratch import persist_to_scratch
from railtide.llm.spans import find_gaps, merge_spans, span, total_length
from railtide.llm.suffix_array import build_suffix_array
from railtide.operators.ordering import OrderedGroups
from railtide.operators.skew import join_with_skew_handling

# Match only line breaks before a non-blank line, so that blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last), then by line number, and may overlap or be in the same document.
    Lines are identified by a 64-bit hash of their exact content. Blank lines neither count towards nor break a run, and
    are kept or removed with the preceding line. Adds ``removed_runs``, the maximal spans of removed line numbers, and
    ``n_removed_lines``.

    Null and empty texts are unchanged, fully duplicated texts become empty, and long texts are not truncated.
    Duplicate rows count as one document and get the same result; other rows that share an id are ordered by text hash.
    Empty input gives empty output. Existing columns with the added names are overwritten, and others are preserved.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    rows = wrap_with_key(docs.drop("removed_runs", "n_removed_lines"))
    occurrences = persist_to_scratch(_find_repeated_line_sequences(rows, min_lines))
    distinct_sequences = occurrences.groupBy("symbols").agg(
        F.min("place").alias("first_place")
    )
    sequences = persist_to_scratch(
        distinct_sequences.withColumn("sequence", F.monotonically_increasing_id())
    )
    runs = _find_repeated_runs(build_suffix_array(sequences), sequences, min_lines)

    def get_duplicate_span(run: Column) -> Column:
        is_first_occurrence = run["is_earliest"] & (
            F.col("place") == F.col("first_place")
        )
        start = F.col("place.line") + run["offset"]
        return F.when(~is_first_occurrence, span(start, start + run["n_lines"]))

    with_runs = join_with_skew_handling(
        occurrences, sequences.join(runs, "sequence"), "symbols", "inner"
    )
    duplicates = with_runs.select(
        "place.key",
        "place.tag",
        F.explode(F.transform("runs", get_duplicate_span)).alias("span"),
    )
    deletions = persist_to_scratch(
        duplicates.dropna()
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("span").alias("spans"))
    )
    joined = rows.join(deletions.hint("shuffle_hash"), KEY_COLUMNS, "left").withColumn(
        "spans", merge_spans(F.col("spans"))
    )
    text = F.when(
        F.size("spans") > 0,
        evaluate_once(F.split("row.text", _LINE_BREAK), _join_remaining_lines),
    ).otherwise(F.col("row.text"))
    cleaned = joined.withColumn("row", F.col("row").withField("text", text))
    return unwrap_rows(
        cleaned,
        removed_runs=F.col("spans"),
        n_removed_lines=total_length(F.col("spans")),
    )


def _find_repeated_line_sequences(rows: DataFrame, min_lines: int) -> DataFrame:
    """Return ``(place, symbols)``: the start and line hashes of each sequence of ``min_lines`` or more repeated lines."""

    def hash_line(line: Column) -> Column:
        return F.when(
            line.rlike(WORD_PATTERN), F.xxhash64(F.substring_index(line, "\n", 1))
        )

    line_hashes = F.transform(F.split("row.text", _LINE_BREAK), hash_line).alias("ids")
    documents = persist_to_scratch(rows.select(*KEY_COLUMNS, line_hashes).distinct())
    lines = documents.select(
        *KEY_COLUMNS, F.posexplode("ids").alias("line", "symbol")
    ).filter("symbol IS NOT NULL")
    repeated_lines = lines.join(
        lines.groupBy("symbol").count().filter("count > 1").hint("rebalance"),
        "symbol",
        "semi",
    )
    sequence_key = F.col("line") - F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("line")
    )
    sequences = (
        repeated_lines.withColumn("stretch", sequence_key)
        .groupBy(*KEY_COLUMNS, "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("line", "symbol"))).alias("lines"))
    )
    location = F.struct(*KEY_COLUMNS, F.col("lines")[0]["line"].alias("line"))
    candidates = sequences.filter(F.size("lines") >= min_lines)
    return candidates.select(
        location.alias("place"), F.col("lines.symbol").alias("symbols")
    )


def _find_repeated_runs(
    suffixes: DataFrame, sequences: DataFrame, min_lines: int
) -> DataFrame:
    """Return the ``runs`` starting in each sequence: offset, line count, and whether it is the first occurrence.

    Adjacent suffixes with a longest common prefix (LCP) of at least ``min_lines`` form an interval, whose minimum LCP
    is the run they all start with. A suffix alone in its interval is still shared by all occurrences of its sequence.
    """
    is_interval_start = F.col("lcp") < min_lines
    candidates = suffixes.filter(F.col("length") >= min_lines).join(
        sequences.drop("symbols"), "sequence"
    )
    location = F.col("first_place").withField(
        "line", F.col("first_place.line") + F.col("offset")
    )
    candidates = candidates.withColumns({"first_place": location, "corpus": F.lit(0)})
    ordered_suffixes = OrderedGroups.sliced(candidates, ["corpus"], ["position"])
    members = ordered_suffixes.running(
        maxima={"interval": F.when(is_interval_start, F.col("position"))}
    ).rows
    intervals = members.groupBy("interval").agg(
        F.min(F.when(is_interval_start, F.col("length")).otherwise(F.col("lcp"))).alias(
            "n_lines"
        ),
        F.min("first_place").alias("earliest"),
    )
    run = F.struct(
        "offset",
        "n_lines",
        (F.col("first_place") == F.col("earliest")).alias("is_earliest"),
    )
    return (
        join_with_skew_handling(members, intervals, "interval")
        .groupBy("sequence")
        .agg(F.collect_list(run).alias("runs"))
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_ranges = F.transform(
        find_gaps(F.col("spans"), F.size(lines)),
        lambda gap: F.sequence(gap["start"], gap["end"] - 1),
    )
    return F.array_join(
        F.transform(F.flatten(remaining_ranges), lambda index: lines[index]), "\n"
    )
