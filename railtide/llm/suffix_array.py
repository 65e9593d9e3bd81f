"""Suffix and longest common prefix (LCP) arrays for sequences of 64-bit symbols, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.scratch import persist_to_scratch
from railtide.operators.ordering import with_global_row_number

_END_SENTINEL = -(2**63)
_COMPARISON_COLUMNS = ("sequence", "offset", "depth", "at_most")


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of ``(sequence, symbols)`` rows. The input is read several times and should be persisted.

    Returns ``sequence``, ``offset``, the suffix's ``length``, its 1-based ``position`` in sorted order, and ``lcp``,
    the length of its common prefix with the previous suffix. Suffixes never cross sequence boundaries.
    """
    sorted_suffixes = with_global_row_number(
        _rank_by_prefix_doubling(sequences), ["ranks", "sequence"]
    )
    return _with_lcp(sorted_suffixes, sequences)


def _rank_by_prefix_doubling(sequences: DataFrame) -> DataFrame:
    """Compute the ``ranks`` of each suffix's first 1, 2, 4, ... symbols until they determine the sort order.

    Each iteration ranks the distinct pairs of a suffix's prefix rank and the rank of the suffix after that prefix, so
    duplicate pairs are sorted as a single row. A sequence leaves the active set once none of its suffixes is tied.
    """

    def build_suffix(symbol: Column, offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            (F.size("symbols") - offset).alias("length"),
            F.get("symbols", offset - 1).alias("before"),
            F.array(symbol).alias("ranks"),
            symbol.alias("head"),
            F.coalesce(F.get("symbols", offset + 1), F.lit(_END_SENTINEL)).alias(
                "tail"
            ),
        )

    active = sequences.select(
        "sequence", F.inline(F.transform("symbols", build_suffix))
    )
    sequence_window = Window.partitionBy("sequence")
    completed = []
    prefix_length = 2
    while True:
        is_tied = (F.count("*") > 1) & (F.max("length") > prefix_length)
        pairs = (
            active.groupBy("head", "tail")
            .agg(is_tied.alias("is_tied"))
            .orderBy("head", "tail")
        )
        ranked = active.join(
            pairs.withColumn("rank", F.monotonically_increasing_id()), ["head", "tail"]
        )
        updated = persist_to_scratch(
            ranked.select(
                "sequence",
                "offset",
                "length",
                "before",
                F.array_append("ranks", F.col("rank")).alias("ranks"),
                F.col("rank").alias("head"),
                F.lead("rank", prefix_length, _END_SENTINEL)
                .over(sequence_window.orderBy("offset"))
                .alias("tail"),
                F.max("is_tied").over(sequence_window).alias("goes_on"),
            )
        )
        completed.append(updated.filter("NOT goes_on").drop("head", "tail", "goes_on"))
        active = updated.filter("goes_on")
        prefix_length = 2 * prefix_length
        if active.isEmpty():
            return reduce(DataFrame.union, completed)


def _with_lcp(sorted_suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add the LCP of adjacent suffixes in sorted order, without rescanning a long repeat for every suffix.

    If both suffixes are preceded by the same symbol, their LCP is one less than that of the pair starting at that
    symbol. Only the remaining *irreducible* pairs are compared, O(n log n) symbols in total (Kärkkäinen, Manzini and
    Puglisi, 2009). Their ranks already bound the LCP between two consecutive powers of two.
    """
    previous = sorted_suffixes.select(
        (F.col("position") + 1).alias("position"), F.struct("*").alias("previous")
    )
    equal_ranks = F.array_append(
        F.zip_with("ranks", "previous.ranks", lambda a, b: a.eqNullSafe(b)), False
    )
    mismatch_bound = F.pow(2, F.array_position(equal_ranks, False) - 1).cast("long")
    max_lcp = F.least(mismatch_bound - 1, "length", "previous.length")
    is_irreducible = F.coalesce(
        F.col("before") != F.col("previous.before"), F.lit(True)
    )
    pairs = (
        sorted_suffixes.join(previous, "position")
        .filter(is_irreducible)
        .withColumn("at_most", max_lcp)
        .filter("at_most > 0")
    )
    depths = F.sequence(F.least(F.shiftright(mismatch_bound, 1), "at_most"), "at_most")

    def build_probe(sequence_col: str, offset_col: str) -> Column:
        return F.struct(
            F.col(sequence_col).alias("probed"),
            (F.col(offset_col) + F.col("depth")).alias("index"),
        )

    probe_pair = F.array(
        build_probe("sequence", "offset"),
        build_probe("previous.sequence", "previous.offset"),
    )
    probes = pairs.withColumn("depth", F.explode(depths)).select(
        *_COMPARISON_COLUMNS, F.inline(probe_pair)
    )
    symbols = sequences.select(
        F.col("sequence").alias("probed"),
        F.posexplode("symbols").alias("index", "symbol"),
    )
    probed_symbols = probes.join(symbols, ["probed", "index"], "left").repartition(
        "sequence"
    )
    differences = probed_symbols.groupBy(*_COMPARISON_COLUMNS).agg(
        F.bit_xor("symbol").alias("difference")
    )
    candidate_ends = differences.filter("difference <> 0 OR depth = at_most").groupBy(
        "sequence", "offset"
    )
    matches = candidate_ends.agg((F.col("offset") + F.min("depth")).alias("match_end"))

    # Match ends never decrease within a sequence. Suffix and match rows at the same offset are window peers.
    match_end = F.max("match_end").over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    suffixes = sorted_suffixes.select("sequence", "offset", "length", "position")
    lcp = F.greatest(match_end - F.col("offset"), F.lit(0)).cast("int")
    combined = suffixes.unionByName(matches, allowMissingColumns=True)
    return combined.select(*suffixes.columns, lcp.alias("lcp")).filter(
        "position IS NOT NULL"
    )
