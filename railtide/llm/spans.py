"""Column functions for arrays of half-open ``[start, end)`` spans within a document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Null input returns an empty array.

    The spans must come from a sliding window, so that the last span to start in a merged group is also the last to end.
    """

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda current, index: has_gap(F.get(sorted_spans, index - 1), current),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda current, index: has_gap(current, F.get(sorted_spans, index + 1)),
        )
        return F.zip_with(first_spans["start"], last_spans["end"], span)

    return evaluate_once(
        F.sort_array(F.coalesce(spans, F.array().cast(SPANS_TYPE))), merge_sorted
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the non-empty ranges of ``[0, length)`` not covered by the sorted, disjoint ``spans``."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
