"""Count tokens per field or section by tokenizing each whole document once.

Tokens can cross section boundaries, so encoding sections separately gives different tokens from those the model sees.
Instead, each token is mapped to its character span and the spans are interval-joined to the sections, so a document's
counts always sum to its actual token count.
"""

from collections.abc import Mapping
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import (
    is_run_start,
    map_batches,
    offsets,
    broadcast_per_worker,
    expand_ranges,
)
from railtide.llm.bpe import Tokenizer, unpack_token_ids
from railtide.llm.corpus import text_or_empty

Spans = tuple[np.ndarray, np.ndarray]

_COUNTS_SCHEMA = """doc_id bigint, n_tokens bigint, n_unassigned bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"""


class BoundaryRule(StrEnum):
    """Rule for assigning a token that overlaps multiple sections."""

    LARGEST_OVERLAP = "largest_overlap"
    FIRST = "first"
    LAST = "last"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column,
    text: Column | str = "text",
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Count the tokens in each text and in its ``sections``, an array of ``(name, start, end)``.

    Positions are zero-based code point offsets with an exclusive end. Returns one row per input row with ``doc_id``,
    ``n_tokens``, ``n_unassigned`` (tokens that overlap no section) and ``sections`` in text order. Each section has
    its ``n_tokens`` and ``n_crossing``, the number of those tokens that cross its boundaries.

    Ties in overlap go to the earlier section. Where sections overlap, characters belong to the one that starts first,
    then the one listed first; the returned spans are trimmed accordingly and clipped to the text. A null start or end
    defaults to that of the text, and null sections are dropped. Null or empty text has no tokens, and long text is
    encoded in full. Duplicate rows and null ids are preserved, empty input gives empty output, and other columns are
    ignored.
    """
    rule = BoundaryRule(rule).value
    get_tokenizer = broadcast_per_worker(docs.sparkSession, tokenizer)
    spans = F.array_compact(
        sections.cast("array<struct<name: string, start: bigint, end: bigint>>")
    )
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
        spans.alias("sections"),
    )
    return map_batches(
        rows, lambda batch: _count_batch(batch, get_tokenizer(), rule), _COUNTS_SCHEMA
    )


def split_title_and_body(text: Column | str = "text") -> Column:
    """Split plain text into a title section (the first line, including its line break) and a body section."""
    full_text = text_or_empty(text)
    title_end = F.coalesce(F.nullifzero(F.instr(full_text, "\n")), F.length(full_text))
    return F.array(
        _build_section("title", F.lit(0), title_end),
        _build_section("body", title_end, F.length(full_text)),
    )


def concat_fields(
    fields: Mapping[str, Column | str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return ``(sections, text)``, one section per field. Null fields are treated as empty."""
    values = [text_or_empty(value) for value in fields.values()]
    sections = []
    start = F.lit(0)
    for name, value in zip(fields, values):
        sections.append(_build_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.array(*sections), F.concat_ws(separator, *values)


def _build_section(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, rule: str
) -> pa.RecordBatch:
    """Count tokens using batch-wide offsets, so a single interval join covers all texts in the batch."""
    texts = batch["text"].to_pylist()
    token_ids, token_bounds = unpack_token_ids(
        [tokenizer.encode(text) for text in texts]
    )
    text_bounds = offsets([len(text) for text in texts])
    doc_indices, names, (starts, ends) = _disjoint_sections(
        batch["sections"], text_bounds
    )
    n_contained, n_crossing = _allocate_tokens(
        _token_spans(texts, token_ids, tokenizer), (starts, ends), rule
    )

    section_counts = pa.StructArray.from_arrays(
        [
            names,
            starts - text_bounds[doc_indices],
            ends - text_bounds[doc_indices],
            n_contained + n_crossing,
            n_crossing,
        ],
        ["name", "start", "end", "n_tokens", "n_crossing"],
    )
    section_bounds = offsets(np.bincount(doc_indices, minlength=len(texts)))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_bounds),
            "n_unassigned": np.diff(
                token_bounds - offsets(n_contained + n_crossing)[section_bounds]
            ),
            "sections": pa.ListArray.from_arrays(section_bounds, section_counts),
        }
    )


def _token_spans(
    texts: list[str], token_ids: np.ndarray, tokenizer: Tokenizer
) -> Spans:
    """Return each token's character span, including any multi-byte character it only partially covers."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    cumulative_chars = np.cumsum((data & 0xC0) != 0x80)
    byte_bounds = offsets(
        pc.binary_length(tokenizer.tokens).fill_null(0).to_numpy()[token_ids]
    )
    return cumulative_chars[byte_bounds[:-1]] - 1, cumulative_chars[byte_bounds[1:] - 1]


def _disjoint_sections(
    sections: pa.ListArray, text_bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array, Spans]:
    doc_indices = pc.list_parent_indices(sections).to_numpy()
    flat_sections = sections.flatten()
    lengths = np.diff(text_bounds)[doc_indices]
    starts, ends = (
        text_bounds[doc_indices]
        + np.clip(
            flat_sections.field(field_name).fill_null(default).to_numpy(), 0, lengths
        )
        for field_name, default in (("start", 0), ("end", int(text_bounds[-1])))
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return doc_indices, flat_sections.field("name").take(order), (starts, ends)


def _allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the boundary-crossing tokens assigned to it by ``rule``."""
    (token_starts, token_ends), (starts, ends) = tokens, sections
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_end = np.where(
        starts < ends, np.searchsorted(token_starts, ends), overlap_start
    )
    contained_start = np.clip(
        np.searchsorted(token_starts, starts), overlap_start, overlap_end
    )
    contained_end = np.clip(
        np.searchsorted(token_ends, ends, "right"), contained_start, overlap_end
    )

    crossing_pairs = expand_ranges(
        overlap_start, contained_start - overlap_start
    ), expand_ranges(contained_end, overlap_end - contained_end)
    section, token = map(np.concatenate, zip(*crossing_pairs))
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    priority = {"largest_overlap": -overlap, "first": section, "last": -section}[rule]
    order = np.lexsort((section, priority, token))
    assigned_sections = section[order][is_run_start(token[order])]
    return contained_end - contained_start, np.bincount(
        assigned_sections, minlength=len(starts)
    )
