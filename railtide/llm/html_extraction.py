"""Extract the main text of web pages by comparing pages from the same host.

A first pass finds template text, which is constant at its DOM label path across a host, shuffling only hashes.
Pages are then shuffled once, by host. Each task groups them into *cohorts* of a few dozen, induces a wrapper from each
cohort and applies it to those pages (see ``wrappers``), removing both host-level and cohort-level template text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railtide.llm.batches import limit_arrow_batch_size, map_batches
from railtide.llm.corpus import text_or_empty
from railtide.llm.scratch import persist_to_scratch
from railtide.llm.urls import extract_host
from railtide.llm.wrappers import (
    CONSTANT_SHARE,
    PAGES_TO_AGREE,
    PAGES_TO_AGREE_AMID_CONTENT,
    ParsedPage,
    extract_aligned_texts,
)
from railtide.operators.skew import join_with_skew_handling
from railtide.sources.tables import ensure_parallelism

# At most this many hosts are large enough to be split, which bounds the size of the broadcast table.
_MAX_SPLIT_HOSTS = 200_000
_COHORTS_PER_PARTITION = 2
_COHORT_CHARS = 2**21
_OUTPUT_CHARS = 2**20
_TEXT_LOCATIONS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in "site part shown path text".split()),
        ("in_article", pa.bool_()),
    ]
)
_TEXTS_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
)


def extract_main_text(pages: DataFrame, cohort_size: int = 64) -> DataFrame:
    """Extract the article from each ``(page_id, url, html)`` row, returning ``(page_id, url, text, n_chars)``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null, empty and boilerplate-only pages produce empty text. Long pages and malformed markup are parsed in full.
    If a page is the only one on its host, or its URL is null or has no host, only its own structure is used. Duplicate
    pages count once towards the template, but each keeps its row. Null ids are preserved, empty input gives empty
    output, and other columns are ignored. The result does not depend on row order or partitioning.
    """
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    rows = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), html
    )
    rows = rows.withColumn(
        "site", F.when(extract_host("url").isNotNull(), F.xxhash64(extract_host("url")))
    )
    partition_size = max(
        _COHORTS_PER_PARTITION * cohort_size, rows.count() // _MAX_SPLIT_HOSTS
    )
    large_hosts = (
        rows.groupBy("site")
        .agg(F.ceil(F.count("*") / partition_size).alias("n_parts"))
        .where("n_parts > 1")
    )

    row_hash = F.xxhash64("page_id", "url", "html")
    partition_key = F.xxhash64(F.coalesce("site", "lot"), F.pmod("lot", "n_parts"))
    salted_pages = (
        rows.join(F.broadcast(large_hosts), "site", "left")
        .withColumn("lot", row_hash)
        .withColumn("part", partition_key)
    )
    combined = salted_pages.drop("site", "n_parts").unionByName(
        _find_template_hashes(salted_pages), allowMissingColumns=True
    )
    ordered = combined.repartition("part").sortWithinPartitions(
        "part", F.asc_nulls_first("lot")
    )
    texts = limit_arrow_batch_size(ordered).mapInArrow(
        partial(_extract_partition, cohort_size), from_arrow_schema(_TEXTS_SCHEMA)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _find_template_hashes(salted_pages: DataFrame) -> DataFrame:
    """Return ``(part, constants)``: for each partition key, the hashes of texts shared by enough of the host's pages."""
    pages_with_host = ensure_parallelism(
        salted_pages.where("site IS NOT NULL").select("site", "part", "html")
    )
    locations = persist_to_scratch(
        map_batches(
            pages_with_host, _places, from_arrow_schema(_TEXT_LOCATIONS_SCHEMA).toDDL()
        )
    )
    n_pages = F.count_distinct("shown")
    aggregations = n_pages.alias("agreeing"), F.max("in_article").alias("in_article")
    locations = locations.withColumns(
        {"slot": F.xxhash64("site", "path"), "filling": F.xxhash64("site", "text")}
    )
    text_counts = persist_to_scratch(
        locations.groupBy("slot", "filling").agg(*aggregations)
    )
    min_counts = text_counts.groupBy("slot").agg(F.min("agreeing").alias("rarest"))
    path_stats = (
        locations.groupBy("slot")
        .agg((CONSTANT_SHARE * n_pages).alias("most"))
        .join(min_counts, "slot")
    )

    in_content = F.col("in_article") | (F.col("rarest") < F.col("most"))
    min_support = F.greatest(
        F.when(in_content, PAGES_TO_AGREE_AMID_CONTENT).otherwise(PAGES_TO_AGREE),
        "most",
    )
    candidates = join_with_skew_handling(
        text_counts.where(F.col("agreeing") >= PAGES_TO_AGREE),
        path_stats,
        "slot",
        "inner",
    )
    template_hashes = persist_to_scratch(
        candidates.where(F.col("agreeing") >= min_support).select("filling")
    )
    template_locations = join_with_skew_handling(
        locations, template_hashes, "filling", "inner"
    )
    return persist_to_scratch(
        template_locations.groupBy("part").agg(F.collect_set("text").alias("constants"))
    )


def _places(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = set()
    for row in batch.to_pylist():
        page = ParsedPage(row["html"])
        page_key = row["site"], row["part"], page.shown
        rows.update(
            (*page_key, path_hash, text_hash, leaf.article is not None)
            for path_hash, text_hash, leaf in page.places()
        )
    return pa.RecordBatch.from_struct_array(
        pa.array(list(rows), pa.struct(_TEXT_LOCATIONS_SCHEMA))
    )


def _extract_partition(
    cohort_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each page. Within each ``part``, the template hash row, if any, must precede the pages."""
    rows = (row for batch in batches for row in batch.to_pylist())
    output_rows = []
    n_chars = 0
    for _, group in groupby(rows, itemgetter("part")):
        first_row = next(group)
        template_hashes = set(first_row["constants"] or ())
        for cohort in _iter_cohorts(
            group if template_hashes else chain([first_row], group), cohort_size
        ):
            for (_, page_rows), text in zip(
                cohort,
                extract_aligned_texts([page for page, _ in cohort], template_hashes),
            ):
                for row in page_rows:
                    output_rows.append(row | {"text": text})
                    n_chars += len(text) + 100
                    if n_chars > _OUTPUT_CHARS:
                        yield pa.RecordBatch.from_pylist(output_rows, _TEXTS_SCHEMA)
                        output_rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(output_rows, _TEXTS_SCHEMA)


def _iter_cohorts(
    rows: Iterable[dict], cohort_size: int
) -> Iterator[list[tuple[ParsedPage, list[dict]]]]:
    """Yield cohorts of distinct pages, each page paired with its input rows.

    Half the buffer is flushed whenever it holds two cohorts' worth of pages, so the last cohort is not too small.
    Only parsed trees count towards the buffer size. However large the trees are, both halves have enough pages to
    detect template text.
    """
    buffer, buffer_size = {}, 0
    for row in rows:
        page = ParsedPage(row.pop("html"))
        if page.shown not in buffer:
            buffer[page.shown] = page, []
            buffer_size += page.size
        buffer[page.shown][1].append(row)
        half = len(buffer) // 2
        if half >= PAGES_TO_AGREE_AMID_CONTENT and (
            half >= cohort_size or buffer_size > 2 * _COHORT_CHARS
        ):
            yield [buffer.pop(content_hash) for content_hash in list(buffer)[:half]]
            buffer_size = sum(page.size for page, _ in buffer.values())
    yield list(buffer.values())
