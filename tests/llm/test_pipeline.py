"""End-to-end tests for the corpus pipeline, using a corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from railtide.llm.scratch import persist_to_scratch
from tests.llm.support import documents, generate_text
from tests.support import collect_rows

FOOTER = f"{generate_text('legal', 12)}\n{generate_text('contact', 12)}"
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 60), "en", "abc"[doc_id % 3])
        for doc_id in range(30)
    ),
    (30, "$$$ buy " * 40, "en", "a"),
    (31, None, None, None),
    (32, "", "en", "a"),
    (33, f"{generate_text(33, 60)}\n{FOOTER}", "en", None),
    (34, f"{generate_text(34, 60)}\n{FOOTER}", None, "b"),
    (35, f"{generate_text(33, 60)}\n{FOOTER}", "en", "b"),
    (36, generate_text(5, 60) + " indeed", "en", "c"),
    *[(37, generate_text(37, 60), "en", "c")] * 2,
    (None, generate_text("long", 30_000), "en", "c"),
]


def test_each_stage_transforms_documents_and_receives_same_schema(
    spark, tmp_path, tokenizer
):
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = persist_to_scratch(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(collect_rows(docs_df))
    filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids, tokenized_ids = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert Counter(row[0] for row in ROWS) - filtered_ids == {30: 1, 31: 1, 32: 1}
    assert filtered_ids - line_deduped_ids == {35: 1}
    assert line_deduped_ids - doc_deduped_ids == {36: 1, 37: 1}
    assert max(mixed_ids.values()) == 2 and mixed_ids.keys() <= doc_deduped_ids.keys()
    assert tokenized_ids == mixed_ids

    texts = {row["doc_id"]: row["text"] for row in stage_outputs[2]}
    assert texts == {row[0]: row[1] for row in ROWS if row[0] in doc_deduped_ids} | {
        34: generate_text(34, 60)
    }
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[3])
    assert all(
        row["token_ids"] == tokenizer.encode(texts[row["doc_id"]])
        for row in stage_outputs[4]
    )
    assert all(row["decodes_to_text"] for row in stage_outputs[4])


def test_single_duplicate_lines_are_tokenized_only_in_first_document(
    spark, tmp_path, tokenizer
):
    passage = generate_text("passage", 60)
    footer = generate_text("footer", 8)
    unique_lines = {
        doc_id: (
            generate_text(f"{doc_id} above", 60),
            generate_text(f"{doc_id} below", 60),
        )
        for doc_id in range(4)
    }
    rows = [
        (doc_id, f"{above}\n{passage}\n{below}\n{footer}", "en", "a")
        for doc_id, (above, below) in unique_lines.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc_id = {
        row["doc_id"]: row["token_ids"]
        for row in collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    }
    expected_texts = {
        doc_id: "\n".join(lines) for doc_id, lines in unique_lines.items()
    } | {0: rows[0][1]}
    assert tokens_by_doc_id == {
        doc_id: tokenizer.encode(text) for doc_id, text in expected_texts.items()
    }


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "source", "token_ids", "n_tokens", "decodes_to_text"],
        0,
    )
