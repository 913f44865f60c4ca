"""Tests for the corpus pipeline. The injected documents, including the email address and corruption, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskweave.llm.frames import materialize
from riskweave.llm.tables import SCHEMAS
from riskweave.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_passthrough,
    read_parquet_rows,
    with_clashing_columns,
)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, small_dir
):
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(small_dir, "labels")
        if row["quality"]
    }
    texts = [
        doc["text"]
        for doc in read_parquet_rows(small_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    benchmark_texts = [
        item["text"] for item in read_parquet_rows(small_dir, "benchmark")
    ]
    texts = [
        text
        for text in texts
        if 1000 < len(text) < 2500
        and not any(item[:40] in text for item in benchmark_texts)
    ]
    texts = [text for text in texts if not any(map(str.isdigit, text))][:30]
    clean_texts = [
        texts[root]
        for root in sorted(
            {root for _, root in brute_force.find_jaccard_clusters(texts)}
        )
    ]
    contaminated_text = f"{clean_texts.pop()} {benchmark_texts[0]}"
    pii_text = f"{clean_texts.pop()} jo@mail.example"
    injected_texts = {
        100: clean_texts[0].replace(" ", "### "),
        101: None,
        102: clean_texts[0],
        103: f"{clean_texts[1]} end",
        104: contaminated_text,
    }
    rows = [
        *enumerate(clean_texts),
        (0, clean_texts[0]),
        *injected_texts.items(),
        (None, pii_text),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(*row, None, None, len(row[1] or "")) for row in rows],
        SCHEMAS["documents"],
    )
    docs_df = with_clashing_columns(
        docs_df, "given", "score", "spans", "matches", "size", "copy"
    )

    retained_ids = set(range(len(clean_texts))) | {None}
    for (name, stage), remaining_injected_ids in zip(
        corpus_pipeline.STAGES,
        [{102, 103, 104}, {104}, set(), set(), set()],
        strict=True,
    ):
        result_df = materialize(stage(spark, docs_df, small_dir), name)
        records = collect_and_check_passthrough(result_df)
        assert (
            result_df.columns == docs_df.columns
            and {record["doc_id"] for record in records}
            == retained_ids | remaining_injected_ids
        ), name
        docs_df = result_df
    expected = dict(enumerate(clean_texts)) | {
        None: pii_text.replace("jo@mail.example", "[EMAIL]")
    }
    assert all(record["text"] == expected[record["doc_id"]] for record in records)
    assert all(
        record["n_chars"] == len(record["text"]) and record["score"] == "mine"
        for record in records
    )
    assert abs(len(records) - 1.5 * len(retained_ids)) < 1 and {
        record["copy"] for record in records
    } == {1, 2}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_return_no_rows_for_empty_input(spark, tiny_dir, stage):
    assert (
        stage(
            spark, create_small_dataframe(spark, [], SCHEMAS["documents"]), tiny_dir
        ).collect()
        == []
    )


def test_run_removes_duplicates_contamination_and_pii(spark, tiny_dir):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, tiny_dir)
        .where(F.col("copy") == 1)
        .collect()
    ]
    assert len(texts) > 100 and [
        root for _, root in brute_force.find_jaccard_clusters(texts)
    ] == list(range(len(texts)))
    assert not any(
        item["text"] in text
        for item in read_parquet_rows(tiny_dir, "benchmark")
        for text in texts
    )
    assert not any(map(brute_force.fixed_format_spans, texts))
