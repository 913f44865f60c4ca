"""Tests for PII detection and redaction. All addresses, numbers and passwords are synthetic."""

from __future__ import annotations

import hashlib
import random

from riskweave.llm import queries
from riskweave.llm.personal_data import (
    Bootstrapping,
    discover_pii,
    find_personal_data,
    redact,
)
from riskweave.sources.tables import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)


def make_contact_notes() -> list[str]:
    """Generate notes for testing PII pattern bootstrapping.

    Seed matches yield the pattern "ring me on", whose matches then yield "fax to".
    "order" is a low-precision pattern because it mostly precedes unknown strings.
    """
    rng = random.Random(0)
    phrases = [f"Ring me on +44 20 7946 0{i:03}" for i in range(30)]
    phrases += [
        f"{prefix} 555-01{i:02}"
        for i in range(8)
        for prefix in ("ring me on", "fax to")
    ]
    phrases += [
        "fax to 555-0199",
        "order 555-0100",
        *(f"order AB{i}77XY" for i in range(9)),
    ]
    phrases += ['password = "hunter2hunter2"', "ring me on 2024-03-04"]
    return [f"{prose(rng, 5)} {phrase} {prose(rng, 5)}" for phrase in phrases]


def test_fixed_format_spans_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    tokens = [
        *"019.. -+()@aé😀_\n",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "10.0.0255.1",
        "256",
        "1.2.3",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1 " * 30_000, "9" * 4000 + ".1.1.1"]
    texts += ["é a@b.co " * 20_000, "x@y" + ".z" * 20_000, *texts[:5]]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1, 1, 2, 2] * (len(texts) // 5 + 1)),
        "SPANS",
    )
    annotated_df = find_personal_data(docs_df, Bootstrapping(iterations=1))
    rows = collect_and_check_passthrough(annotated_df)
    assert len(rows) == len(texts) and "Python" not in get_physical_plan(annotated_df)
    for row in rows:
        spans = [tuple(span.values()) for span in row["spans"]]
        fixed_spans = brute_force.fixed_format_spans(row["text"])
        assert spans[: len(fixed_spans)] == fixed_spans
        for kind, start, end in spans[len(fixed_spans) :]:
            assert kind == "identifier" and all(
                end <= fixed_start or fixed_end <= start
                for _, fixed_start, fixed_end in fixed_spans
            )


def test_bootstrapped_patterns_discover_unseen_identifiers(spark):
    rows = find_personal_data(make_documents_df(spark, make_contact_notes())).collect()
    identifiers = {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }
    assert identifiers == {
        *(f"555-01{i:02}" for i in (*range(8), 99)),
        "hunter2hunter2",
    }


def test_duplicate_rows_get_spans_without_rescanning(spark):
    annotated_df = find_personal_data(
        make_documents_df(spark, ["from 10.0.0.1 to a@b.co"] * 2, [1, 1]),
        Bootstrapping(iterations=1),
    )
    assert "regexp" not in get_physical_plan(annotated_df)
    assert [row.spans for row in annotated_df.collect()] == [
        [("email", 17, 23), ("ip", 5, 13)]
    ] * 2


def test_single_iteration_learns_patterns_from_seeds_only(spark):
    patterns_df = discover_pii(
        make_documents_df(spark, make_contact_notes()), Bootstrapping(iterations=1)
    ).patterns
    assert {row.pattern: row.support for row in patterns_df.collect()} == {
        "on ___": 30,
        "me on ___": 30,
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    long_text_spans = [("ip", 7 * i + 2, 7 * i + 6) for i in range(3000)]
    rows = [
        (
            0,
            "😀 +4111111111111 or a@b.c",
            [("email", 20, 25), ("card", 3, 16), ("phone", 2, 16)],
        ),
        (1, "é😀1234 " * 3000, long_text_spans),
        (2, None, []),
        (3, "plain", []),
    ]
    schema = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    annotated_df = create_small_dataframe(spark, rows, schema)
    texts = [row.text for row in redact(annotated_df).orderBy("doc_id").collect()]
    assert texts == ["😀 [PHONE] or [EMAIL]", "é😀[IP] " * 3000, None, "plain"]


def test_empty_input_returns_no_rows(spark):
    assert redact(find_personal_data(make_documents_df(spark, []))).collect() == []


def test_report_matches_brute_force(spark, small_dir):
    report = collect_by_id(queries.personal_data_spans(spark, small_dir))
    for doc in read_parquet_rows(small_dir, "documents"):
        spans, row = brute_force.fixed_format_spans(doc["text"]), report[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
