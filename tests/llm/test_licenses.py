from __future__ import annotations

import random

import pytest

from riskweave.llm import queries
from riskweave.llm.license_templates import KEY_PHRASES, LICENSE_TEXTS, Template
from riskweave.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    apply_random_edits,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def find_license_matches(text: str | None) -> list[tuple[int, str]]:
    words = brute_force.tokenize_words(text)
    ngrams = (
        (start, " ".join(words[start:end]))
        for start in range(len(words))
        for end in (start + 2, start + 3)
    )
    return sorted(
        {
            (start, LICENSE_PHRASES[phrase])
            for start, phrase in ngrams
            if phrase in LICENSE_PHRASES
        }
    )


def test_key_phrases_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    tokens = [
        "CC",
        "by",
        "cc-by",
        "General\nPublic",
        "license.",
        "licensed",
        "all_rights",
        "reserved",
        "ccé",
        "(by)",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by starts",
        f"{prose(rng, 150_000)} cc by",
        "cc by " * 5000,
        *texts[:3],
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, 1] * len(texts)), "Score", "labels"
    )
    rows = collect_and_check_passthrough(scan_licenses(docs_df, KEY_PHRASES))
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_license_matches(row["text"])
        assert [
            (match["start"], match["label"]) for match in row["matches"]
        ] == expected
        assert row["n_words"] == len(brute_force.tokenize_words(row["text"]))
        assert (row["labels"], row["score"]) == (
            sorted({label for _, label in expected}),
            bool(expected),
        )


def test_edited_license_texts_match_only_within_edit_threshold(spark):
    rng = random.Random(0)
    originals = [
        brute_force.tokenize_words(template.text) for template in LICENSE_TEXTS
    ]
    copies = [
        apply_random_edits(rng, originals[doc_id % len(originals)], rng.randrange(12))
        for doc_id in range(200)
    ]
    texts = [
        f"{prose(rng, rng.randrange(9))} {' '.join(copy)} {prose(rng, rng.randrange(9))}"
        for copy in copies
    ]
    for doc_id, row in collect_by_id(
        scan_licenses(make_documents_df(spark, texts), LICENSE_TEXTS)
    ).items():
        original = originals[doc_id % len(originals)]
        edits = brute_force.edit_distance(original, row.text.split(), anywhere=True)
        within_threshold = edits <= len(original) // 5
        assert (
            row.labels
            == [LICENSE_TEXTS[doc_id % len(originals)].label] * within_threshold
        )
        assert row.score == pytest.approx(
            (1 - edits / len(original)) * within_threshold
        )


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("none", "...")])


def test_report_matches_brute_force(spark, small_dir):
    report = collect_by_id(queries.license_labels(spark, small_dir))
    for doc in read_parquet_rows(small_dir, "documents"):
        row, matches = report[doc["doc_id"]], find_license_matches(doc["text"])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[2:6] == (
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            "MIT License" in doc["text"]
        ) == ("mit" in row.labels)
