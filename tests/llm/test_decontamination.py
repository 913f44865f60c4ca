from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm import queries
from riskweave.llm.alignment import find_fuzzy_matches
from riskweave.llm.decontamination import MatchSettings, find_contamination
from riskweave.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    apply_random_edits,
    prose,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@given(
    st.text("abc", min_size=3, max_size=12),
    st.text("abc", max_size=40),
    st.integers(0, 2),
)
def test_fuzzy_matches_are_valid_and_include_best_match(pattern, text, max_edits):
    matches = list(find_fuzzy_matches(pattern, text, max_edits))
    assert all(
        brute_force.edit_distance(pattern, text[start:end]) == edits <= max_edits
        for start, end, edits in matches
    )
    min_distance = brute_force.edit_distance(pattern, text, anywhere=True)
    assert min((match.edits for match in matches), default=max_edits + 1) == min(
        min_distance, max_edits + 1
    )


def test_detects_edited_copies_at_target_recall_across_shards(spark):
    rng = random.Random(0)
    items = [random_words(rng, rng.choice([6, 11, 17, 30, 55, 90])) for _ in range(100)]
    copies = [
        apply_random_edits(rng, items[doc_id % 100], len(items[doc_id % 100]) // 5)
        for doc_id in range(600)
    ]
    copies += [item[: len(item) // 2] for item in items]
    texts = [
        f"{prose(rng, rng.choice([0, 40]))} {' '.join(copy)} {prose(rng, rng.choice([0, 9]))}"
        for copy in copies
    ]
    benchmark_df = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    rows = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            benchmark_df,
            MatchSettings(max_index_bytes=1_500_000),
        )
    )
    assert sum(rows[doc_id].contaminated for doc_id in range(600)) >= 0.98 * 600
    assert not any(rows[doc_id].contaminated for doc_id in range(600, 700))
    for doc_id, row in rows.items():
        for item_id, start, end, edits in row.matches:
            assert item_id == doc_id % 100
            assert (
                brute_force.edit_distance(items[item_id], row.text.split()[start:end])
                == edits
                <= len(items[item_id]) // 5
            )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(0)
    item = "où est la gare de Lyon, s'il vous plaît"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "ha " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        item.upper(),
        item.upper(),
        f"{prose(rng, 150_000)} {item}",
        item[:18],
        item[18:],
    ]
    texts += ["ha " * 3000]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "Matches"
    )
    rows = collect_and_check_passthrough(
        find_contamination(docs_df, create_small_dataframe(spark, items, ITEM_SCHEMA))
    )
    matches_by_text = {
        row["text"]: [tuple(match.values()) for match in row["matches"]]
        for row in rows
        if row["contaminated"]
    }
    assert len(rows) == len(texts) and matches_by_text.pop("ha " * 3000)[0] == (
        5,
        0,
        12,
        0,
    )
    assert matches_by_text == {
        item.upper(): [(None, 0, 10, 0), (1, 0, 10, 0)],
        texts[8]: [(None, 150_000, 150_010, 0), (1, 150_000, 150_010, 0)],
    }


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            create_small_dataframe(spark, [(1, "a b c d e f")], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            make_documents_df(spark, ["a b"]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_report_matches_brute_force(spark, small_dir):
    def extract_words_and_trigrams(row: dict) -> tuple[list[str], set]:
        words = brute_force.tokenize_words(row["text"].lower())
        return words, set(zip(words, words[1:], words[2:]))

    report = collect_by_id(queries.benchmark_leaks(spark, small_dir))
    items = list(
        map(extract_words_and_trigrams, read_parquet_rows(small_dir, "benchmark"))
    )
    for doc in read_parquet_rows(small_dir, "documents"):
        words, doc_trigrams = extract_words_and_trigrams(doc)
        candidates = (
            item
            for item, trigrams in items
            if len(trigrams & doc_trigrams) >= len(trigrams) - 3 * (len(item) // 5)
        )
        is_contaminated = any(
            brute_force.edit_distance(item, words, anywhere=True) <= len(item) // 5
            for item in candidates
        )
        assert report[doc["doc_id"]].contaminated == is_contaminated
    assert any(row.contaminated for row in report.values())
