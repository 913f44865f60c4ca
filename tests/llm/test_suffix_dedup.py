from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from riskweave.llm import queries
from riskweave.llm.suffix_dedup import remove_repeats
from riskweave.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["good_hash", "hash_that_collides_on_anagrams"]
)
def test_sorts_suffixes_within_groups_and_computes_lcp_array(base):
    rng = np.random.default_rng(1)
    text = bytes(rng.choice([0, 97, 255], 900, p=[0.1, 0.8, 0.1]).tolist())
    starts = rng.integers(800, size=500)
    lengths = rng.integers(60, size=500)
    groups = np.sort(rng.geometric(0.3, 500))
    suffix_array = sort_suffixes(text, starts, lengths, groups, base)
    suffixes = [
        (group, text[start : start + length])
        for group, start, length in zip(groups, starts, lengths)
    ]
    sorted_suffixes = [suffixes[index] for index in np.argsort(suffix_array.ranks)]
    assert sorted_suffixes == sorted(suffixes)
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else 0
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert suffix_array.common.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(("window", "max_bucket"), [(16, 1024), (20, 2)])
def test_deduplication_matches_brute_force_on_edge_case_rows(spark, window, max_bucket):
    rng = random.Random(window)
    passage = prose(rng, 12)
    texts = ["".join(rng.choices("aé", k=rng.randrange(200))) for _ in range(25)]
    texts += [
        f"{prose(rng, 6)}{passage[: rng.randrange(60)]}{prose(rng, 6)}"
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 90,
        "0123456789ABCDEFGHIJ",
        "0123456789",
        "ABCDEFGHIJ",
        prose(rng, 40_000) + passage,
    ]
    ids = [*range(len(texts)), None, None, 3, 3]
    texts += [passage, prose(rng, 9), *[prose(rng, 9)] * 2]
    docs_df = with_clashing_columns(make_documents_df(spark, texts, ids), "KEPT")
    rows = collect_and_check_passthrough(remove_repeats(docs_df, window, max_bucket))
    expected = dict(zip(texts, brute_force.remove_duplicate_spans(texts, window)))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept"],
        ) == expected[row["text"]]
        assert (
            row["n_bytes"]
            == len((row["text"] or "").encode())
            == row["n_removed"] + len(row["kept"])
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, tiny_dir):
    docs = read_parquet_rows(tiny_dir, "documents")
    report = collect_by_id(queries.repeated_strings(spark, tiny_dir))
    for doc, (spans, retained_bytes) in zip(
        docs,
        brute_force.remove_duplicate_spans([doc["text"] for doc in docs], 400),
        strict=True,
    ):
        n_bytes = len(doc["text"].encode())
        assert report[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


def test_flags_repeated_passages_regardless_of_document_size(spark, tmp_path):
    # The texts are synthetic. Digits act as delimiters so that a match cannot extend beyond its passage.
    rng = random.Random(0)
    passage = prose(rng, 200)[:400]
    short_passage = prose(rng, 200)[:399]
    texts_with_repeats = [
        f"{passage}1{prose(rng, 5)}",
        f"{prose(rng, 900)}2{passage}",
        "z" * 401,
    ]
    texts_with_repeats += [f"{short_passage}3", f"4{short_passage}"]
    clean_texts = [prose(rng, 2000), "", None]
    metadata_columns = [
        "'en' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    make_documents_df(spark, texts_with_repeats + clean_texts).selectExpr(
        "*", *metadata_columns
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.repeat_verdicts(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
    ]
    actual = [
        (row.n_removed, row.has_repeats)
        for row in report_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (400, True),
        (400, True),
        (401, True),
        (0, True),
        (0, True),
        *[(0, False)] * len(clean_texts),
    ]


@pytest.mark.parametrize(("min_words", "max_bucket"), [(51, 1024), (4, 2)])
def test_repeated_passages_match_brute_force_and_do_not_affect_removal(
    spark, min_words, max_bucket
):
    # The texts are synthetic. There are enough neighbouring words that some of their hashes share a prefix or suffix.
    rng = random.Random(min_words)
    passage = prose(rng, min_words)
    short_passage = prose(rng, min_words - 1)
    texts = [
        f"{prose(rng, 3)} {shared_passage} {prose(rng, 3)}"
        for shared_passage in [passage, short_passage] * 60
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        passage.replace(" ", "\n\t"),
        passage.upper(),
        "é " * min_words,
        "ab " * (min_words + 1),
    ]
    texts += ["y" * 401, f"{passage} {prose(rng, 20_000)} {passage}"]
    ids = [*range(len(texts)), None, None, 3, 3]
    texts += [f"{passage} {'y' * 400}", prose(rng, 60), *[prose(rng, 120)] * 2]
    docs_df = with_clashing_columns(make_documents_df(spark, texts, ids))
    rows = collect_and_check_passthrough(
        remove_repeats(docs_df, max_bucket=max_bucket, min_words=min_words)
    )

    def extract_ngrams(text):
        words = WORD_PATTERN.findall(text or "")
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    expected = dict(zip(texts, brute_force.remove_duplicate_spans(texts, 400)))
    assert len(rows) == len(texts)
    for row in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(row["text"]))
            if ngram_counts[ngram] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        boundaries = sorted(
            repeated_positions ^ {position + 1 for position in repeated_positions}
        )
        assert [
            boundary for span in row["repeated_passages"] for boundary in span.values()
        ] == boundaries
        assert row["kept"] == expected[row["text"]][1]
