from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from riskweave.llm import queries
from riskweave.llm.quality_ranking import (
    fit_ranker_from_labels,
    fit_ranker_from_preferences,
    score_documents,
)
from riskweave.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from riskweave.llm.text_statistics import FEATURES
from riskweave.sources.tables import create_small_dataframe
from tests.helpers import roc_auc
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

LABEL_SCHEMA = "doc_id long, quality int"


def load_held_out_labels(data_dir: str) -> dict[int, int]:
    labels = read_parquet_rows(data_dir, "labels")
    return {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }


def make_noisy_text(rng: random.Random, noise_fraction: float) -> str:
    """Generate synthetic text with symbols appended to the given fraction of its words."""
    return " ".join(
        word + "###" * (index < 100 * noise_fraction)
        for index, word in enumerate(prose(rng, 100).split())
    )


def test_counts_and_base_rules_on_edge_case_rows(spark):
    rng = random.Random(0)
    window = prose(rng, 15)
    text_at_threshold = f"{window} {prose(rng, 70)} {window}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n#*$%&|<>",
        "ha " * 9,
        text_at_threshold,
        text_at_threshold,
        prose(rng, 150_000) * 2,
    ]
    texts += [f"{window} {prose(rng, 69)} {window}", prose(rng, 19), prose(rng, 20)]
    rows = collect_and_check_passthrough(
        apply_rules(
            with_clashing_columns(make_documents_df(spark, texts), "Kept", "n_words"),
            [],
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.compute_base_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        should_fail = (
            expected["n_words"] < 20
            or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        )
        assert (row["base_failed"], row["kept"]) == (should_fail, not should_fail)
    assert sum(row["kept"] for row in rows) == 3


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((8000, len(FEATURES)))
    is_low_quality = ((features[:, 1] > 0.7) & (features[:, 4] < 0.4)) | (
        features[:, 7] > 0.9
    )
    rules = fit_sequential_covering(
        features[:4000],
        is_low_quality[:4000] ^ (rng.random(4000) < 0.03),
        0.8,
        20,
        seed=0,
    )
    held_out_features = dict(zip(FEATURES, features[4000:].T))
    assert (
        np.any([rule.covers(held_out_features) for rule in rules], axis=0)
        == is_low_quality[4000:]
    ).mean() > 0.99
    assert len(rules) <= 4


def test_first_matching_rule_is_reported(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 2),)),
        Rule((Condition("symbols_per_word", True, 1),)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            make_noisy_text(random.Random(0), noise_fraction)
            for noise_fraction in (0, 0.5, 1)
        ],
    )
    reasons = [
        row.rejected_by
        for row in apply_rules(docs_df, rules).orderBy("doc_id").collect()
    ]
    assert reasons == [None, "symbols_per_word > 1", "symbols_per_word > 2"]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, None), (None, 0), (99, 0), (1, 1), (1, 1)]]
)
def test_uninformative_labels_reject_no_documents(spark, labels):
    docs_df, labels = make_documents_df(
        spark, [prose(random.Random(seed), 30) for seed in range(3)]
    ), create_small_dataframe(spark, labels, LABEL_SCHEMA)
    assert learn_rules(docs_df, labels) == []
    assert [
        row.predicted
        for row in score_documents(
            docs_df, fit_ranker_from_labels(docs_df, labels)
        ).collect()
    ] == [1, 1, 1]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = create_small_dataframe(spark, [(1, 0)], LABEL_SCHEMA)
    assert apply_rules(docs_df, learn_rules(docs_df, labels_df)).collect() == []
    assert (
        score_documents(docs_df, fit_ranker_from_labels(docs_df, labels_df)).collect()
        == []
    )


def test_ranker_learns_from_pairwise_preferences_and_applies_quantile_threshold(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [make_noisy_text(rng, doc_id / 100) for doc_id in range(100)]
    )
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(1500)] + [
        (None, 1),
        (3, 777),
    ]
    ranker = fit_ranker_from_preferences(
        docs_df, create_small_dataframe(spark, pairs, "winner long, loser long")
    )
    held_out_df = make_documents_df(
        spark, [make_noisy_text(rng, doc_id / 40) for doc_id in range(40)]
    )
    rows = (
        score_documents(held_out_df, ranker, reject_share=0.25)
        .orderBy("doc_id")
        .collect()
    )
    assert np.corrcoef([row.strength for row in rows], range(40))[0, 1] < -0.97
    assert sum(row.predicted for row in rows) == 30 and all(
        row.predicted for row in rows[:25]
    )


def test_ranker_scores_edge_case_and_duplicate_rows(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [make_noisy_text(rng, doc_id % 2) for doc_id in range(40)]
    )
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(40)], LABEL_SCHEMA
    )
    ranker = fit_ranker_from_labels(docs_df, labels_df)
    assert ranker == fit_ranker_from_labels(
        docs_df.repartition(3), labels_df.union(labels_df).repartition(5)
    )
    texts = [*EDGE_CASE_TEXTS, *[make_noisy_text(rng, 1)] * 2, prose(rng, 100_000)]
    edge_case_df = with_clashing_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "SCORE", "strength"
    )
    rows = collect_and_check_passthrough(score_documents(edge_case_df, ranker))
    scores = {row["text"]: row["score"] for row in rows}
    assert (
        len(rows) == len(texts)
        and scores[None] == scores[""]
        and scores[texts[-2]] < 0.3 <= scores[texts[-1]]
    )
    assert all(0 <= row["score"] == scores[row["text"]] <= 1 for row in rows)


def test_learned_rules_are_accurate_on_held_out_labels(spark, small_dir):
    report = collect_by_id(queries.rule_verdicts(spark, small_dir))
    labels = load_held_out_labels(small_dir)
    assert (
        np.mean(
            [report[doc_id].kept == bool(label) for doc_id, label in labels.items()]
        )
        >= 0.95
    )
    assert any(not row.kept and not row.base_failed for row in report.values())


def test_scores_are_accurate_on_held_out_labels(spark, small_dir):
    report = collect_by_id(queries.quality_scores(spark, small_dir))
    labels = load_held_out_labels(small_dir)
    assert all(report[doc_id].held_out for doc_id in labels)
    assert not {
        row.doc_id for row in queries.read_training_labels(spark, small_dir).collect()
    } & set(labels)
    assert all(row.predicted == (row.score >= 0.3) for row in report.values())
    assert (
        roc_auc(list(labels.values()), [report[doc_id].score for doc_id in labels])
        >= 0.95
    )
    assert (
        np.mean([report[doc_id].predicted == label for doc_id, label in labels.items()])
        >= 0.95
    )
