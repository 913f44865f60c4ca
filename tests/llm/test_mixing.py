from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from riskweave.llm import queries
from riskweave.llm.mixing import weights_by_source, plan_mix, explode_copies
from riskweave.runtime import session_settings
from riskweave.sources.tables import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_and_check_passthrough,
    prose,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "😀", "￿", "", None], [30, 9, 1, 5, 2, 7, 3, 4], k=900
    )
    rows = [
        (doc_id, prose(rng, rng.randrange(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [
        (1, None, "mute"),
        (2, prose(rng, 20_000), "hot"),
    ]
    return create_small_dataframe(spark, rows + [rows[0]] * 20, SCHEMA)


def assert_valid_mix(
    rows: list[dict], weights: dict, budget: float, max_epochs: float
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = brute_force.compute_target_sizes(
        sizes, {source: weights.get(source, 0) for source in sizes}, budget, max_epochs
    )
    for source, source_rows in rows_by_source.items():
        expected_epochs = targets[source] / (sizes[source] or 1)
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= max(
            row["size"] for row in source_rows
        )
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - expected_epochs * len(source_rows)
            )
            < 1
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert (
                math.floor(expected_epochs)
                <= row["copies"]
                <= math.ceil(expected_epochs)
            )
            assert row["taken"] == row["copies"] * row["size"]


def assign_round_robin_weights(rows: list[dict]) -> dict:
    return dict(
        zip(
            sorted(
                {row["source"] for row in rows}, key=lambda name: (name is None, name)
            ),
            cycle([3, 1, 2]),
        )
    )


def test_mix_meets_capped_targets_on_edge_case_rows(docs):
    mix_df = queries.plan_production_mix(with_clashing_columns(docs, "Size", "target"))
    rows = collect_and_check_passthrough(mix_df)
    assert len(rows) == docs.count() and all(
        row["size"] == len(WORD_PATTERN.findall(row["text"] or "")) for row in rows
    )
    assert_valid_mix(rows, assign_round_robin_weights(rows), 1.5, 2)
    assert "Python" not in get_physical_plan(mix_df)


def test_mix_with_explicit_weights_is_independent_of_partitioning(spark, docs):
    weights = {"hot": 1, "é": 5, None: 0.5}
    mix_df = plan_mix(docs, weights_by_source(weights), budget=0.4, max_epochs=3)
    rows = mix_df.toArrow().to_pylist()
    assert_valid_mix(rows, weights, 0.4, 3)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = explode_copies(
            plan_mix(docs.repartition(5), weights_by_source(weights), 0.4, 3)
        ).collect()
    assert Counter(row.text for row in repartitioned_rows) == Counter(
        row["text"] for row in rows for _ in range(row["copies"])
    )


def test_text_column_is_shuffled_once(spark, docs):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(queries.plan_production_mix(docs))
    assert len(re.findall(r"Exchange\nInput .*\btext#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        explode_copies(
            queries.plan_production_mix(create_small_dataframe(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_report_meets_target_sizes(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).toArrow().to_pylist()
    assert_valid_mix(rows, assign_round_robin_weights(rows), 1.5, 2)
