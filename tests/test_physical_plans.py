"""Tests for scans, column pruning and shuffles in the queries' physical plans."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskweave.models.trees import registered_model
from riskweave.operators.profiling import compute_feature_statistics
from riskweave.plans.monitoring import detect_history_drift
from riskweave.plans.preprocessing import write_features
from riskweave.queries import evaluation, explanations, features, scoring
from riskweave.runtime import session_settings
from riskweave.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    get_scanned_columns,
    make_feature_table,
    get_physical_plan,
)


def count_plan_operators(df, operator):
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    "query",
    [scoring.score_batch, explanations.shap_summary],
    ids=lambda query: query.__name__,
)
def test_model_udf_runs_once_and_unused_columns_are_pruned(spark, tiny_dir, query):
    df = query(spark, tiny_dir)
    assert count_plan_operators(df, "ArrowEvalPython") == 1
    assert get_scanned_columns(df) <= {
        "sk_id_curr",
        "target",
        *registered_model(spark, tiny_dir, "form_a").features,
    }


def test_threshold_sweep_scans_scores_once(spark, tiny_dir):
    df = evaluation.threshold_sweep(spark, tiny_dir)
    assert count_plan_operators(df, "Scan parquet") == 1 and get_scanned_columns(
        df
    ) == {"target", *evaluation.EXTERNAL_SCORES}


def test_history_drift_scans_each_table_once_without_broadcast(spark, tiny_dir):
    application_dfs = read_tables(
        spark, tiny_dir, ["application_train", "application_test"]
    ).values()
    history = read_tables(
        spark, tiny_dir, ["installments_payments", "credit_card_balance"]
    )
    df = detect_history_drift(*application_dfs, history, max_broadcast=0)
    assert (
        count_plan_operators(df, "Scan parquet")
        == count_plan_operators(df, "SortMergeJoin")
        == 2
    )


def test_wide_table_medians_run_without_codegen_fallback(spark):
    values = np.arange(2400.0).reshape(3, 800)
    table = make_feature_table(spark, values).checkpoint()
    medians = {
        name: value
        for idx, (name, value) in enumerate(zip(table.names, values[1]))
        if idx % 100 < 60
    }
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert {
            name: stats.median
            for name, stats in compute_feature_statistics(table, medians).items()
        } == medians
        assert compute_feature_statistics(table, []) == {}


def test_features_are_written_without_dictionary_encoding(spark, tmp_path):
    table = make_feature_table(spark, np.tile([0.5, np.inf], (2000, 1)))
    assert_same_rows(
        write_features(table, str(tmp_path)).long(), table.long(), tolerance=0
    )
    row_groups = [
        pq.read_metadata(part_file).row_group(0)
        for part_file in tmp_path.glob("features.parquet/part-*")
    ]
    assert row_groups and not any(
        row_group.column(idx).has_dictionary_page
        for row_group in row_groups
        for idx in (1, 2)
    )
