"""Tests for the training, grid search and study jobs. Searches use small grids; full grids are checked for shape."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskweave import cli
from riskweave.models.base import logistic
from riskweave.models.learners import PRODUCTION_SETTINGS
from riskweave.models.store import ModelStore
from riskweave.sources.csv_files import read_csv
from tests.helpers import make_feature_table, roc_auc


def test_trains_saves_and_scores_with_production_model(spark, small_dir, tmp_path):
    cli.main(["train", "--data", small_dir, "--output", str(tmp_path)])
    scores = (
        pd.read_parquet(tmp_path / "scores.parquet")
        .set_index("sk_id_curr")
        .sort_index()
    )
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    assert roc_auc(test.target, test.proba1) > 0.55 and test.shap_score.isna().all()
    np.testing.assert_allclose(logistic(train.shap_score), train.proba1, atol=1e-9)
    assert set(scores[scores.in_sample].status.value_counts()) == {
        test.status.value_counts().min()
    }

    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.load("production").settings == PRODUCTION_SETTINGS
    assert store.load("production").model.nodes.tree_id.nunique() == 500
    assert store.load_table("production", "metrics").first().roc_auc == pytest.approx(
        roc_auc(test.target, test.proba1)
    )

    def read_export(name):
        return read_csv(spark, str(tmp_path / f"{name}.csv")).toPandas()

    assert (
        read_export("shap_scores")
        .target.value_counts()
        .equals(train.target.value_counts())
    )
    sample = read_export("sample_features")
    assert (
        set(sample.sk_id_curr)
        == set(read_export("sample_labels").sk_id_curr)
        == set(test.index[test.in_sample])
    )
    assert (
        "target" not in sample
        and len(read_export("feature_profile")) == sample.shape[1] - 1
    )

    path_args = [
        "--state",
        str(tmp_path / "state"),
        "--store",
        store.folder,
        "--output",
        str(tmp_path),
    ]
    cli.main(
        [
            "score",
            "--data",
            small_dir,
            "--entry-table",
            "application_train",
            "--model",
            "production",
            *path_args,
        ]
    )
    decisions = (
        pd.read_parquet(tmp_path / "decisions.parquet")
        .set_index("sk_id_curr")
        .sort_index()
    )
    np.testing.assert_allclose(decisions.proba1, scores.proba1)
