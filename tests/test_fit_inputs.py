"""Tests for training input optimisations (vector reuse, feature pruning), which must not change the fitted models."""

from __future__ import annotations

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector

from riskweave.models import learners, training_set
from riskweave.models.boosting import BoostingSettings, fit_boosted
from riskweave.models.mllib_trees import from_mllib
from riskweave.models.training_set import TrainingSet
from tests.helpers import make_feature_table
from tests.test_learners import make_synthetic_dataset

N_ROWS = 600


@pytest.fixture(scope="module")
def flagged(spark):
    """Build a synthetic training set with 14 flags appended: two set on 19 and 20 positive rows, twelve always zero."""
    values, labels = make_synthetic_dataset(N_ROWS, seed=0)
    flags = np.zeros((N_ROWS, 14))
    flags[:19, 0], flags[19:39, 1], labels[:39] = 1, -1, 1
    return TrainingSet.of(make_feature_table(spark, np.c_[values, flags], labels))


@pytest.fixture
def mllib_inputs(monkeypatch):
    """Capture the DataFrame passed to each ``GBTClassifier.fit`` call."""
    original_fit, captured_dfs = GBTClassifier.fit, []

    def spy_fit(estimator, df):
        captured_dfs.append(df)
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return captured_dfs


def test_candidates_read_precomputed_vectors(flagged, mllib_inputs):
    learners.fit_models(
        [
            (flagged, BoostingSettings(rounds=1, learning_rate=rate))
            for rate in (0.1, 0.3)
        ]
    )
    assert len(mllib_inputs) == 2
    for df in mllib_inputs:
        assert "array_to_vector" not in df._jdf.queryExecution().toString()
        assert isinstance(df.first().features, SparseVector)


@pytest.mark.parametrize(
    "values_per_partition", [100, training_set.VALUES_PER_PARTITION]
)
def test_trees_match_mllib_fit_on_unpruned_dense_vectors(
    spark, monkeypatch, flagged, values_per_partition
):
    monkeypatch.setattr(training_set, "VALUES_PER_PARTITION", values_per_partition)
    train = flagged.dealt(cores=2)
    dense_df = train.packed_rows().withColumn("features", array_to_vector("features"))
    reference = GBTClassifier(
        labelCol="target", maxIter=4, minInstancesPerNode=20, seed=1
    ).fit(dense_df)
    model = fit_boosted(train, BoostingSettings(rounds=4, seed=1))
    assert (
        train.vectors().rows.rdd.getNumPartitions() == flagged.n_partitions(2)
        and "x7" in model.features
    )
    pd.testing.assert_frame_equal(
        model.nodes,
        from_mllib(spark, reference, train.table.names).nodes,
        check_exact=True,
    )


@pytest.mark.parametrize(
    ("min_leaf_rows", "n_features"), [(19, 7), (20, 6), (21, 5), (N_ROWS + 1, 1)]
)
def test_boosting_prunes_features_that_cannot_meet_min_leaf_rows(
    flagged, mllib_inputs, min_leaf_rows, n_features
):
    learners.fit_model(flagged, BoostingSettings(rounds=1, min_leaf_rows=min_leaf_rows))
    assert [df.first().features.size for df in mllib_inputs] == [n_features]


def test_boosting_on_only_constant_features_produces_single_leaf_trees(spark):
    constant_set = TrainingSet.of(make_feature_table(spark, [[0, 5]] * 4, [0, 0, 0, 1]))
    assert learners.fit_model(
        constant_set, BoostingSettings(rounds=2)
    ).nodes.is_leaf.tolist() == [True, True]
