"""Tests that validate fitted models against reference computations and holdout data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from riskweave.models.base import (
    ConstantModel,
    get_required_features,
    logistic,
    predict_probabilities,
)
from riskweave.models.boosting import BoostingSettings
from riskweave.models.forest import ForestSettings
from riskweave.models.learners import fit_model, fit_models
from riskweave.models.logistic import LogisticSettings
from riskweave.models.mllib_trees import from_mllib
from riskweave.models.stacking import StackedModel, score_stacked
from riskweave.models.store import ModelStore, Run
from riskweave.models.training_set import TrainingSet
from riskweave.models.trees import TreeModel, registered_model
from riskweave.queries import scoring
from tests.helpers import assert_same_rows, make_feature_table, roc_auc

SMALL_TREES = BoostingSettings(
    max_leaves=6, learning_rate=0.3, rounds=30, min_leaf_rows=25
)


def make_synthetic_dataset(n_rows, seed):
    """Generate low-cardinality features, a constant and a rare flag, with labels that depend on an interaction term."""
    rng = np.random.default_rng(seed)
    values = np.c_[
        rng.integers(-5, 6, (n_rows, 4)), np.ones(n_rows), rng.random(n_rows) < 0.1
    ]
    margins = (
        0.3 * values[:, 0] * np.sign(values[:, 1])
        + 0.4 * values[:, 2]
        + 2 * values[:, 5]
        - 1.5
    )
    return values, (rng.random(n_rows) < logistic(margins)).astype(int)


def select_model_inputs(model, values):
    return values[:, [int(name[1:]) for name in model.features]]


def fit_logistic_newton(values, labels, c=1.0):
    """Minimise L2-penalised logistic loss with Newton's method; return the weights (intercept last) and mean loss."""
    design = np.c_[values, np.ones(len(values))]
    penalty = np.r_[np.full(values.shape[1], 1 / c), 0]
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = logistic(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + np.diag(penalty)
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty * weights)
    loss = (
        np.logaddexp(0, design @ weights * (1 - 2 * labels)).sum()
        + penalty @ weights**2 / 2
    )
    return weights, loss / len(values)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        make_feature_table(spark, *make_synthetic_dataset(2000, seed=0))
    )


@pytest.fixture(scope="module")
def boosted(training):
    return fit_model(training, SMALL_TREES)


def rows_by_node(tree, values):
    node_masks = {1: np.ones(len(values), bool)}
    for node in tree[~tree.is_leaf].itertuples():
        left_mask = values[:, int(node.feature[1:])] <= node.threshold
        node_masks[2 * node.node_no] = node_masks[node.node_no] & left_mask
        node_masks[2 * node.node_no + 1] = node_masks[node.node_no] & ~left_mask
    return node_masks


def test_each_boosted_tree_fits_residuals_with_best_splits(boosted):
    values, labels = make_synthetic_dataset(2000, seed=0)
    margins = np.zeros(len(labels))
    assert boosted.nodes.tree_id.nunique() == SMALL_TREES.rounds
    for tree_id, tree in boosted.nodes.groupby("tree_id"):
        residuals, learning_rate = (
            (4 * (labels - logistic(margins)), 0.3)
            if tree_id
            else (2.0 * labels - 1, 1)
        )
        node_masks = rows_by_node(tree, values)
        assert tree.train_rows.tolist() == [
            node_masks[node_no].sum() for node_no in tree.node_no
        ]
        assert (
            tree.node_no.max() < 16
            and tree.train_rows.min() >= SMALL_TREES.min_leaf_rows
        )
        for node in tree.itertuples():
            mask = node_masks[node.node_no]
            if node.is_leaf:
                assert node.leaf_value == pytest.approx(
                    2 * learning_rate * residuals[mask].mean(), abs=1e-9
                )
                margins[mask] += node.leaf_value
            else:
                assert node.gain == pytest.approx(
                    best_split_gain(values[mask], residuals[mask])
                )


def best_split_gain(values, residuals):
    """Return the largest reduction in squared error among splits where both children meet ``min_leaf_rows``."""
    left_masks = [
        column <= threshold for column in values.T for threshold in np.unique(column)
    ]
    valid_masks = [
        left
        for left in left_masks
        if min(left.sum(), (~left).sum()) >= SMALL_TREES.min_leaf_rows
    ]
    min_sse = min(
        residuals[left].var() * left.sum() + residuals[~left].var() * (~left).sum()
        for left in valid_masks
    )
    return residuals.var() * len(residuals) - min_sse


def test_stacked_model_round_trip_preserves_base_names_and_scores(
    spark, training, boosted, tmp_path
):
    base_models = {"long run": boosted, "short": boosted.first_trees(2)}
    store = ModelStore(spark, str(tmp_path))
    stack = StackedModel.fit(training.table, base_models)
    for name, model in {**base_models, "stack": stack}.items():
        store.save(name, Run(model))
    loaded = store.load("stack")
    assert list(loaded.model.bases) == list(base_models)
    expected = score_stacked(training.table, base_models, stack.combiner).drop(
        *base_models
    )
    assert_same_rows(loaded.score(training.table).rows.drop("features"), expected)


def test_run_imputes_missing_values_across_model_types(training, boosted):
    fills = {
        f"x{index}": fill_value
        for index, fill_value in enumerate([-5.0, 5.0, 0.0, 1.0, 1.0, 1.0])
    }
    values, _ = make_synthetic_dataset(300, seed=2)
    is_missing = np.random.default_rng(0).random(values.shape) < 0.3
    linear = fit_model(training, LogisticSettings())
    for model in (
        boosted,
        linear,
        StackedModel.fit(training.table, {"a": boosted, "b": linear}),
    ):
        scorer = Run(model, fill_values=fills).scorer
        expected = model.probability(
            select_model_inputs(
                model, np.where(is_missing, list(fills.values()), values)
            )
        )
        np.testing.assert_array_equal(
            scorer.probability(
                select_model_inputs(model, np.where(is_missing, np.nan, values))
            ),
            expected,
        )


def test_batched_fits_match_individual_fits(spark, training, boosted):
    other_training = TrainingSet.of(
        make_feature_table(spark, *make_synthetic_dataset(500, seed=5))
    )
    settings = replace(SMALL_TREES, rounds=3)
    fits = [
        (other_training, BoostingSettings(rounds=2)),
        (training, settings),
        (training, replace(settings, rounds=6)),
    ]
    _, three_round_model, six_round_model = fit_models(fits)
    pd.testing.assert_frame_equal(three_round_model.nodes, boosted.first_trees(3).nodes)
    pd.testing.assert_frame_equal(six_round_model.nodes, boosted.first_trees(6).nodes)


def test_boosting_without_valid_split_predicts_base_rate(spark):
    model = fit_model(
        TrainingSet.of(
            make_feature_table(spark, [[1, 5], [2, 5], [3, 5], [4, 5]], [0, 0, 0, 1])
        ),
        SMALL_TREES,
    )
    assert model.probability(np.empty((1, 0))) == pytest.approx(0.25)


def test_tree_models_generalise_to_holdout_data(training, boosted):
    values, labels = make_synthetic_dataset(3000, seed=1)
    forests = fit_models(
        [
            (training, ForestSettings(trees=trees, max_features=3, max_depth=6))
            for trees in (10, 30)
        ]
    )
    for model in (boosted, *forests):
        scores = model.probability(select_model_inputs(model, values))
        assert roc_auc(labels, scores) > 0.8 and scores.mean() == pytest.approx(
            labels.mean(), abs=0.03
        )
    assert [forest.nodes.tree_id.nunique() for forest in forests] == [10, 30]


def test_converted_forest_matches_mllib_predictions(spark, training):
    df = training.table.rows.select(
        "target", "features", array_to_vector("features").alias("vector")
    )
    mllib_model = RandomForestRegressor(
        featuresCol="vector", labelCol="target", numTrees=7, seed=1
    ).fit(df)
    model = from_mllib(spark, mllib_model, training.table.names)
    scored_rows = mllib_model.transform(df).collect()
    actual = model.probability(
        select_model_inputs(model, np.array([row.features for row in scored_rows]))
    )
    np.testing.assert_allclose(actual, [row.prediction for row in scored_rows])


def test_logistic_fits_converge_to_penalised_optima(training):
    candidates = [LogisticSettings(c=0.01), LogisticSettings(c=10)]
    for settings, model in zip(
        candidates, fit_models([(training, settings) for settings in candidates])
    ):
        weights, _ = fit_logistic_newton(
            *make_synthetic_dataset(2000, seed=0), settings.c
        )
        np.testing.assert_allclose(
            [*model.coefficients, model.intercept], weights, atol=1e-10
        )


@pytest.mark.parametrize(
    "settings", [SMALL_TREES, ForestSettings(), LogisticSettings()]
)
def test_single_class_fit_returns_constant_model(spark, settings):
    single_class_set = TrainingSet.oversampled(
        make_feature_table(spark, [[1], [2]], [1, 1]), 5
    )
    assert fit_model(single_class_set, settings) == ConstantModel(1)


def test_runs_round_trip_through_model_store(spark, training, boosted, tmp_path):
    values, _ = make_synthetic_dataset(50, seed=2)
    runs = {
        "boosted": Run(boosted, SMALL_TREES, 30, {"x0": 0.1 + 0.2}),
        "forest": Run(TreeModel(boosted.nodes, in_log_odds=False), ForestSettings()),
        "logistic": Run(fit_model(training, LogisticSettings()), LogisticSettings()),
        "constant": Run(ConstantModel(0)),
    }
    for name, run in runs.items():
        ModelStore(spark, str(tmp_path)).save(name, run)
        loaded = ModelStore(spark, str(tmp_path)).load(name)
        assert replace(loaded, model=None) == replace(run, model=None)
        before, after = (
            r.model.probability(select_model_inputs(r.model, values))
            for r in (run, loaded)
        )
        np.testing.assert_array_equal(before, after)


def test_stacking_probabilities_match_reference_meta_learner(spark, odd_dir):
    def build_meta_features(pdf):
        return np.c_[1 - pdf.proba_a, pdf.proba_a, 1 - pdf.proba_b, pdf.proba_b]

    models = {
        f"proba_{name}": registered_model(spark, odd_dir, f"form_{name}")
        for name in "ab"
    }
    features = scoring.read_form_features(
        spark, odd_dir, "application_train", get_required_features(models.values())
    )
    train_scores = predict_probabilities(features, models).toPandas()
    weights, _ = fit_logistic_newton(
        build_meta_features(train_scores), train_scores.target.to_numpy()
    )
    stacked = scoring.stacking(spark, odd_dir).toPandas()
    np.testing.assert_allclose(
        stacked.proba1,
        logistic(build_meta_features(stacked) @ weights[:4] + weights[4]),
        rtol=1e-9,
    )
