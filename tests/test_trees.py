"""Test tree model scoring and SHAP values against reference tree traversal and brute-force Shapley values."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from riskweave.models.trees import NODE_SCHEMA, TreeModel, registered_model
from riskweave.queries import explanations as queries
from riskweave.queries import scoring
from tests.helpers import make_feature_table


def make_random_model(rng, n_trees, max_depth, n_features=4):
    nodes = []

    def build_subtree(tree_id, node_no, n_rows):
        if node_no >= 2**max_depth or n_rows < 2 or rng.random() < 0.15:
            nodes.append(
                (tree_id, node_no, True, "", 0.0, False, 0.0, rng.normal(), n_rows)
            )
            return
        feature = f"x{rng.integers(n_features)}"
        threshold = float(rng.integers(-1, 2))
        nodes.append(
            (
                tree_id,
                node_no,
                False,
                feature,
                threshold,
                rng.random() < 0.5,
                1.0,
                0.0,
                n_rows,
            )
        )
        left_rows = int(rng.integers(1, n_rows))
        build_subtree(tree_id, 2 * node_no, left_rows)
        build_subtree(tree_id, 2 * node_no + 1, n_rows - left_rows)

    for tree_id in range(n_trees):
        build_subtree(tree_id, 1, 5000)
    return TreeModel.from_nodes(pd.DataFrame(nodes, columns=NODE_SCHEMA.names))


def expected_tree_output(tree, row, known_features, node_no=1):
    """Return the tree's expected output given ``known_features``, weighting other splits by training row count."""
    node = tree[node_no]
    if node.is_leaf:
        return node.leaf_value
    if node.feature in known_features:
        value = row.get(node.feature, math.nan)
        goes_left = (
            value <= node.threshold if math.isfinite(value) else node.missing_left
        )
        return expected_tree_output(
            tree, row, known_features, 2 * node_no + (not goes_left)
        )
    children = (2 * node_no, 2 * node_no + 1)
    return (
        sum(
            expected_tree_output(tree, row, known_features, child)
            * tree[child].train_rows
            for child in children
        )
        / node.train_rows
    )


def extract_trees(model):
    return [
        {node.node_no: node for node in nodes.itertuples()}
        for _, nodes in model.nodes.groupby("tree_id")
    ]


def brute_force_shapley(model, row):
    shap_values = dict.fromkeys(model.features, 0.0)
    for tree in extract_trees(model):
        split_features = {node.feature for node in tree.values() if not node.is_leaf}
        subsets = [
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        ]
        subset_outputs = {
            subset: expected_tree_output(tree, row, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in split_features - subset:
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, len(subset))
                )
                shap_values[feature] += weight * (
                    subset_outputs[subset | {feature}] - subset_outputs[subset]
                )
    return shap_values


def test_unknown_model_name_raises_lookup_error(spark, tiny_dir):
    with pytest.raises(LookupError, match="'nobody'"):
        registered_model(spark, tiny_dir, "nobody")


def test_form_model_shap_values_match_margins_and_brute_force(spark, odd_dir):
    shap_df = queries.tree_shap(spark, odd_dir).toPandas()
    margins = (
        scoring.score_batch(spark, odd_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .margin.sort_index()
    )
    np.testing.assert_allclose(
        shap_df.groupby("sk_id_curr").shap.sum() + shap_df.base_value[0],
        margins,
        atol=1e-10,
    )
    archived_scores = (
        queries.shap_scores_by_class(spark, odd_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    np.testing.assert_allclose(archived_scores.score, margins, atol=1e-10)
    np.testing.assert_allclose(
        archived_scores.shap_up,
        shap_df.shap.clip(lower=0).groupby(shap_df.sk_id_curr).sum(),
    )

    applicant_df = shap_df[shap_df.sk_id_curr == margins.index[0]].set_index("feature")
    expected = brute_force_shapley(
        registered_model(spark, odd_dir, "form_a"), applicant_df.value.to_dict()
    )
    assert applicant_df.shap.to_dict() == pytest.approx(expected, abs=1e-10)
