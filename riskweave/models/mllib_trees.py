"""Convert MLlib tree ensembles to node tables, so they can be scored and explained like any other tree model."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import lookup
from riskweave.models.trees import TreeModel, collect_nodes
from riskweave.models.vectors import LabelledVectors
from riskweave.operators.feature_table import FEATURES
from riskweave.runtime import own_folder
from riskweave.sources.schemas import LABEL


def fit_ensemble(
    estimator: GBTClassifier | RandomForestRegressor, vectors: LabelledVectors
) -> TreeModel:
    ensemble = estimator.setLabelCol(LABEL).setFeaturesCol(FEATURES).fit(vectors.rows)
    return from_mllib(vectors.rows.sparkSession, ensemble, vectors.names)


def from_mllib(
    spark: SparkSession,
    ensemble: GBTClassificationModel | RandomForestRegressionModel,
    feature_names: Sequence[str],
) -> TreeModel:
    """Convert an MLlib ensemble fitted on the continuous features ``feature_names`` to a :class:`TreeModel`.

    The ensemble is saved and read back, since no other public API exposes its nodes.
    A forest averages its trees. The weighted sum of boosted trees is half the log-odds.
    """
    is_boosted = isinstance(ensemble, GBTClassificationModel)
    weights = ensemble.treeWeights
    leaf_scales = [
        2 * float(weight) if is_boosted else 1 / len(weights) for weight in weights
    ]
    is_leaf = F.col("leftChild") < 0
    with own_folder(spark, "ensemble") as temp_dir:
        ensemble.save(f"{temp_dir}/model")
        saved_df = spark.read.parquet(f"{temp_dir}/model/data").select(
            F.col("treeID").alias("tree_id"), "nodeData.*"
        )
        nodes_df = saved_df.select(
            "tree_id",
            "id",
            "leftChild",
            "rightChild",
            is_leaf.alias("is_leaf"),
            F.coalesce(lookup(feature_names, "split.featureIndex"), F.lit("")).alias(
                "feature"
            ),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.lit(False).alias("missing_left"),
            F.when(~is_leaf, F.col("gain") * F.col("rawCount")).alias("gain"),
            F.when(
                is_leaf, F.col("prediction") * lookup(leaf_scales, "tree_id", "double")
            ).alias("leaf_value"),
            F.col("rawCount").alias("train_rows"),
        )
        return TreeModel.from_nodes(
            _with_node_numbers(collect_nodes(nodes_df.fillna(0.0))),
            in_log_odds=is_boosted,
        )


def _with_node_numbers(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add the ``node_no`` column. Relies on MLlib's ids ordering every parent before its children."""
    nodes = nodes.sort_values(["tree_id", "id"])
    node_numbers: dict[tuple[int, int], int] = {}
    for tree_id, node_id, left_id, right_id in zip(
        nodes.tree_id, nodes.id, nodes.leftChild, nodes.rightChild
    ):
        node_no = node_numbers.setdefault((tree_id, node_id), 1)
        node_numbers[tree_id, left_id], node_numbers[tree_id, right_id] = (
            2 * node_no,
            2 * node_no + 1,
        )
    return nodes.assign(
        node_no=[node_numbers[key] for key in zip(nodes.tree_id, nodes.id)]
    )
