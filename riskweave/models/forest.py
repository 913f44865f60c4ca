"""Random forests, fitted by MLlib and stored as node tables, so they are scored and explained like any tree model.

These are regression forests on the 0/1 label. Variance selects the same splits as Gini impurity, and a leaf's mean is
its default rate. MLlib's classifier would merge sibling leaves with the same majority class and lose that detail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressor

from riskweave.functions.randomness import DEFAULT_SEED
from riskweave.models.mllib_trees import fit_ensemble
from riskweave.models.training_set import TrainingSet
from riskweave.models.trees import TreeModel


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each leaf has at least ``min_split // 2`` rows, and each split considers ``max_features`` random features.
    """

    trees: int = 100
    min_split: int = 10
    max_features: int = 100
    max_depth: int = 10
    seed: int = DEFAULT_SEED


def fit_forest(training: TrainingSet, settings: ForestSettings) -> TreeModel:
    estimator = RandomForestRegressor(
        numTrees=settings.trees,
        minInstancesPerNode=max(1, settings.min_split // 2),
        featureSubsetStrategy=str(
            min(settings.max_features, len(training.table.names))
        ),
        maxDepth=settings.max_depth,
        seed=settings.seed,
    )
    return fit_ensemble(estimator, training.vectors())
