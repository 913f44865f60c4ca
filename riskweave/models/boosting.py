"""Gradient-boosted trees with log loss, fitted by MLlib and stored as node tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier

from riskweave.functions.randomness import DEFAULT_SEED
from riskweave.models.mllib_trees import fit_ensemble
from riskweave.models.training_set import TrainingSet
from riskweave.models.trees import TreeModel


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training exactly ``rounds`` trees, at the minimum depth that allows ``max_leaves``.

    Each feature has up to ``max_bins - 1`` candidate thresholds. MLlib derives them from the quantiles of a sample
    of ``max_bins`` squared rows (at least 10,000), so splitting on a flag too rare for that sample needs more bins.
    """

    max_leaves: int = 31
    learning_rate: float = 0.1
    rounds: int = 100
    min_leaf_rows: int = 20
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    @property
    def max_depth(self) -> int:
        return math.ceil(math.log2(self.max_leaves))


def fit_boosted(training: TrainingSet, settings: BoostingSettings) -> TreeModel:
    estimator = GBTClassifier(
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    return fit_ensemble(
        estimator, training.vectors().splittable(settings.min_leaf_rows)
    )
