"""Stacking: a logistic meta-model fitted on the class probabilities of base models (Wolpert, 1992)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskweave.functions.names import quoted
from riskweave.models.base import (
    Model,
    get_required_features,
    predict_probabilities,
    with_probability,
)
from riskweave.models.learners import fit_model
from riskweave.models.logistic import LogisticSettings
from riskweave.models.training_set import TrainingSet
from riskweave.operators.feature_table import FEATURES, FeatureTable

COMBINER_SETTINGS = LogisticSettings()
STACKING_RUN = "stacking"


@dataclass(frozen=True)
class StackedModel:
    """A stacked ensemble of ``bases``, keyed by run name.

    The ``combiner`` takes both class probabilities of each base model, in the order of ``bases``.
    """

    bases: Mapping[str, Model]
    combiner: Model

    @classmethod
    def fit(cls, table: FeatureTable, base_models: dict[str, Model]) -> StackedModel:
        return cls(base_models, fit_combiner(table, base_models))

    @property
    def features(self) -> list[str]:
        return get_required_features(self.bases.values())

    def probability(self, values: np.ndarray) -> np.ndarray:
        feature_indices = {name: index for index, name in enumerate(self.features)}
        class_probabilities = []
        for base_model in self.bases.values():
            p_default = base_model.probability(
                values[:, [feature_indices[name] for name in base_model.features]]
            )
            class_probabilities += [1 - p_default, p_default]
        return self.combiner.probability(np.column_stack(class_probabilities))


def fit_combiner(table: FeatureTable, base_models: dict[str, Model]) -> Model:
    """Fit the combiner on labelled rows, without oversampling.

    If the base models were fitted on the same rows, the combiner overestimates their performance.
    """
    return fit_model(
        TrainingSet.of(_class_probabilities(table, base_models)), COMBINER_SETTINGS
    )


def score_stacked(
    table: FeatureTable, base_models: dict[str, Model], combiner: Model
) -> DataFrame:
    """Return each base model's probability of default in a column named after it, plus the combined ``proba1``."""
    return with_probability(
        _class_probabilities(table, base_models), combiner
    ).rows.drop(FEATURES)


def _class_probabilities(
    table: FeatureTable, base_models: dict[str, Model]
) -> FeatureTable:
    scored_df = predict_probabilities(table, base_models)
    feature_exprs = {}
    for name in base_models:
        feature_exprs |= {
            f"{name}_class0": f"1 - {quoted(name)}",
            f"{name}_class1": quoted(name),
        }
    return FeatureTable.from_sql(scored_df, feature_exprs, scored_df.columns)
