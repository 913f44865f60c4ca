"""Common interface for fitted models, and helpers for scoring feature tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array, to_matrix
from riskweave.operators.evaluation import PROBABILITY
from riskweave.operators.feature_table import FeatureTable
from riskweave.runtime import ship_package


class Model(Protocol):
    """A fitted model. Its size depends on its settings, not on the data, so it can be broadcast."""

    features: Sequence[str]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of default for each row of a matrix whose columns are ``features``."""


@dataclass(frozen=True)
class ConstantModel:
    """A model that always predicts one label. Used as the majority baseline and for single-class training sets."""

    label: int
    features: Sequence[str] = ()

    def probability(self, values: np.ndarray) -> np.ndarray:
        return np.full(len(values), float(self.label))


@dataclass(frozen=True)
class ImputingModel:
    """A model wrapper that imputes missing features with ``fill_values`` before scoring."""

    model: Model
    fill_values: Mapping[str, float]

    @property
    def features(self) -> Sequence[str]:
        return self.model.features

    def probability(self, values: np.ndarray) -> np.ndarray:
        fill_vector = np.array(
            [self.fill_values.get(name) for name in self.features], float
        )
        return self.model.probability(
            np.where(np.isfinite(values), values, fill_vector)
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def get_required_features(models: Iterable[Model]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.features))


def model_outputs(
    table: FeatureTable, models: Sequence[Model], output: str = "probability"
) -> Column:
    """Return an array column of each model's ``output``, computed in one UDF call on only the required features.

    Features are matched by exact name; any that are absent from the table are treated as missing values.
    """
    spark = table.rows.sparkSession
    ship_package(spark)
    feature_names = get_required_features(models)
    position = {name: index for index, name in enumerate(feature_names)}
    broadcast = spark.sparkContext.broadcast(
        [(model, [position[name] for name in model.features]) for model in models]
    )

    @F.arrow_udf("array<double>")
    def apply_models(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        return to_list_array(
            np.column_stack(
                [
                    getattr(model, output)(values[:, cols])
                    for model, cols in broadcast.value
                ]
            )
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in downstream filters and projections.
    return apply_models.asNondeterministic()(table.vector(feature_names))


def with_probability(table: FeatureTable, model: Model) -> FeatureTable:
    """Add the model's predicted probability of default as ``proba1``."""
    return table.with_column(PROBABILITY, model_outputs(table, [model])[0])


def predict_probabilities(table: FeatureTable, models: dict[str, Model]) -> DataFrame:
    """Return the passthrough columns and one probability of default column per named model."""
    scored = table.rows.withColumn(
        "outputs", model_outputs(table, list(models.values()))
    )
    return scored.select(
        *table.carried,
        *(F.col("outputs")[index].alias(name) for index, name in enumerate(models)),
    )


def predict_probabilities_long(
    table: FeatureTable, models: Sequence[Model], model_index_col: str
) -> DataFrame:
    """Return one row per record and model, with the passthrough columns, the index into ``models`` and ``proba1``."""
    scored = table.rows.withColumn("outputs", model_outputs(table, models))
    return scored.select(
        *table.carried, F.posexplode("outputs").alias(model_index_col, PROBABILITY)
    )
