"""Store named runs in a directory, each with its model, settings and any result tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskweave.models.base import ConstantModel, ImputingModel, Model, model_outputs
from riskweave.models.boosting import BoostingSettings
from riskweave.models.forest import ForestSettings
from riskweave.models.learners import Settings
from riskweave.models.logistic import LogisticModel, LogisticSettings
from riskweave.models.stacking import StackedModel
from riskweave.models.trees import NODE_SCHEMA, TreeModel
from riskweave.operators.evaluation import PROBABILITY
from riskweave.operators.feature_table import FeatureTable
from riskweave.sources import files
from riskweave.sources.tables import write_table

_CLASS_REGISTRY = {
    kind.__name__: kind
    for kind in (
        ConstantModel,
        LogisticModel,
        LogisticSettings,
        ForestSettings,
        BoostingSettings,
    )
}


@dataclass(frozen=True)
class Run:
    """A fitted model and its training configuration.

    ``neighbors`` is the neighbour count used for oversampling, if any. ``fill_values`` are used to impute missing
    features when the model has no saved preprocessing state.
    """

    model: Model
    settings: Settings | None = None
    neighbors: int | None = None
    fill_values: dict[str, float] | None = None

    @property
    def scorer(self) -> Model:
        """The model with imputation of ``fill_values`` built in. Jobs must use this for scoring."""
        if not self.fill_values:
            return self.model
        if isinstance(self.model, TreeModel):
            return self.model.filling(self.fill_values)
        return ImputingModel(self.model, self.fill_values)

    def score(self, table: FeatureTable, output_col: str = PROBABILITY) -> FeatureTable:
        """Add the probability of default as ``output_col``. Imputation affects only the model input, not the table."""
        return table.with_column(output_col, model_outputs(table, [self.scorer])[0])


@dataclass(frozen=True)
class ModelStore:
    """Persists runs as plain JSON and Parquet. Trees are stored as a node table, like the registered models."""

    spark: SparkSession
    folder: str

    def save(self, name: str, run: Run) -> None:
        """Save a run under ``name``.

        A stacked model is saved as its combiner and the names of its base runs, which must be in this store.
        """
        if isinstance(run.model, TreeModel):
            self.save_table(name, "nodes", run.model.to_table(self.spark).coalesce(1))
            model_spec = {
                "kind": TreeModel.__name__,
                "in_log_odds": run.model.in_log_odds,
            }
        elif isinstance(run.model, StackedModel):
            combiner_spec = _serialize(run.model.combiner)
            model_spec = {
                "kind": StackedModel.__name__,
                "bases": list(run.model.bases),
                "combiner": combiner_spec,
            }
        else:
            model_spec = _serialize(run.model)
        model_spec["features"] = list(run.model.features)
        run_spec = vars(run) | {
            "model": model_spec,
            "settings": run.settings and _serialize(run.settings),
        }
        files.write_json(self.spark, f"{self.folder}/{name}/run.json", run_spec)

    def load(self, name: str) -> Run:
        run_spec = files.read_json(self.spark, f"{self.folder}/{name}/run.json")
        model_spec = run_spec["model"]
        if model_spec["kind"] == TreeModel.__name__:
            nodes_df = self.spark.read.schema(NODE_SCHEMA).parquet(
                f"{self.folder}/{name}/nodes.parquet"
            )
            model = TreeModel.from_table(nodes_df, model_spec["in_log_odds"])
        elif model_spec["kind"] == StackedModel.__name__:
            base_models = {
                base_name: self.load(base_name).scorer
                for base_name in model_spec["bases"]
            }
            model = StackedModel(base_models, _deserialize(**model_spec["combiner"]))
        else:
            model = _deserialize(**model_spec)
        return Run(
            **run_spec
            | {
                "model": model,
                "settings": run_spec["settings"]
                and _deserialize(**run_spec["settings"]),
            }
        )

    def state_dir(self, name: str) -> str:
        """Return the directory of a run's preprocessing state."""
        return f"{self.folder}/{name}/state"

    def save_table(self, name: str, table_name: str, df: DataFrame) -> DataFrame:
        """Write a result table to a run's directory and return the stored table."""
        return write_table(df, f"{self.folder}/{name}", table_name)

    def load_table(self, name: str, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/{table_name}.parquet")


def _serialize(instance: Any) -> dict[str, Any]:
    return {"kind": type(instance).__name__, **asdict(instance)}


def _deserialize(kind: str, **fields: Any) -> Any:
    return _CLASS_REGISTRY[kind](**fields)
