"""Tree ensembles represented as node tables.

Traversal starts at ``node_no`` 1. From split ``n`` a row goes to ``2n`` if its value is at most the threshold,
otherwise to ``2n + 1``; a null, NaN or infinite value goes to ``2n`` if and only if ``missing_left`` is set.
A row's margin is the sum of the leaf values it reaches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.matrices import get_row_slices
from riskweave.functions.numeric import sigmoid
from riskweave.models.base import logistic, model_outputs
from riskweave.operators.evaluation import PROBABILITY
from riskweave.operators.feature_table import FeatureTable
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import read_table, create_small_dataframe

# Maximum number of nodes to collect and broadcast (about 120 MB).
MAX_NODES = 2_000_000

NODE_SCHEMA = StructType(
    [
        field
        for field in SCHEMAS["model_nodes"]
        if field.name not in ("node_id", "model_name")
    ]
)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble whose ``nodes`` follow :data:`NODE_SCHEMA`, sorted by tree and node number.

    The margin is in log-odds for boosted trees. For a forest it is the probability itself.
    """

    nodes: pd.DataFrame
    in_log_odds: bool = True

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, in_log_odds: bool = True) -> TreeModel:
        return cls(
            nodes[NODE_SCHEMA.names].sort_values(
                ["tree_id", "node_no"], ignore_index=True
            ),
            in_log_odds,
        )

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, in_log_odds: bool = True, max_nodes: int = MAX_NODES
    ) -> TreeModel:
        return cls.from_nodes(
            collect_nodes(nodes_df.select(NODE_SCHEMA.names), max_nodes), in_log_odds
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.nodes.itertuples(index=False), NODE_SCHEMA
        )

    @cached_property
    def features(self) -> tuple[str, ...]:
        """The features the model splits on, in code point order."""
        return tuple(sorted(self.nodes.feature[~self.nodes.is_leaf].unique()))

    def first_trees(self, n_trees: int, scale: float = 1.0) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` trees, with leaf values multiplied by ``scale``."""
        selected_nodes = self.nodes[(self.nodes.node_no == 1).cumsum() <= n_trees]
        return TreeModel(
            selected_nodes.assign(leaf_value=selected_nodes.leaf_value * scale),
            self.in_log_odds,
        )

    def filling(self, fill_values: Mapping[str, float]) -> TreeModel:
        """Return a model that routes missing values as if they had been imputed with ``fill_values``."""
        node_fill_values = self.nodes.feature.map(fill_values).astype(float)
        missing_left = self.nodes.missing_left.where(
            node_fill_values.isna(), node_fill_values <= self.nodes.threshold
        )
        return TreeModel(self.nodes.assign(missing_left=missing_left), self.in_log_odds)

    def margin(self, values: np.ndarray) -> np.ndarray:
        """Compute each row's margin with a vectorised traversal of all trees, one level per step."""
        nodes, n_features = self.nodes, len(self.features)
        is_leaf = nodes.is_leaf.to_numpy()
        # Duplicate each feature, with missing values as +inf and as -inf, so that each step needs only one comparison.
        is_finite = np.isfinite(values)
        missing_high = np.where(is_finite, values, np.inf)
        missing_low = np.where(is_finite, values, -np.inf)
        expanded_values = np.column_stack(
            [missing_high, missing_low, np.zeros(len(values))]
        )
        column_idx = (
            pd.Index(self.features).get_indexer(nodes.feature)
            + n_features * nodes.missing_left.to_numpy()
        )
        column_idx = np.where(is_leaf, 2 * n_features, column_idx)
        threshold = np.where(is_leaf, np.inf, np.nan_to_num(nodes.threshold.to_numpy()))
        left_child = self._left_children()
        leaf_value = nodes.leaf_value.to_numpy()
        roots = np.flatnonzero(nodes.node_no == 1)
        depth = int(nodes.node_no.max()).bit_length() - 1

        margins = np.empty(len(values))
        for row_slice in get_row_slices(len(values), len(roots), cells=1 << 15):
            block = expanded_values[row_slice]
            row_offsets = np.arange(0, block.size, block.shape[1])[:, None]
            node_idx = np.tile(roots, (len(block), 1))
            for _ in range(depth):
                node_idx = left_child[node_idx] + (
                    block.take(row_offsets + column_idx[node_idx]) > threshold[node_idx]
                )
            margins[row_slice] = leaf_value[node_idx].sum(axis=1)
        return margins

    def probability(self, values: np.ndarray) -> np.ndarray:
        margins = self.margin(values)
        return logistic(margins) if self.in_log_odds else margins.clip(0, 1)

    def _left_children(self) -> np.ndarray:
        """Return the index of each split's left child; the right child is at the next index. Leaves map to themselves."""
        node_no = self.nodes.node_no.to_numpy(np.int64)
        tree_offset = np.cumsum(node_no == 1) << 33
        return np.searchsorted(
            tree_offset + node_no,
            tree_offset + np.where(self.nodes.is_leaf, node_no, 2 * node_no),
        )


def collect_nodes(nodes_df: DataFrame, max_nodes: int = MAX_NODES) -> pd.DataFrame:
    """Collect one model's nodes to the driver, raising ``ValueError`` if the model is too large to broadcast."""
    arrow_table = nodes_df.limit(max_nodes + 1).toArrow()
    if arrow_table.num_rows > max_nodes:
        raise ValueError(f"A model may have at most {max_nodes} nodes")
    return arrow_table.to_pandas()


def registered_model(spark: SparkSession, data_dir: str, name: str) -> TreeModel:
    """Load a model by name from the ``model_nodes`` table in ``data_dir``."""
    model = TreeModel.from_table(
        read_table(spark, data_dir, "model_nodes").where(F.col("model_name") == name)
    )
    if model.nodes.empty:
        raise LookupError(f"No model named {name!r} is registered in {data_dir}")
    return model


def with_margin(table: FeatureTable, model: TreeModel) -> FeatureTable:
    """Add the ``margin`` and both class probabilities, ``proba0`` and ``proba1``."""
    probability = sigmoid(F.col("margin")) if model.in_log_odds else F.col("margin")
    scored = table.with_column("margin", model_outputs(table, [model], "margin")[0])
    return scored.apply(
        lambda df: df.withColumns({"proba0": 1 - probability, PROBABILITY: probability})
    )
