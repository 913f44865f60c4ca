"""Training sets and cross-validation folds for model fitting."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.models.vectors import LabelledVectors
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.neighbors import top_k_neighbors, find_neighbors_by_fold
from riskweave.operators.oversampling import (
    DEFAULT_NEIGHBORS,
    ClassSizes,
    find_applicant_neighbors,
    get_minority_rows,
    oversample,
)
from riskweave.operators.sampling import N_FOLDS, with_folds
from riskweave.runtime import checkpoint, map_concurrently
from riskweave.sources.schemas import APPLICANT_ID, LABEL

# Learners scan the data many times, so a partition must hold enough feature values to justify the task overhead.
VALUES_PER_PARTITION = 2_000_000
# Task result size is independent of the row count, so a core gets a second partition only above this limit.
MAX_VALUES_PER_PARTITION = 48_000_000
_ROW_OVERHEAD = 32


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Checkpointed, labelled rows with finite features, and their class counts."""

    table: FeatureTable
    sizes: ClassSizes
    n_synthetic: int = 0
    stored_vectors: LabelledVectors | None = None

    @classmethod
    def of(cls, table: FeatureTable) -> TrainingSet:
        """Build a training set without oversampling."""
        checkpointed = table.checkpoint()
        return cls(checkpointed, ClassSizes.of(checkpointed.rows))

    @classmethod
    def oversampled(
        cls,
        table: FeatureTable,
        neighbors: int,
        reach: float = 1.0,
        nearest: Mapping[int, DataFrame] | None = None,
    ) -> TrainingSet:
        """Build a training set with synthetic minority rows. They exist only here, so never leak into evaluation.

        ``nearest`` optionally provides precomputed nearest neighbours, keyed by label.
        """
        sizes = ClassSizes.of(table.rows)
        balanced_sizes = (
            ClassSizes(*[sizes.minority + sizes.synthetic] * 2)
            if sizes.synthetic
            else sizes
        )
        neighbors_df = (nearest or {}).get(1 - sizes.majority_label)
        oversampled_table = oversample(
            table, neighbors, reach=reach, sizes=sizes, nearest=neighbors_df
        )
        return cls(oversampled_table.checkpoint(), balanced_sizes, sizes.synthetic)

    @classmethod
    def oversampled_by_count(
        cls, table: FeatureTable, counts: Collection[int], reach: float = 1.0
    ) -> dict[int, TrainingSet]:
        """Build one :meth:`oversampled` set per neighbour count, reusing the search for the largest count."""
        nearest = {}
        if len(counts) > 1 and (sizes := ClassSizes.of(table.rows)).synthetic:
            knn_df = find_applicant_neighbors(
                get_minority_rows(table, sizes),
                min(max(counts), sizes.minority - 1),
                reach,
            )
            nearest[1 - sizes.majority_label] = checkpoint(knn_df)
        datasets = map_concurrently(
            table.rows.sparkSession,
            lambda k: cls.oversampled(table, k, reach, nearest),
            counts,
        )
        return dict(zip(counts, datasets))

    @property
    def n_values(self) -> int:
        """The size estimate used for partitioning: the number of feature values plus a per-row overhead."""
        return self.sizes.total * (len(self.table.names) + _ROW_OVERHEAD)

    def n_partitions(self, cores: int) -> int:
        """Return the partition count: the smallest multiple of ``cores`` that fits the data, or fewer for small sets."""
        partitions_per_core = math.ceil(
            self.n_values / (cores * MAX_VALUES_PER_PARTITION)
        )
        return max(
            1,
            min(
                partitions_per_core * cores,
                math.ceil(self.n_values / VALUES_PER_PARTITION),
            ),
        )

    def dealt(self, cores: int) -> TrainingSet:
        """Repartition evenly for ``cores`` to avoid skew, since every tree level waits for the largest partition.

        The rows are checkpointed as vectors, which are shared by all ensembles fitted on this set.
        """
        n_partitions = self.n_partitions(cores)
        keys = self.table.carried
        if n_partitions == 1:
            return replace(self, stored_vectors=self.vectors())
        table = self.table.apply(
            lambda df: df.repartition(n_partitions, *keys).sortWithinPartitions(
                LABEL, *keys
            )
        )
        return replace(
            self,
            table=table,
            stored_vectors=LabelledVectors.of(table.rows, table.names),
        )

    def vectors(self) -> LabelledVectors:
        """Return the rows as MLlib vectors. They are converted on every call unless stored by :meth:`dealt`."""
        return self.stored_vectors or LabelledVectors.of(
            self.packed_rows(), self.table.names
        )

    def packed_rows(self) -> DataFrame:
        """Return the labels and features, coalesced to a partition count that suits the data size."""
        return self.table.rows.select(LABEL, FEATURES).coalesce(
            max(1, math.ceil(self.n_values / VALUES_PER_PARTITION))
        )


@dataclass(frozen=True)
class Folds:
    """Labelled rows with a ``fold`` column, and precomputed neighbour pairs reused for oversampling in every fit."""

    table: FeatureTable
    count: int
    neighbors: int
    minority_label: int
    pairs: DataFrame

    @classmethod
    def of(
        cls,
        table: FeatureTable,
        neighbors: int = DEFAULT_NEIGHBORS,
        n_folds: int = N_FOLDS,
    ) -> Folds:
        """Assign folds and find neighbours. ``table`` is read many times, so it should be stored or checkpointed."""
        fold_table = table.apply(lambda df: with_folds(df, n_folds))
        sizes = ClassSizes.of(table.rows)
        points = (
            get_minority_rows(fold_table, sizes)
            .rows.select(APPLICANT_ID, FEATURES, "fold")
            .toDF("id", "vector", "fold")
        )
        return cls(
            fold_table,
            n_folds,
            neighbors,
            1 - sizes.majority_label,
            checkpoint(find_neighbors_by_fold(points, neighbors)),
        )

    def training_set(self, holdout_fold: int | None = None) -> TrainingSet:
        """Build an oversampled training set from all folds, excluding ``holdout_fold`` if given."""
        is_train_row, is_train_neighbor = (
            ~F.col(name).eqNullSafe(holdout_fold) for name in ("fold", "neighbor_fold")
        )
        neighbors_df = top_k_neighbors(
            self.pairs.where(is_train_row & is_train_neighbor), self.neighbors
        )
        neighbors_by_label = {
            self.minority_label: neighbors_df.withColumnRenamed("id", APPLICANT_ID)
        }
        return TrainingSet.oversampled(
            self.table.where(is_train_row), self.neighbors, nearest=neighbors_by_label
        )
