"""Labelled training data in MLlib's vector format."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorSizeHint, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from riskweave.operators.feature_table import FEATURES
from riskweave.runtime import checkpoint
from riskweave.sources.schemas import LABEL


@dataclass(frozen=True, eq=False)
class LabelledVectors:
    """MLlib input: ``rows`` holds the label and a ``features`` vector column, with element names in ``names``.

    For each feature, ``separable`` is an upper bound on the row count of the smaller side of any split: the number
    of nonzero values, or 0 if the feature is constant.
    """

    rows: DataFrame
    names: tuple[str, ...]
    separable: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, names: tuple[str, ...]) -> LabelledVectors:
        """Convert feature arrays to vectors once and checkpoint them, preserving partitioning and row order.

        Every fit reads its input three times and validates each stored value, so sparse vectors are used where smaller.
        """
        dense_df = df.select(LABEL, array_to_vector(FEATURES).alias("dense"))
        dense_df = VectorSizeHint(
            inputCol="dense", size=len(names), handleInvalid="optimistic"
        ).transform(dense_df)
        assembled_df = VectorAssembler(
            inputCols=["dense"], outputCol=FEATURES
        ).transform(dense_df)
        # Drop the assembler's per-element metadata, which would be serialised with every task at every tree level.
        vectors_df = checkpoint(
            assembled_df.select(LABEL, FEATURES).withMetadata(FEATURES, {})
        )
        summary = Summarizer.metrics("min", "max", "numNonZeros").summary(
            vectors_df[FEATURES]
        )
        min_values, max_values, nonzero_counts = (
            metric.toArray() for metric in vectors_df.select(summary).first()[0]
        )
        return cls(
            vectors_df, names, np.where(min_values == max_values, 0, nonzero_counts)
        )

    def splittable(self, min_leaf_rows: int) -> LabelledVectors:
        """Drop features that cannot produce a split with at least ``min_leaf_rows`` rows on each side.

        MLlib would otherwise still aggregate statistics for them at every node. It takes a tree's totals from the first
        non-constant feature, so that feature is always kept to get the same rounding as with the full feature set.
        """
        indices = np.union1d(
            np.flatnonzero(self.separable >= min_leaf_rows),
            [np.argmax(self.separable > 0)],
        ).tolist()
        if len(indices) == len(self.names):
            return self
        sliced_df = VectorSlicer(
            inputCol=FEATURES, outputCol="kept", indices=indices
        ).transform(self.rows)
        vectors_df = sliced_df.select(LABEL, sliced_df["kept"].alias(FEATURES))
        return LabelledVectors(
            vectors_df,
            tuple(self.names[index] for index in indices),
            self.separable[indices],
        )
