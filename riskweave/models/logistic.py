"""L2-penalised logistic regression by Newton's method, with one Spark aggregation per iteration.

The features are unscaled, ranging from binary flags to amounts in the millions. On such data MLlib's L-BFGS takes
hundreds of scans and can still stop far from the optimum, while Newton's method converges in about ten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row

from riskweave.functions.matrices import get_row_slices, to_matrix
from riskweave.models.base import logistic
from riskweave.models.training_set import TrainingSet
from riskweave.operators.feature_table import FEATURES
from riskweave.runtime import ship_package
from riskweave.sources.schemas import LABEL

# Caps each task's result at the size of a square matrix of this dimension (128 MB).
MAX_FEATURES = 4096

# Use 16 MB blocks so that temporary arrays reuse memory instead of requesting new allocations from the OS.
_BLOCK_VALUES = 1 << 21
# Added to the diagonal of the scaled Hessian to keep it invertible when features are duplicated.
_DAMPING = 1e-12
# A relative loss increase within this tolerance is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LogisticSettings:
    """Settings for minimising the total log loss plus the sum of squared coefficients divided by ``2 * c``.

    The intercept is not penalised. Fitting stops after a step whose expected loss decrease per row is below ``tol``.
    """

    c: float = 1.0
    tol: float = 1e-13
    max_iterations: int = 1000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model. ``objective`` is its penalised loss per training row."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    objective: float

    def probability(self, values: np.ndarray) -> np.ndarray:
        return logistic(values @ np.asarray(self.coefficients) + self.intercept)


class _LossEvaluation(NamedTuple):
    """The penalised loss per row, with its gradient and Hessian, at ``weights``. The last weight is the intercept."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class _NewtonOptimizer:
    """Newton's method with backtracking for a single fit. A step that increases the loss is halved and retried."""

    def __init__(self, settings: LogisticSettings, n_features: int):
        self.settings = settings
        self.trial = np.zeros(n_features + 1)
        self.best: _LossEvaluation | None = None
        self.is_done = False
        self._n_steps = 0

    def take(self, loss_sums: np.ndarray, n_rows: int) -> None:
        """Advance one iteration, given the result of :func:`_compute_loss_sums` at the ``trial`` weights."""
        evaluation = _evaluate_penalised_loss(
            self.trial, loss_sums, n_rows, self.settings.c
        )
        if self.best is not None:
            self._n_steps += 1
            expected_decrease = (
                self.best.gradient @ (self.best.weights - self.trial) / 2
            )
            self.is_done = (
                expected_decrease < self.settings.tol
                or self._n_steps >= self.settings.max_iterations
            )
        if self.best is None or evaluation.loss <= self.best.loss * (
            1 + _ROUNDING_TOLERANCE
        ):
            self.best, self.trial = evaluation, evaluation.weights + _newton_step(
                evaluation
            )
        else:
            self.trial = (self.best.weights + self.trial) / 2


def fit_logistic(
    training_set: TrainingSet,
    candidates: Sequence[LogisticSettings],
    max_features: int = MAX_FEATURES,
) -> list[LogisticModel]:
    """Fit one model per candidate. The fits share scans, and identical trial weights are evaluated only once.

    Tables with more than ``max_features`` features are rejected, since task result size grows quadratically with
    the feature count.
    """
    feature_names = list(training_set.table.names)
    if not training_set.sizes.total:
        raise ValueError("There are no rows to fit a logistic model on")
    if len(feature_names) > max_features:
        raise ValueError(
            f"A logistic model may have at most {max_features} features, not {len(feature_names)}"
        )
    optimizers = [
        _NewtonOptimizer(settings, len(feature_names)) for settings in candidates
    ]
    fits_per_scan = (max_features + 1) ** 2 // (len(feature_names) + 1) ** 2
    blocks = _cache_design_blocks(training_set)
    try:
        while active := [
            optimizer for optimizer in optimizers if not optimizer.is_done
        ][:fits_per_scan]:
            trials, trial_indices = np.unique(
                [optimizer.trial for optimizer in active], axis=0, return_inverse=True
            )
            for optimizer, loss_sums in zip(
                active, _scan(blocks, trials)[trial_indices]
            ):
                optimizer.take(loss_sums, training_set.sizes.total)
    finally:
        blocks.unpersist()
    optima = [optimizer.best for optimizer in optimizers]
    return [
        LogisticModel(
            feature_names,
            opt.weights[:-1].tolist(),
            float(opt.weights[-1]),
            float(opt.loss),
        )
        for opt in optima
    ]


def _newton_step(evaluation: _LossEvaluation) -> np.ndarray:
    scale = 1 / np.sqrt(np.maximum(np.diag(evaluation.curvature), np.finfo(float).tiny))
    scaled_hessian = evaluation.curvature * scale * scale[:, None] + _DAMPING * np.eye(
        len(scale)
    )
    return -scale * np.linalg.solve(scaled_hessian, scale * evaluation.gradient)


def _evaluate_penalised_loss(
    weights: np.ndarray, loss_sums: np.ndarray, n_rows: int, c: float
) -> _LossEvaluation:
    loss, gradient, hessian = np.split(loss_sums / n_rows, [1, 1 + len(weights)])
    penalty = np.r_[np.full(len(weights) - 1, 1 / (c * n_rows)), 0]
    return _LossEvaluation(
        weights,
        loss.item() + penalty @ weights**2 / 2,
        gradient + penalty * weights,
        hessian.reshape(len(weights), -1) + np.diag(penalty),
    )


def _cache_design_blocks(training_set: TrainingSet) -> RDD:
    """Cache the rows as raw matrices (features, intercept column, label) that later scans read without decoding.

    Each partition emits one Hessian per trial, so the data is coalesced to just enough partitions to use the cores.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.column_stack(
                [
                    to_matrix(batch[FEATURES]),
                    np.ones(batch.num_rows),
                    batch[LABEL].to_numpy(),
                ]
            )
            for row_slice in get_row_slices(*block.shape, cells=_BLOCK_VALUES):
                yield pa.record_batch({"block": [block[row_slice].tobytes()]})

    df = training_set.packed_rows()
    ship_package(df.sparkSession)
    df = df.coalesce(
        training_set.n_partitions(df.sparkSession.sparkContext.defaultParallelism)
    )
    return df.mapInArrow(serialize_blocks, "block binary").rdd.persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _scan(blocks: RDD, trials: np.ndarray) -> np.ndarray:
    """Aggregate :func:`_compute_loss_sums` over all rows for each trial, merging partitions with ``treeReduce``."""
    n_trials, n_weights = trials.shape

    def sum_partition(records: Iterator[Row]) -> Iterator[np.ndarray]:
        loss_sums = np.zeros((n_trials, 1 + n_weights + n_weights**2))
        for record in records:
            block = np.frombuffer(record.block).reshape(-1, n_weights + 1)
            for total, weights in zip(loss_sums, trials):
                total += _compute_loss_sums(block[:, :-1], block[:, -1], weights)
        yield loss_sums

    return blocks.mapPartitions(sum_partition).treeReduce(np.add, depth=3)


def _compute_loss_sums(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian of a block of rows, concatenated into one flat array."""
    margins = design_matrix @ weights
    p_default = logistic(margins)
    p_repaid = logistic(-margins)
    weighted = design_matrix * np.sqrt(p_default * p_repaid)[:, None]
    loss = np.logaddexp(0, np.where(labels, -margins, margins)).sum()
    return np.r_[
        loss,
        np.where(labels, -p_repaid, p_default) @ design_matrix,
        (weighted.T @ weighted).ravel(),
    ]
