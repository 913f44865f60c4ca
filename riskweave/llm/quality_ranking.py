"""A quality classifier trained on pairwise preferences (Bradley and Terry 1952), thresholded at a corpus quantile.

A document's strength is a sum of piecewise linear functions of its text statistics. One document is preferred to
another with probability ``sigmoid(difference in strength)``, so the weights minimise the logistic loss on the
feature differences of the preferred pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import column, unique_column_name
from riskweave.llm.text_statistics import (
    FEATURES,
    collect_features,
    features_from_counts,
    collect_labelled_features,
    sample_deterministically,
    compute_text_counts,
)
from riskweave.runtime import ship_package

_KNOT_QUANTILES = (0.0, 0.02, 0.15, 0.5, 0.85, 0.98, 1.0)
_MIN_PAIRS = 20_000
_L2_PENALTY = 0.3

# Strengths are rounded to this step, so their histogram over any corpus is small and exact.
_STRENGTH_STEP = 1 / 256


@dataclass(frozen=True)
class Ramp:
    """A basis function that increases linearly from 0 to 1 as a feature goes from ``low`` to ``high``."""

    feature: str
    low: float
    high: float


@dataclass(frozen=True)
class Ranker:
    """A model that computes a document's strength as a weighted sum of ramps.

    ``slope * strength + intercept`` is the log-odds that the document is good.
    """

    ramps: tuple[Ramp, ...]
    weights: tuple[float, ...]
    slope: float
    intercept: float

    def strength(self, counts: Column) -> Column:
        features = features_from_counts(counts)
        terms = [
            F.least(
                F.greatest(features[ramp.feature] - ramp.low, F.lit(0.0)),
                F.lit(ramp.high - ramp.low),
            )
            * (weight / (ramp.high - ramp.low))
            for ramp, weight in zip(self.ramps, self.weights)
        ]
        total = F.aggregate(
            F.array(F.lit(0.0), *terms), F.lit(0.0), lambda acc, term: acc + term
        )
        return F.rint(total / _STRENGTH_STEP) * _STRENGTH_STEP

    def strength_at(self, probability: float) -> float:
        return (_logit(probability) - self.intercept) / self.slope


def fit_ranker_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Ranker:
    """Fit a ranker on random pairs of good and bad (label 0) documents, using at most ``max_examples`` labels.

    Null labels, null ids and labels without a matching document are ignored; duplicate labels count once. With
    fewer than two classes there are no pairs, and all documents get the same strength.
    """
    features, is_good = collect_labelled_features(
        docs, labels, max_examples, seed, id_col, text_col, label_col
    )
    n_pairs = (
        max(2 * len(is_good), _MIN_PAIRS) if is_good.any() and not is_good.all() else 0
    )
    rng = np.random.default_rng(seed)
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
        for mask in (is_good, ~is_good)
    )
    return _fit_ranker(features, winners, losers, is_good.astype(float))


def fit_ranker_from_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    winner_col: str = "winner",
    loser_col: str = "loser",
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct (winner, loser) id pairs, ignoring any with a missing document."""
    pairs = preferences.select(
        column(winner_col).alias("winner"), column(loser_col).alias("loser")
    )
    pairs = sample_deterministically(pairs, max_pairs, seed)
    doc_ids = pairs.select(F.explode(F.array("winner", "loser")).alias("id")).distinct()
    matched, features = collect_features(docs, doc_ids, id_col, text_col)
    row_by_id = {doc_id: row for row, doc_id in enumerate(matched["id"].to_pylist())}
    row_pairs = [
        [row_by_id[doc_id] for doc_id in pair]
        for pair in pairs.collect()
        if row_by_id.keys() >= set(pair)
    ]
    winners, losers = np.array(row_pairs, np.int64).reshape(-1, 2).T
    wins, losses = (
        np.bincount(indices, minlength=len(features)) for indices in (winners, losers)
    )
    return _fit_ranker(features, winners, losers, (np.sign(wins - losses) + 1) / 2)


def score_documents(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    cutoff: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``strength``, ``score`` (0 to 1, increasing with strength) and ``predicted`` (1 if ``score >= cutoff``).

    Scores are calibrated so that ``cutoff`` corresponds to the ``reject_share`` quantile of document strengths. The
    default is the fraction of documents that the ranker rates more likely bad than good, so nothing is rejected
    from a clean corpus. Documents tied at the quantile are all kept.

    Features are computed from the full text only, and null text is treated as empty. Duplicate rows get the same
    score and each counts towards the quantile. Empty input returns no rows. Other columns, including their nulls,
    are preserved unless an output column has the same name.
    """
    if not 0 < cutoff < 1 or not 0 <= (reject_share or 0) <= 1:
        raise ValueError("cutoff and reject_share must lie between 0 and 1")
    ship_package(docs.sparkSession)
    counts_col = unique_column_name(docs, "_counts")
    ranked = docs.withColumn(counts_col, compute_text_counts(text_col))
    ranked = ranked.withColumn("strength", ranker.strength(F.col(counts_col))).drop(
        counts_col
    )
    threshold = _find_strength_threshold(ranked, ranker, reject_share, cutoff)
    log_odds = ranker.slope * (F.col("strength") - threshold) + _logit(cutoff)
    scored = ranked.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _find_strength_threshold(
    ranked: DataFrame, ranker: Ranker, reject_share: float | None, cutoff: float
) -> float:
    """Return the threshold between rejected and kept documents that best preserves score calibration."""
    histogram = np.array(
        sorted(ranked.groupBy("strength").count().collect()), float
    ).reshape(-1, 2)
    strengths, counts = histogram.T
    n_rejected = (
        counts[strengths < ranker.strength_at(0.5)].sum()
        if reject_share is None
        else round(reject_share * counts.sum())
    )
    n_rejected_bins = np.searchsorted(np.cumsum(counts), n_rejected, "right")
    last_rejected, first_kept = np.concatenate([[-np.inf], strengths, [np.inf]])[
        n_rejected_bins : n_rejected_bins + 2
    ]
    margin = _STRENGTH_STEP / 2
    return float(
        np.clip(ranker.strength_at(cutoff), last_rejected + margin, first_kept - margin)
    )


def _fit_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, targets: np.ndarray
) -> Ranker:
    prior = Ranker((), (), 1.0, _logit((targets.sum() + 1) / (len(targets) + 2)))
    ramps = (
        _build_ramps(features[np.concatenate([winners, losers])])
        if len(winners)
        else ()
    )
    if not ramps:
        return prior
    basis = np.column_stack(
        [
            np.interp(
                features[:, FEATURES.index(ramp.feature)], (ramp.low, ramp.high), (0, 1)
            )
            for ramp in ramps
        ]
    )
    # Pairs reuse documents, so scale the penalty by how often each document is compared.
    penalty = _L2_PENALTY * max(
        len(winners) / min(len(set(winners)), len(set(losers))), 1
    )
    weights = _fit_logistic_weights(
        basis[winners] - basis[losers], np.ones(len(winners)), penalty
    )
    strengths = basis @ weights
    mean_strength = strengths.mean()
    slope, offset = _fit_logistic_weights(
        np.column_stack([strengths - mean_strength, np.ones(len(basis))]), targets, 0.1
    )
    if slope <= 0:
        return prior
    return Ranker(
        ramps,
        tuple(weights.tolist()),
        float(slope),
        float(offset - slope * mean_strength),
    )


def _build_ramps(features: np.ndarray) -> tuple[Ramp, ...]:
    knots = (
        np.unique(np.quantile(values, _KNOT_QUANTILES)).tolist()
        for values in features.T
    )
    return tuple(
        Ramp(name, *bounds)
        for name, points in zip(FEATURES, knots)
        for bounds in zip(points, points[1:])
    )


def _fit_logistic_weights(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - penalty * weights
        )
        while np.abs(step).max() > 1e-7 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-6:
            break
    return weights


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
