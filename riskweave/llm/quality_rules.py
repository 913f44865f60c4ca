"""Interpretable quality rules: two fixed rules, followed by a decision list learned by sequential covering.

Each rule is grown on two thirds of the uncovered examples by FOIL gain, and pruned on the other third, as in
IREP (Fuernkranz and Widmer 1994). The examples it covers are removed before the next rule is learned.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import unique_column_name, with_struct_fields
from riskweave.llm.text_statistics import (
    COUNT_FIELDS,
    FEATURES,
    features_from_counts,
    collect_labelled_features,
    compute_text_counts,
)
from riskweave.runtime import ship_package

_ATTEMPTS_PER_RULE = 5


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either Spark columns or NumPy arrays."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.8,
    min_support: float = 0.001,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents labelled 0, using at most ``max_examples`` labels.

    Each rule must reach ``min_precision`` and correctly reject at least a ``min_support`` fraction of all examples,
    with a minimum of two. Null labels, null ids and labels without a matching document are ignored; duplicate
    labels count once. Returns no rules if there are no bad examples. Ties between conditions are broken by the
    widest margin, so results are deterministic.
    """
    features, is_good = collect_labelled_features(
        docs, labels, max_examples, seed, id_col, text_col, label_col
    )
    return fit_sequential_covering(
        features, ~is_good, min_precision, max(min_support * len(is_good), 2), seed
    )


def apply_rules(
    docs: DataFrame,
    rules: list[Rule],
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``COUNT_FIELDS`` columns, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    The base rules reject texts with fewer than ``min_words`` words or more than ``max_repeat_percent`` of their
    words in repeated windows. Null and empty texts have zero words. Each row is evaluated independently on its full
    text, so duplicate rows get the same result and empty input returns no rows. Other columns, including their
    nulls, are preserved unless an output column has the same name.
    """
    ship_package(docs.sparkSession)
    counts_col = unique_column_name(docs, "_counts")
    counts = F.col(counts_col)
    too_short = counts["n_words"] < min_words
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    reason = F.when(too_short, f"n_words < {min_words}")
    reason = reason.when(
        too_repetitive, f"repeat_word_share > {max_repeat_percent / 100}"
    )
    for rule in rules:
        reason = reason.when(rule.covers(features_from_counts(counts)), str(rule))
    result = _build_result_struct(counts, too_short | too_repetitive, reason)
    return with_struct_fields(
        docs.withColumn(counts_col, compute_text_counts(text_col)), result
    ).drop(counts_col)


def _build_result_struct(counts: Column, base_failed: Column, reason: Column) -> Column:
    return F.struct(
        *(counts[field].alias(field) for field in COUNT_FIELDS),
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def fit_sequential_covering(
    features: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float,
    min_rejected: float,
    seed: int,
) -> list[Rule]:
    """Learn rules for the ``is_bad`` rows by sequential covering. The matrix columns correspond to ``FEATURES``."""
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    failures = 0
    while is_bad.sum() >= min_rejected and failures < _ATTEMPTS_PER_RULE:
        grow_mask = rng.random(len(is_bad)) < 2 / 3
        conditions = _grow_rule(features[grow_mask], is_bad[grow_mask])
        rule = (
            _prune_rule(conditions, features[~grow_mask], is_bad[~grow_mask])
            if conditions
            else None
        )
        covered = (
            rule.covers(_to_feature_dict(features))
            if rule
            else np.zeros(len(is_bad), bool)
        )
        if is_bad[covered].sum() >= max(min_rejected, min_precision * covered.sum()):
            rules.append(rule)
            features = features[~covered]
            is_bad = is_bad[~covered]
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add conditions until no good rows are covered or no condition has positive FOIL gain."""
    conditions = []
    while (
        is_bad.any()
        and not is_bad.all()
        and (condition := _find_best_condition(features, is_bad))
    ):
        conditions.append(condition)
        covered = condition.holds(_to_feature_dict(features))
        features = features[covered]
        is_bad = is_bad[covered]
    return conditions


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    best, best_score = None, (1e-9, 0.0)
    for feature, values in _to_feature_dict(features).items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        rows_below, bad_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
        )
        for above in (False, True):
            n_rows, n_bad = (
                (len(is_bad) - rows_below, is_bad.sum() - bad_below)
                if above
                else (rows_below, bad_below)
            )
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_rows / is_bad.mean())
            split = gains.argmax()
            score = (
                gains[split],
                (unique_values[split + 1] - unique_values[split]) / values.std(),
            )
            if score > best_score:
                best = Condition(
                    feature, above, float(unique_values[split : split + 2].mean())
                )
                best_score = score
    return best


def _prune_rule(
    conditions: list[Condition], features: np.ndarray, is_bad: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix of ``conditions`` with the highest accuracy on the held-out rows."""
    prefixes = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    best = max(
        prefixes,
        key=lambda rule: np.where(is_bad, 1, -1)[
            rule.covers(_to_feature_dict(features))
        ].sum(),
    )
    # Keep only the last bound per feature and direction, since later bounds are tighter.
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in best.conditions
            }.values()
        )
    )


def _to_feature_dict(features: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(FEATURES, features.T))
