"""Column expressions for predicted labels, confusion matrix outcomes, classification metrics and cost."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.numeric import safe_divide

# Maps each confusion matrix outcome to its (label, prediction) pair.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Lending to someone who defaults costs ten times as much as refusing someone who would have repaid.
FALSE_NEGATIVE_COST = 10
FALSE_POSITIVE_COST = 1

# Models are compared at the neutral threshold. Credit decisions use a lower one, as false negatives cost more.
NEUTRAL_THRESHOLD = 0.5
DECISION_THRESHOLD = 0.39


def probability_or_null(score: Column) -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    return F.when(score.between(0.0, 1.0), score)


def predict_label(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0. Nulls propagate."""
    return (probability > threshold).cast("int")


def confusion_outcome(label: Column, prediction: Column) -> Column:
    """Classify a (label, prediction) pair as ``tn``, ``fp``, ``fn`` or ``tp``, or an empty string if invalid."""
    cases = [
        F.when((label == actual) & (prediction == predicted), name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return F.coalesce(*cases, F.lit(""))


def metric_columns(
    *names: str,
    missed_default_cost: float = FALSE_NEGATIVE_COST,
    false_alarm_cost: float = FALSE_POSITIVE_COST,
) -> list[Column]:
    """Build the requested metrics from the count columns ``tn``, ``fp``, ``fn`` and ``tp``.

    A ratio with a zero denominator evaluates to 0.
    """
    tn, fp, fn, tp = (F.col(name) for name in OUTCOMES)
    n = tn + fp + fn + tp
    formulas = {
        "n": n,
        "positives": tp + fn,
        "negatives": tn + fp,
        "cost": safe_divide(missed_default_cost * fn + false_alarm_cost * fp, n),
        "recall": safe_divide(tp, tp + fn),
        "precision": safe_divide(tp, tp + fp),
        "accuracy": safe_divide(tp + tn, n),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return [formulas[name].alias(name) for name in names]
