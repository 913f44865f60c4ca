"""Queries that evaluate external scores, treated as default probabilities, against the training labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.outcomes import (
    DECISION_THRESHOLD,
    OUTCOMES,
    metric_columns,
    probability_or_null,
)
from riskweave.operators import evaluation
from riskweave.operators.density import density_by_outcome
from riskweave.operators.evaluation import (
    COMPARISON_THRESHOLDS,
    PROBABILITY,
    SWEEP_THRESHOLDS,
)
from riskweave.operators.sampling import sample_balanced, sample_one_per_group
from riskweave.plans.exports import export_blind_sample
from riskweave.runtime import checkpoint, scratch_folder
from riskweave.sources.schemas import (
    APPLICANT_ID,
    LABEL,
    LABELLED_APPLICATION_SCHEMA,
    TRAINING_TABLE,
)
from riskweave.sources.tables import read_table, create_small_dataframe, write_table

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
# This score is populated for nearly every application.
MAIN_SCORE = "ext_source_2"


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's prediction and outcome at the two candidate thresholds, 0.39 and 0.41."""
    scores = _read_with_main_score(spark, data_dir).withColumn(
        "threshold_pct", F.explode(array_literal([39, 41], "int"))
    )
    predictions = evaluation.with_outcomes(scores, F.col("threshold_pct") / 100)
    return predictions.select(
        APPLICANT_ID, "threshold_pct", LABEL, PROBABILITY, "pred", "status"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's confusion matrix, cost, recall, precision and accuracy at the comparison thresholds."""
    metrics = [
        *metric_columns("n"),
        *OUTCOMES,
        *metric_columns("cost", "recall", "precision", "accuracy"),
    ]
    return _compute_confusion_matrices(spark, data_dir, COMPARISON_THRESHOLDS).select(
        "score_name", "threshold_pct", *metrics
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's recall, precision and cost at every threshold from 0.35 to 0.60."""
    metrics = [*OUTCOMES, *metric_columns("recall", "precision", "cost")]
    return _compute_confusion_matrices(spark, data_dir, SWEEP_THRESHOLDS).select(
        "score_name", "threshold_pct", *metrics
    )


def feasible_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds that satisfy the recall and precision constraints, per score and rule."""
    feasible = evaluation.filter_feasible_thresholds(threshold_sweep(spark, data_dir))
    return feasible.select(
        "score_name", "rule_no", "threshold_pct", "recall", "precision", "cost"
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each score's cost, classification metrics, log loss, and exact ROC AUC and PR AUC."""
    report = evaluation.evaluate(_read_external_scores(spark, data_dir), ["score_name"])
    metrics = report.select("score_name", *evaluation.REPORT_METRICS)
    return write_table(metrics, scratch_folder(spark, "evaluation"), "metrics")


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each score's ROC, precision-recall and lift curves."""
    return evaluation.compute_curve_points(
        _read_external_scores(spark, data_dir), ["score_name"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's ROC AUC to within 0.002."""
    auc_by_score = evaluation.approximate_roc_auc(
        _read_external_scores(spark, data_dir), ["score_name"]
    )
    return (
        _score_names(spark)
        .join(auc_by_score, "score_name", "left")
        .fillna(0, ["positives", "negatives"])
    )


def outcome_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's mean probabilities per confusion matrix outcome."""
    return evaluation.mean_by_outcome(
        _read_external_scores(spark, data_dir), ["score_name"]
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of both class probabilities for each outcome of the main score."""
    return density_by_outcome(_read_scored_applications(spark, data_dir))


def balanced_outcome_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample an equal number of applications per outcome and export them for blind review."""
    sample = checkpoint(
        sample_balanced(
            evaluation.with_outcomes(_read_scored_applications(spark, data_dir)),
            "status",
        )
    )
    export_blind_sample(
        sample.select(LABELLED_APPLICATION_SCHEMA.names),
        scratch_folder(spark, "sample"),
    )
    return sample.select(APPLICANT_ID, LABEL, PROBABILITY, "pred", "status")


def outcome_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample one application per outcome at the decision threshold."""
    scores = _read_scored_applications(spark, data_dir).select(
        APPLICANT_ID, LABEL, PROBABILITY
    )
    sample = sample_one_per_group(
        evaluation.with_outcomes(scores, DECISION_THRESHOLD), "status"
    )
    return sample.select("status", LABEL, "pred", "n", APPLICANT_ID, PROBABILITY)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a majority-class classifier as the baseline for all models."""
    return evaluation.evaluate_majority_baseline(
        read_table(spark, data_dir, TRAINING_TABLE)
    )


def _read_with_main_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_TABLE).withColumn(
        PROBABILITY, probability_or_null(F.col(MAIN_SCORE))
    )


def _read_scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_main_score(spark, data_dir).where(
        F.col(MAIN_SCORE).between(0.0, 1.0)
    )


def _read_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_scores(
        read_table(spark, data_dir, TRAINING_TABLE), EXTERNAL_SCORES
    )


def _score_names(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, zip(EXTERNAL_SCORES), "score_name string")


def _compute_confusion_matrices(
    spark: SparkSession, data_dir: str, thresholds_pct: Sequence[int]
) -> DataFrame:
    return evaluation.confusion_by_threshold(
        _read_external_scores(spark, data_dir), thresholds_pct, _score_names(spark)
    )
