"""Binary classification metrics for predicted default probabilities.

``scores_df`` must contain the label and the probability column ``proba1``. Metrics are computed per group.
Groups are expected to be few (named scores, models or folds), but each can have any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.outcomes import (
    NEUTRAL_THRESHOLD,
    OUTCOMES,
    predict_label,
    metric_columns,
    confusion_outcome,
)
from riskweave.operators.running_totals import with_running_totals
from riskweave.operators.sketches import build_quantile_sketch
from riskweave.runtime import checkpoint
from riskweave.sources.schemas import APPLICANT_ID, LABEL

PROBABILITY = "proba1"

# Decision thresholds in percent: the sweep range, and a lowered threshold to compare with the neutral one.
SWEEP_THRESHOLDS = range(35, 61)
COMPARISON_THRESHOLDS = (41, 50)

# Maps each rule number to the (recall, precision) that must both be exceeded for a threshold to be feasible.
FEASIBILITY_RULES = {1: (0.1, 0.4), 2: (0.05, 0.45)}

REPORT_METRICS = (
    "n",
    "cost",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "log_loss",
    "roc_auc",
    "pr_auc",
)

_MIN_PROBABILITY = 1e-15


def unpivot_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot probability columns into rows identified by ``score_name``, dropping values that are not in [0, 1]."""
    return df.unpivot(LABEL, list(columns), "score_name", PROBABILITY).where(
        F.col(PROBABILITY).between(0.0, 1.0)
    )


def with_outcomes(
    scores_df: DataFrame, threshold: Column | float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Add the predicted label ``pred`` and its confusion matrix outcome ``status``."""
    predictions_df = scores_df.withColumn(
        "pred", predict_label(F.col(PROBABILITY), threshold)
    )
    return predictions_df.withColumn(
        "status", confusion_outcome(F.col(LABEL), F.col("pred"))
    )


def count_by_band(
    scores_df: DataFrame, group_cols: Sequence[str], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Count rows as ``n`` per group, label and ``band`` (the number of thresholds the probability exceeds)."""
    band = F.expr(
        " + ".join(
            f"int({PROBABILITY} > {percent / 100!r}D)" for percent in thresholds_pct
        )
    )
    return scores_df.groupBy(*group_cols, LABEL, band.alias("band")).agg(
        F.count("*").alias("n")
    )


def confusion_from_bands(
    bands_df: DataFrame, group_cols: Sequence[str], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Build one confusion matrix per group and ``threshold_pct`` from the output of :func:`count_by_band`."""
    exploded_df = bands_df.select(
        "*",
        F.posexplode(array_literal(sorted(thresholds_pct), "int")).alias(
            "step", "threshold_pct"
        ),
    )
    prediction = (F.col("band") > F.col("step")).cast("int")
    outcome_counts = [
        F.sum(
            F.when(
                (F.col(LABEL) == true_label) & (prediction == pred_label), F.col("n")
            ).otherwise(0)
        ).alias(name)
        for name, (true_label, pred_label) in OUTCOMES.items()
    ]
    return exploded_df.groupBy(*group_cols, "threshold_pct").agg(*outcome_counts)


def confusion_by_threshold(
    scores_df: DataFrame,
    thresholds_pct: Sequence[int] = SWEEP_THRESHOLDS,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` at every threshold in one scan, without replicating the input rows.

    ``groups_df`` lists the groups to report. They appear in the output even if they have no scores.
    """
    groups_df = (
        scores_df.sparkSession.range(1, numPartitions=1).select()
        if groups_df is None
        else groups_df
    )
    bands_df = count_by_band(scores_df, groups_df.columns, thresholds_pct).unionByName(
        groups_df, allowMissingColumns=True
    )
    return confusion_from_bands(bands_df, groups_df.columns, thresholds_pct)


def meets_feasibility_rule(rule_no: int) -> Column:
    """Return whether a row's ``recall`` and ``precision`` satisfy the given rule in :data:`FEASIBILITY_RULES`."""
    min_recall, min_precision = FEASIBILITY_RULES[rule_no]
    return (F.col("recall") > min_recall) & (F.col("precision") > min_precision)


def filter_feasible_thresholds(sweep_df: DataFrame) -> DataFrame:
    """Return each row of a threshold sweep once per ``rule_no`` that it satisfies."""
    satisfied_rules = F.array_compact(
        F.array(
            *(
                F.when(meets_feasibility_rule(rule_no), rule_no)
                for rule_no in FEASIBILITY_RULES
            )
        )
    )
    return sweep_df.withColumn("rule_no", F.explode(satisfied_rules))


def compute_curve_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC, precision-recall and lift points per distinct score, treating scores >= ``threshold`` as positive."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    recall = F.try_divide(tp, "total_positives")
    flagged_share = (tp + fp) / (F.col("total_positives") + F.col("total_negatives"))
    return _cumulative_class_counts(scores_df, group_cols).select(
        *group_cols,
        F.col(PROBABILITY).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        recall.alias("recall"),
        F.try_divide(fp, "total_negatives").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
        flagged_share.alias("flagged_share"),
        (recall / flagged_share).alias("lift"),
    )


def evaluate(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion matrix, cost, derived rates, ``log_loss``, and exact ``roc_auc`` and ``pr_auc``.

    Tied scores get half weight in ``roc_auc``. Both AUCs are null if only one class is present.
    """
    score = F.col(PROBABILITY)
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    prediction = predict_label(score, threshold)
    loss = -positives * _clipped_log(score) - negatives * _clipped_log(1 - score)
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    summary_df = (
        _cumulative_class_counts(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(negatives * (1 - prediction)).alias("tn"),
            F.sum(negatives * prediction).alias("fp"),
            F.sum(positives * (1 - prediction)).alias("fn"),
            F.sum(positives * prediction).alias("tp"),
            (F.sum(loss) / (n_positive + n_negative)).alias("log_loss"),
            F.when(
                has_both_classes,
                F.sum(negatives * (tp - positives / 2)) / n_positive / n_negative,
            ).alias("roc_auc"),
            F.when(
                has_both_classes, F.sum(positives * (tp / (tp + fp))) / n_positive
            ).alias("pr_auc"),
        )
    )
    metrics = metric_columns(
        "n", "positives", "negatives", "cost", "accuracy", "precision", "recall", "f1"
    )
    return summary_df.select(
        *group_cols, *OUTCOMES, *metrics, "log_loss", "roc_auc", "pr_auc"
    )


def evaluate_majority_baseline(df: DataFrame) -> DataFrame:
    """Return one row with the majority class (0 on a tie) and the confusion matrix, accuracy and cost of always predicting it."""
    majority_class = (F.col("positives") > F.col("negatives")).cast("int")
    outcome_counts = [
        F.when(
            majority_class == pred_label,
            F.col("positives" if true_label else "negatives"),
        )
        .otherwise(0)
        .alias(name)
        for name, (true_label, pred_label) in OUTCOMES.items()
    ]
    confusion_df = df.agg(*_class_counts()).select(
        majority_class.alias("predicted_class"), *outcome_counts
    )
    return confusion_df.select("*", *metric_columns("accuracy", "cost"))


def approximate_roc_auc(
    scores_df: DataFrame, group_cols: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Estimate ``roc_auc`` within ``error``, with exact class counts, in a single pass that shuffles only sketches.

    The AUC error is bounded by the sum of the two classes' CDF errors, so each gets half the error budget.
    """
    sketch_df = build_quantile_sketch(
        scores_df, [*group_cols, LABEL], PROBABILITY, error / 2
    )
    is_positive = F.col(LABEL) == 1
    per_score_df = sketch_df.groupBy(*group_cols, PROBABILITY).agg(
        F.sum(F.when(is_positive, F.col("share")).otherwise(0)).alias("positive_share"),
        F.sum(F.when(~is_positive, F.col("share")).otherwise(0)).alias(
            "negative_share"
        ),
        F.max(F.when(is_positive, F.col("n")).otherwise(0)).alias("positives"),
        F.max(F.when(~is_positive, F.col("n")).otherwise(0)).alias("negatives"),
    )
    negative_cdf = F.sum("negative_share").over(
        Window.partitionBy(*group_cols).orderBy(PROBABILITY)
    )
    auc_terms_df = per_score_df.withColumn(
        "wins", F.col("positive_share") * (negative_cdf - F.col("negative_share") / 2)
    )
    has_both_classes = (F.max("positives") > 0) & (F.max("negatives") > 0)
    return auc_terms_df.groupBy(*group_cols).agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        F.when(has_both_classes, F.least(F.sum("wins"), F.lit(1.0))).alias("roc_auc"),
    )


def mean_by_outcome(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count and mean label, prediction and class probabilities per group and confusion matrix outcome."""
    means = {
        "mean_target": F.avg(LABEL),
        "mean_pred": F.avg("pred"),
        "mean_proba0": F.avg(1 - F.col(PROBABILITY)),
        "mean_proba1": F.avg(PROBABILITY),
    }
    by_outcome = with_outcomes(scores_df).groupBy(*group_cols, "status")
    return by_outcome.agg(
        F.count("*").alias("n"), *(mean.alias(name) for name, mean in means.items())
    )


def compute_model_agreement(df: DataFrame) -> DataFrame:
    """Cross-tabulate two models' confusion matrix outcomes from labelled rows with ``proba_a`` and ``proba_b``."""
    statuses = [
        confusion_outcome(
            F.col(LABEL), predict_label(F.col(f"proba_{model}"), NEUTRAL_THRESHOLD)
        ).alias(f"status_{model}")
        for model in "ab"
    ]
    return df.groupBy(*statuses).agg(
        F.count("*").alias("n"),
        F.avg("proba_a").alias("mean_proba_a"),
        F.avg("proba_b").alias("mean_proba_b"),
        F.avg(F.abs(F.col("proba_a") - F.col("proba_b"))).alias("mean_abs_gap"),
    )


def compute_score_percentiles(batch_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Compute the fraction of archived scores at or below each applicant's ``score``, separately for each label.

    Applicants and archived counts are unioned and sorted together to avoid a range join. Archived scores
    sort first on ties, and including the applicant ID in the sort key prevents skew from frequent scores.
    """
    counts_df = archive_df.groupBy("score").agg(*_class_counts())
    combined_df = counts_df.unionByName(
        batch_df.select(APPLICANT_ID, "score"), allowMissingColumns=True
    )
    combined_df = checkpoint(combined_df.fillna(0, ["negatives", "positives"]))
    sort_cols = [F.col("score"), F.col(APPLICANT_ID).asc_nulls_first()]
    cumulative_df = with_running_totals(
        combined_df, [], sort_cols, ["negatives", "positives"]
    )
    return cumulative_df.where(F.col(APPLICANT_ID).isNotNull()).select(
        APPLICANT_ID,
        "score",
        F.try_divide("running_negatives", "total_negatives").alias("share_below_0"),
        F.try_divide("running_positives", "total_positives").alias("share_below_1"),
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ]


def _cumulative_class_counts(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = scores_df.groupBy(*group_cols, PROBABILITY).agg(*_class_counts())
    return with_running_totals(
        counts_df, group_cols, [F.desc(PROBABILITY)], ["positives", "negatives"]
    )


def _clipped_log(probability: Column) -> Column:
    return F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))
