"""DuckDB reference SQL for the external score evaluation queries."""

from __future__ import annotations

from riskweave.queries.common_sql import (
    ACCURACY,
    COST,
    PRECISION,
    RECALL,
    SWEEP_THRESHOLDS,
    cells,
    confusion_counts_sql,
    divide_or_zero,
    status,
)

_UNPIVOTED_SCORES = cells(
    "application_train", "target", ["ext_source_1", "ext_source_2", "ext_source_3"]
)
_ALL_SCORES = f"(SELECT target, name AS score_name, CASE WHEN x BETWEEN 0 AND 1 THEN x END AS p FROM {_UNPIVOTED_SCORES})"
_VALID_SCORES = f"(FROM {_ALL_SCORES} WHERE p IS NOT NULL)"


def _confusion_matrices_sql(scores: str, thresholds: str) -> str:
    return f"(SELECT score_name, threshold_pct, {confusion_counts_sql('p')} FROM {scores}, {thresholds} GROUP BY ALL)"


def _metrics_sql(scores: str) -> str:
    return f"""
    SELECT score_name, threshold_pct, tn + fp + fn + tp AS n, tn, fp, fn, tp, {COST}, {RECALL}, {PRECISION}, {ACCURACY}
    FROM {_confusion_matrices_sql(scores, "(SELECT unnest([41, 50]) AS threshold_pct)")}"""


def _curves_sql(scores: str) -> str:
    return f"""
    SELECT score_name, p AS threshold, tp, fp, tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr,
        tp / (tp + fp) AS precision, (tp + fp) / (positives + negatives) AS flagged_share,
        recall / flagged_share AS lift
    FROM (
        SELECT DISTINCT score_name, p,
            sum(target) OVER flagged::BIGINT AS tp, sum(1 - target) OVER flagged::BIGINT AS fp,
            sum(target) OVER everyone AS positives, sum(1 - target) OVER everyone AS negatives
        FROM {scores}
        WINDOW everyone AS (PARTITION BY score_name), flagged AS (PARTITION BY score_name ORDER BY p DESC)
    )"""


def evaluation_report_sql(scores: str) -> str:
    """Build a query that computes all metrics per ``score_name`` from rows with a label and a probability ``p``."""
    return f"""
    WITH areas AS (
        SELECT score_name, sum((fpr - earlier_fpr) * (recall + earlier_recall) / 2) AS roc_auc,
            CASE WHEN roc_auc IS NOT NULL THEN sum((recall - earlier_recall) * precision) END AS pr_auc
        FROM (SELECT *, lag(fpr, 1, 0) OVER falling AS earlier_fpr, lag(recall, 1, 0) OVER falling AS earlier_recall
              FROM ({_curves_sql(scores)}) WINDOW falling AS (PARTITION BY score_name ORDER BY threshold DESC))
        GROUP BY score_name
    ),
    losses AS (
        SELECT score_name, avg(-ln(greatest(CASE target WHEN 1 THEN p ELSE 1 - p END, 1e-15))) AS log_loss
        FROM {scores} GROUP BY score_name
    )
    SELECT score_name, n, cost, accuracy, precision, recall,
        {divide_or_zero("2 * precision * recall", "precision + recall")} AS f1,
        log_loss, roc_auc, pr_auc
    FROM ({_metrics_sql(scores)}) JOIN losses USING (score_name) JOIN areas USING (score_name)
    WHERE threshold_pct = 50"""


THRESHOLD_DECISIONS = f"""
    SELECT sk_id_curr, threshold_pct, target,
        CASE WHEN isfinite(ext_source_2) AND ext_source_2 BETWEEN 0 AND 1 THEN ext_source_2 END AS proba1,
        (proba1 > threshold_pct / 100)::INT AS pred, {status("pred")} AS status
    FROM application_train, (SELECT unnest([39, 41]) AS threshold_pct)"""

CLASSIFICATION_METRICS = _metrics_sql(_ALL_SCORES)

THRESHOLD_SWEEP = f"SELECT *, {RECALL}, {PRECISION}, {COST} FROM {_confusion_matrices_sql(_ALL_SCORES, SWEEP_THRESHOLDS)}"

FEASIBLE_THRESHOLDS = f"""
    SELECT score_name, rule_no, threshold_pct, recall, precision, cost
    FROM ({THRESHOLD_SWEEP})
    JOIN (VALUES (1, 0.1, 0.4), (2, 0.05, 0.45)) AS rules(rule_no, least_recall, least_precision)
        ON recall > least_recall AND precision > least_precision"""

RANKING_CURVES = _curves_sql(_VALID_SCORES)

EVALUATION_REPORT = evaluation_report_sql(_VALID_SCORES)

OUTCOME_MEANS = f"""
    SELECT score_name, {status("p > 0.5")} AS status, count(*) AS n, avg(target) AS mean_target,
        avg((p > 0.5)::INT) AS mean_pred, avg(1 - p) AS mean_proba0, avg(p) AS mean_proba1
    FROM {_VALID_SCORES} GROUP BY ALL"""

SCORE_DENSITY = f"""
    WITH observed AS (
        SELECT {status("p > 0.5")} AS status, p, unnest([0, 1]) AS class_label, unnest([1 - p, p]) AS v
        FROM {_VALID_SCORES} WHERE score_name = 'ext_source_2'
    ),
    grids AS (
        SELECT status, class_label, stddev_samp(v) * pow(count(*), -0.2) AS h,
            min(v) - 3 * h AS low, max(v) + 3 * h AS high
        FROM observed GROUP BY status, class_label HAVING count(DISTINCT p) > 1
    ),
    points AS (
        SELECT *, low + (high - low) * point_no / 199 AS x FROM grids, (SELECT unnest(range(200))::INT AS point_no)
    )
    SELECT status, class_label, point_no, h AS bandwidth, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN observed USING (status, class_label) GROUP BY ALL"""

MAJORITY_BASELINE = f"""
    SELECT *, {ACCURACY}, {COST}
    FROM (
        SELECT predicted_class, {confusion_counts_sql("predicted_class")}
        FROM application_train,
            (SELECT (avg(target) > 0.5)::INT AS predicted_class, 50 AS threshold_pct FROM application_train)
        GROUP BY predicted_class
    )"""
