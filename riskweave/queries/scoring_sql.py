"""DuckDB SQL equivalents of the scoring queries for the registered models."""

from __future__ import annotations

from riskweave.features.application import BINARY_COLUMNS
from riskweave.queries.common_sql import (
    COST,
    FORM_NUMERIC_COLUMNS,
    IS_ELIGIBLE,
    PRECISION,
    RECALL,
    SWEEP_THRESHOLDS,
    cells,
    confusion_counts_sql,
    finite_or_null,
    ratio,
    status,
    string_list_literal,
)
from riskweave.queries.evaluation_sql import evaluation_report_sql
from riskweave.queries.ingestion_sql import PARSED_ENTRY_FILES
from riskweave.queries.preprocessing_sql import TRAINING_STATE, preprocess_batch_sql

_PAYMENT_RATE = finite_or_null(ratio("amt_annuity", "amt_credit"))


def _score_features_sql(features: str, key: str, model_name: str) -> str:
    """Build SQL that traverses the trees to get ``margin`` and ``proba1`` per key of a ``feature``/``value`` table."""
    join_condition = " AND ".join(
        f"inputs.{column} = walk.{column}" for column in key.split(", ")
    )
    qualified_key = ", ".join(f"walk.{column}" for column in key.split(", "))
    return f"""(
        WITH RECURSIVE nodes AS MATERIALIZED (FROM model_nodes WHERE model_name = '{model_name}'),
        inputs AS MATERIALIZED (FROM {features}),
        walk AS (
            SELECT {key}, tree_id, node_no FROM (SELECT DISTINCT {key} FROM inputs), nodes WHERE node_no = 1
            UNION ALL
            SELECT {qualified_key}, tree_id, 2 * node_no + coalesce({finite_or_null("value")} > threshold, NOT missing_left)::INT
            FROM walk JOIN nodes USING (tree_id, node_no)
            LEFT JOIN inputs ON {join_condition} AND inputs.feature = nodes.feature
            WHERE NOT is_leaf
        )
        SELECT {key}, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS proba1
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE is_leaf GROUP BY {key}
    )"""


def score_forms_sql(
    applications: str,
    key: str,
    model_name: str = "form_a",
    payment_rate: str = _PAYMENT_RATE,
) -> str:
    inputs = cells(
        applications,
        key,
        {column: column for column in FORM_NUMERIC_COLUMNS}
        | {"payment_rate": payment_rate},
    )
    return _score_features_sql(
        f"(SELECT {key}, name AS feature, x AS value FROM {inputs})", key, model_name
    )


_ID_AND_LABEL_COLUMNS = "sk_id_curr, target"
_TRAINING_SCORES = score_forms_sql("application_train", _ID_AND_LABEL_COLUMNS)

SCORED_APPLICATIONS = f"""
    SELECT sk_id_curr, target, margin, 1 - proba1 AS proba0, proba1, (proba1 > 0.5)::INT AS pred,
        {status("pred")} AS status
    FROM {_TRAINING_SCORES}"""

MODEL_AGREEMENT = f"""
    SELECT {status("a.proba1 > 0.5")} AS status_a, {status("b.proba1 > 0.5")} AS status_b, count(*) AS n,
        avg(a.proba1) AS mean_proba_a, avg(b.proba1) AS mean_proba_b, avg(abs(a.proba1 - b.proba1)) AS mean_abs_gap
    FROM {_TRAINING_SCORES} AS a JOIN {score_forms_sql("application_train", _ID_AND_LABEL_COLUMNS, "form_b")} AS b USING ({_ID_AND_LABEL_COLUMNS})
    GROUP BY ALL"""

SLOWER_REPAYMENT_EFFECT = f"""
    SELECT sk_id_curr, target, {_PAYMENT_RATE} AS rate_before,
        own.proba1 AS proba_before, changed.proba1 AS proba_after,
        (proba_before > 0.39)::INT AS pred_before, (proba_after > 0.39)::INT AS pred_after,
        pred_before <> pred_after AS flipped
    FROM application_train
    JOIN {_TRAINING_SCORES} AS own USING ({_ID_AND_LABEL_COLUMNS})
    JOIN {score_forms_sql("application_train", _ID_AND_LABEL_COLUMNS, payment_rate="0.01")} AS changed USING ({_ID_AND_LABEL_COLUMNS})"""

SCORE_PERCENTILES = f"""
    SELECT batch.sk_id_curr, batch.margin AS score,
        avg((archive.margin <= batch.margin)::INT) FILTER (target = 0) AS share_below_0,
        avg((archive.margin <= batch.margin)::INT) FILTER (target = 1) AS share_below_1
    FROM {score_forms_sql("application_test", "sk_id_curr")} AS batch, {_TRAINING_SCORES} AS archive GROUP BY ALL"""

MAIN_MODEL_THRESHOLDS = f"""
    WITH {TRAINING_STATE}
    SELECT *, {RECALL}, {PRECISION}, {COST},
        recall > 0.1 AND precision > 0.4 AS meets_first, recall > 0.05 AND precision > 0.45 AS meets_second
    FROM (SELECT threshold_pct, {confusion_counts_sql("proba1")}
          FROM {_score_features_sql("cleaned", _ID_AND_LABEL_COLUMNS, "main")}, {SWEEP_THRESHOLDS} GROUP BY threshold_pct)"""

_ELIGIBLE_TRAINING_ROWS = f"(FROM application_train WHERE {IS_ELIGIBLE})"
REGISTERED_MODEL_REPORT = f"""
    WITH {TRAINING_STATE},
    scores AS MATERIALIZED (
        SELECT 'main' AS score_name, target, proba1 AS p FROM {_score_features_sql("cleaned", _ID_AND_LABEL_COLUMNS, "main")}
        UNION ALL SELECT 'form_a', target, proba1 FROM {score_forms_sql(_ELIGIBLE_TRAINING_ROWS, _ID_AND_LABEL_COLUMNS, "form_a")}
        UNION ALL SELECT 'form_b', target, proba1 FROM {score_forms_sql(_ELIGIBLE_TRAINING_ROWS, _ID_AND_LABEL_COLUMNS, "form_b")}
    )
    FROM ({evaluation_report_sql("scores")})"""

BATCH_DECISIONS = f"""
    WITH {TRAINING_STATE}, batch AS ({preprocess_batch_sql("application_test")})
    SELECT sk_id_curr, margin, 1 - proba1 AS proba0, proba1, (proba1 > 0.39)::INT AS pred
    FROM {_score_features_sql("batch", "sk_id_curr", "main")}"""

_LINE_KEY_COLUMNS = "file_id, line_no, sk_id_curr"
ENTRY_FILE_DECISIONS = f"""
    WITH {TRAINING_STATE}, {PARSED_ENTRY_FILES},
    needed AS (
        SELECT feature FROM rules WHERE NOT dropped AND feature IN {string_list_literal([*BINARY_COLUMNS, *FORM_NUMERIC_COLUMNS])}
    ),
    complete_files AS (
        SELECT file_id FROM headers WHERE name IN (FROM needed)
        GROUP BY file_id HAVING count(*) = (SELECT count(*) FROM needed)
    ),
    usable AS MATERIALIZED (FROM entry_applications SEMI JOIN complete_files USING (file_id)),
    batch AS ({preprocess_batch_sql("usable", _LINE_KEY_COLUMNS)})
    SELECT {_LINE_KEY_COLUMNS}, proba1, (proba1 > 0.39)::INT AS pred FROM {_score_features_sql("batch", _LINE_KEY_COLUMNS, "main")}"""
