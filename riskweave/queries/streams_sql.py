"""DuckDB SQL for the final output of the entry file streams and the cost monitor, after all input is processed."""

from __future__ import annotations

from riskweave.queries.common_sql import FORM_STRING_COLUMNS, cells
from riskweave.queries.drift_sql import JENSEN_SHANNON_DISTANCE
from riskweave.queries.evaluation_sql import THRESHOLD_SWEEP
from riskweave.queries.ingestion_sql import (
    LATEST_ENTRY_APPLICATIONS,
    PARSED_ENTRY_FILES,
)
from riskweave.queries.scoring_sql import score_forms_sql

LATEST_DECISIONS = f"""
    WITH {PARSED_ENTRY_FILES}, latest AS ({LATEST_ENTRY_APPLICATIONS})
    SELECT sk_id_curr, file_id, line_no, sent_at, proba1, (proba1 > 0.39)::INT AS pred
    FROM latest JOIN {score_forms_sql("latest", "sk_id_curr")} USING (sk_id_curr)"""

MONITORED_COST = f"""
    SELECT * EXCLUDE (score_name) FROM ({THRESHOLD_SWEEP})
    WHERE score_name = 'ext_source_2' AND tn + fp + fn + tp > 0"""

_UTC_DAY = "make_timestamp(epoch_us(sent_at))::DATE AS sent_day"
DAILY_DRIFT = f"""
    WITH {PARSED_ENTRY_FILES},
    baseline AS (
        SELECT name, x, count(*) / sum(count(*)) OVER (PARTITION BY name) AS p
        FROM {cells("application_train", "1", FORM_STRING_COLUMNS)} WHERE x IS NOT NULL GROUP BY name, x
    ),
    daily AS (
        SELECT sent_day, name, x, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sent_day, name) AS q
        FROM {cells("entry_applications", _UTC_DAY, FORM_STRING_COLUMNS)} WHERE x IS NOT NULL GROUP BY sent_day, name, x
    ),
    shares AS (
        SELECT sent_day, name, n, coalesce(p, 0) AS p, coalesce(q, 0) AS q
        FROM (FROM baseline JOIN (SELECT DISTINCT sent_day, name FROM daily) USING (name))
        FULL JOIN daily USING (sent_day, name, x)
    )
    SELECT sent_day, name AS column_name, sum(n)::BIGINT AS n_current, {JENSEN_SHANNON_DISTANCE} AS score,
        score >= 0.1 AS drifted
    FROM shares GROUP BY sent_day, name HAVING sum(p) > 0"""
