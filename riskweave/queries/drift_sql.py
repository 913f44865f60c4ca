"""DuckDB reference SQL for the drift queries."""

from __future__ import annotations

from riskweave.plans.monitoring import MONITORED_FEATURES
from riskweave.queries.common_sql import (
    FORM_NUMERIC_COLUMNS,
    FORM_STRING_COLUMNS,
    cells,
    string_list_literal,
    union,
)
from riskweave.queries.preprocessing_sql import TRAINING_STATE, preprocess_batch_sql

JENSEN_SHANNON_DISTANCE = """sqrt(greatest(0, sum(
    CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END
) / 2))"""


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Build the chi-square p-value expression: one minus the regularized lower incomplete gamma power series."""
    term = f"exp(({dof} / 2 + j) * ln({statistic} / 2) - {statistic} / 2 - lgamma({dof} / 2 + j + 1))"
    return f"""CASE WHEN {statistic} = 0 THEN 1 WHEN {statistic} > 2000 THEN 0
        ELSE greatest(0, 1 - list_sum(list_transform(range(2000), lambda j: {term}))) END"""


# CTEs that aggregate ``observed`` values into ``statistics`` and ``report``, each with one row per column.
_DRIFT_TEST_CTES = f"""
    shares AS (
        SELECT *, sum(a) OVER same_column AS n, sum(b) OVER same_column AS m,
            a / nullif(n, 0) AS p, b / nullif(m, 0) AS q,
            abs(sum(a) OVER rising / nullif(n, 0) - sum(b) OVER rising / nullif(m, 0)) AS gap,
            lead(number) OVER rising - number AS step
        FROM (SELECT name, number, label, count(*) FILTER (NOT is_current) AS a, count(*) FILTER (is_current) AS b
              FROM observed GROUP BY ALL)
        WINDOW same_column AS (PARTITION BY name), rising AS (PARTITION BY name ORDER BY number)
    ),
    sums AS (
        SELECT name, n::BIGINT AS n_baseline, m::BIGINT AS n_current, count(*) AS n_values,
            count(number) > 5 AS is_continuous, sum(gap * step) AS distance, max(gap) AS ks,
            {JENSEN_SHANNON_DISTANCE} AS jensen_shannon,
            sum(CASE WHEN a = 0 THEN 'inf'::DOUBLE ELSE pow(b - p * m, 2) / (p * m) END) AS chi_square,
            max(CASE WHEN a + b = n + m THEN 0
                ELSE abs(p - q) / sqrt((a + b) / (n + m) * (1 - (a + b) / (n + m)) * (1 / n + 1 / m)) END) AS abs_z,
            ks * sqrt(n * m / (n + m)) AS t, (n_values - 1)::INT AS dof
        FROM shares WHERE n > 0 AND m > 0 GROUP BY name, n, m
    ),
    statistics AS (
        SELECT name AS column_name, *, distance / greatest(deviation, 0.001) AS wasserstein,
            CASE WHEN t < 0.01 THEN 1
                ELSE 2 * list_sum(list_transform(range(1, 2000), lambda k: pow(-1, k - 1) * exp(-2 * k * k * t * t)))
            END AS ks_p,
            {_chi_square_tail("chi_square", "dof")} AS chi_square_p,
            {_chi_square_tail("(abs_z * abs_z)", "1")} AS z_p
        FROM sums
        JOIN (SELECT name, stddev_pop(number) AS deviation FROM observed WHERE NOT is_current GROUP BY name)
            USING (name)
    ),
    report AS (
        SELECT column_name, n_baseline, n_current,
            CASE WHEN n_baseline > 1000 THEN if(is_continuous, 'wasserstein', 'jensen_shannon')
                WHEN is_continuous THEN 'ks' WHEN n_values > 2 THEN 'chi_square' ELSE 'z_test' END AS test_name,
            CASE test_name WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
                WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p ELSE z_p END AS score,
            if(n_baseline > 1000, 0.1, 0.05)::DOUBLE AS threshold,
            if(n_baseline > 1000, score >= threshold, score < threshold) AS drifted
        FROM statistics
    )"""


def _observations_sql(table: str, is_current: bool) -> str:
    batch_flag = f"{is_current} AS is_current"
    return f"""
        SELECT is_current, name, x AS number, NULL AS label FROM {cells(table, batch_flag, FORM_NUMERIC_COLUMNS)} WHERE isfinite(x)
        UNION ALL SELECT is_current, name, NULL, x FROM {cells(table, batch_flag, FORM_STRING_COLUMNS)} WHERE x IS NOT NULL"""


_FORM_DRIFT_CTES = f"""
    WITH observed AS ({union([_observations_sql("application_train", False), _observations_sql("application_test", True)])}),
    {_DRIFT_TEST_CTES}"""
_SAMPLE_SIZE_COLUMNS = "column_name, n_baseline, n_current"

WASSERSTEIN_DRIFT = f"""{_FORM_DRIFT_CTES}
    SELECT {_SAMPLE_SIZE_COLUMNS}, distance, wasserstein AS score, score >= 0.1 AS drifted FROM statistics WHERE is_continuous"""

JENSEN_SHANNON_DRIFT = f"""{_FORM_DRIFT_CTES}
    SELECT {_SAMPLE_SIZE_COLUMNS}, jensen_shannon AS score, score >= 0.1 AS drifted FROM statistics WHERE NOT is_continuous"""

KOLMOGOROV_SMIRNOV_DRIFT = f"""{_FORM_DRIFT_CTES}
    SELECT {_SAMPLE_SIZE_COLUMNS}, ks AS statistic, ks_p AS p_value, p_value < 0.05 AS drifted FROM statistics WHERE is_continuous"""

CHI_SQUARE_DRIFT = f"""{_FORM_DRIFT_CTES}
    SELECT {_SAMPLE_SIZE_COLUMNS}, dof, chi_square AS statistic, chi_square_p AS p_value, p_value < 0.05 AS drifted
    FROM statistics WHERE NOT is_continuous AND n_values > 2"""

PROPORTION_DRIFT = f"""{_FORM_DRIFT_CTES}
    SELECT {_SAMPLE_SIZE_COLUMNS}, abs_z, z_p AS p_value, p_value < 0.05 AS drifted FROM statistics WHERE n_values <= 2"""

DRIFT_REPORT = f"{_FORM_DRIFT_CTES} FROM report"

DRIFT_SUMMARY = f"""{_FORM_DRIFT_CTES}
    SELECT count(*) AS n_columns, count(*) FILTER (drifted) AS n_drifted,
        coalesce(avg(drifted::INT), 0) AS drifted_share, drifted_share >= 0.5 AS dataset_drifted
    FROM report"""


def _cleaned_feature_drift_sql(name_expr: str, features_sql: str) -> str:
    return f"""
    WITH {TRAINING_STATE},
    observed AS (
        SELECT is_current, {name_expr} AS name, value AS number, NULL AS label
        FROM (SELECT false AS is_current, feature, value FROM cleaned
              UNION ALL SELECT true, feature, value FROM ({preprocess_batch_sql("application_test")}))
        WHERE feature IN {features_sql}
    ),
    {_DRIFT_TEST_CTES}"""


FEATURE_DRIFT = f"""
    {_cleaned_feature_drift_sql("regexp_replace(feature, '[^A-Za-z0-9_]', '', 'g')", string_list_literal(MONITORED_FEATURES))}
    SELECT column_name AS feature, * EXCLUDE (column_name), avg(drifted::INT) OVER () >= 0.5 AS dataset_drifted
    FROM report"""

MODEL_INPUT_DRIFT = f"""
    {_cleaned_feature_drift_sql("feature", "(SELECT feature FROM model_nodes WHERE model_name = 'main')")} FROM report"""
