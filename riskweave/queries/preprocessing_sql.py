"""DuckDB SQL for building and cleaning the feature table."""

from __future__ import annotations

from riskweave.queries.common_sql import (
    FORM_NUMERIC_COLUMNS,
    IS_ELIGIBLE,
    cells,
    finite_or_null,
    union,
)
from riskweave.queries.features_sql import (
    PREVIOUS_CATEGORY_SHARES,
    PREVIOUS_FEATURES,
    form_features_sql,
    history_features_sql,
)


def _cleaning_rules_sql(features: str, missing_threshold: float) -> str:
    return f"""
        SELECT feature, contains(feature, '_OHE_') AS is_indicator,
            NOT is_indicator AND (count(*) - count({finite_or_null("value")})) / count(*) > {missing_threshold} AS dropped,
            CASE WHEN is_indicator THEN 0 WHEN NOT dropped THEN median({finite_or_null("value")}) END AS fill_value
        FROM {features} GROUP BY feature"""


# CTEs: the ``raw`` training features, the cleaning ``rules`` fitted on them and the ``cleaned`` result.
TRAINING_STATE = f"""
    history AS MATERIALIZED ({history_features_sql("application_train")}),
    raw AS MATERIALIZED (
        FROM ({form_features_sql("application_train", "sk_id_curr, target")})
        UNION ALL
        SELECT sk_id_curr, target, feature, value
        FROM (SELECT sk_id_curr, target, feature
              FROM application_train, (SELECT DISTINCT feature FROM history) WHERE {IS_ELIGIBLE})
        LEFT JOIN history USING (sk_id_curr, feature)
    ),
    rules AS MATERIALIZED ({_cleaning_rules_sql("raw", 0.3)}),
    cleaned AS (
        SELECT sk_id_curr, target, feature, coalesce({finite_or_null("value")}, fill_value) AS value
        FROM raw JOIN rules USING (feature) WHERE NOT dropped
    )"""


def preprocess_batch_sql(applications: str, key: str = "sk_id_curr") -> str:
    """Return SQL applying the ``rules`` CTE of :data:`TRAINING_STATE` to a batch. ``key`` lists its ID columns."""
    return f"""
        SELECT {key}, feature, coalesce({finite_or_null("form.value")}, {finite_or_null("past.value")}, fill_value) AS value
        FROM (SELECT {key}, feature, fill_value FROM {applications}, rules WHERE {IS_ELIGIBLE} AND NOT dropped)
        LEFT JOIN ({form_features_sql(applications, key)}) AS form USING ({key}, feature)
        LEFT JOIN ({history_features_sql(applications)}) AS past USING (sk_id_curr, feature)"""


FEATURE_TABLE = f"WITH {TRAINING_STATE} FROM raw"
CLEANED_TRAINING_TABLE = f"WITH {TRAINING_STATE} FROM cleaned"
PREPROCESSED_BATCH = f"WITH {TRAINING_STATE} {preprocess_batch_sql('application_test')}"

EXPORTED_FEATURE_TABLES = f"""
    WITH {TRAINING_STATE},
    names AS (
        SELECT feature, regexp_replace(feature, '[^A-Za-z0-9_]', '', 'g') AS clean_name,
            count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS collides
        FROM rules WHERE NOT dropped
    )
    SELECT side, sk_id_curr, target, feature, clean_name, collides, value
    FROM (SELECT 'train' AS side, * FROM cleaned
          UNION ALL BY NAME SELECT 'score' AS side, * FROM ({preprocess_batch_sql("application_test")}))
    JOIN names USING (feature)"""

# Null-category features are always generated for history tables, even when the data has no nulls.
MISSING_BATCH_COLUMNS = f"""
    WITH {TRAINING_STATE}
    SELECT feature, true AS fillable
    FROM (SELECT feature, max(value) AS most FROM ({preprocess_batch_sql("application_test")}) GROUP BY feature)
    LEFT JOIN (SELECT DISTINCT feature, true AS of_history FROM history) USING (feature)
    WHERE contains(feature, '_OHE_') AND (of_history IS NULL OR NOT contains(feature, '_OHE_nan_'))
    QUALIFY max(most) OVER (PARTITION BY if(of_history, regexp_replace(feature, '_[a-z]+$', ''), feature)) = 0"""

FITTED_STATE = f"""
    WITH {TRAINING_STATE}
    SELECT *, CASE WHEN NOT dropped THEN row_number() OVER (PARTITION BY dropped ORDER BY feature)::INT END
        AS final_position
    FROM rules"""


def _missing_rates_sql(table: str, rate_column: str) -> str:
    return f"""(
        SELECT name AS column_name, (count(*) - count({finite_or_null("x")})) / count(*) AS {rate_column}
        FROM {cells(table, "sk_id_curr", FORM_NUMERIC_COLUMNS)} GROUP BY name
    )"""


SPARSE_COLUMNS = f"""
    SELECT limit_pct, column_name, train_share, batch_share, train_share > limit_pct / 100 AS dropped
    FROM (SELECT unnest([30, 50]) AS limit_pct), {_missing_rates_sql("application_train", "train_share")}
    LEFT JOIN {_missing_rates_sql("application_test", "batch_share")} USING (column_name)"""

IMPUTED_MEASURES = union(
    f"""SELECT '{table}' AS table_name, sk_id_curr, name AS column_name, coalesce({finite_or_null("x")}, middle) AS value
    FROM {cells(table, "sk_id_curr", FORM_NUMERIC_COLUMNS)}
    JOIN (SELECT name, median({finite_or_null("x")}) AS middle
          FROM {cells("application_train", "sk_id_curr", FORM_NUMERIC_COLUMNS)} GROUP BY name) USING (name)"""
    for table in ("application_train", "application_test")
)

CLEANED_PREVIOUS_FEATURES = f"""
    WITH block AS MATERIALIZED ({union([PREVIOUS_FEATURES, PREVIOUS_CATEGORY_SHARES])}),
    raw AS MATERIALIZED (
        FROM (SELECT sk_id_curr, feature FROM application_train, (SELECT DISTINCT feature FROM block))
        LEFT JOIN block USING (sk_id_curr, feature)
    )
    SELECT sk_id_curr, feature, coalesce({finite_or_null("raw.value")}, fill_value) AS value,
        {finite_or_null("raw.value")} IS NULL AS was_missing
    FROM raw JOIN ({_cleaning_rules_sql("raw", 0.5)}) USING (feature) WHERE NOT dropped"""
