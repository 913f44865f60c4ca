"""DuckDB SQL equivalents of the table and feature profiling queries."""

from __future__ import annotations

from riskweave.queries.common_sql import cells, finite_or_null, nan_to_null, union
from riskweave.queries.preprocessing_sql import TRAINING_STATE
from riskweave.sources.schemas import HISTORY_TABLES, SCHEMAS, double_columns


def _missing_value_conditions(table: str) -> dict[str, str]:
    doubles = double_columns(SCHEMAS[table])
    return {
        name: f"{nan_to_null(name) if name in doubles else name} IS NULL"
        for name in SCHEMAS[table].names
    }


MISSING_RATES = union(
    f"""SELECT '{table}' AS table_name, name AS column_name, count(*) AS n_rows, count(*) FILTER (x) AS n_missing,
        n_missing / n_rows AS missing_share
    FROM {cells(table, "1", _missing_value_conditions(table))} GROUP BY name"""
    for table in ("application_train", "application_test", *HISTORY_TABLES)
)

COLUMN_PROFILE = union(
    f"""SELECT '{table}' AS table_name, name AS column_name, count(x) AS n, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, median(x) AS median_value
    FROM (SELECT name, {finite_or_null("x")} AS x FROM {cells(table, "1", double_columns(SCHEMAS[table]))}) GROUP BY name"""
    for table in HISTORY_TABLES
)

_COHORT_AGGREGATES = ", ".join(
    f"{agg_function}(x) FILTER ({condition}) AS {statistic}{suffix}"
    for suffix, condition in {"": "true", "0": "target = 0", "1": "target = 1"}.items()
    for statistic, agg_function in {
        "min": "min",
        "max": "max",
        "mean": "avg",
        "median": "median",
    }.items()
)
PROFILE_BY_CLASS = f"""
    WITH {TRAINING_STATE}
    SELECT feature, {_COHORT_AGGREGATES}
    FROM (SELECT feature, target, round_even(value * 100, 0) / 100 AS x FROM cleaned) GROUP BY feature"""

CLASS_BALANCE = """
    SELECT target, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS total, n / total AS share,
        (SELECT 10 * avg(target) FROM application_train) AS approve_all_cost
    FROM application_train GROUP BY target"""
