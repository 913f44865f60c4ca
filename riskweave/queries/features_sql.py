"""DuckDB SQL for the feature block queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from riskweave.features import history
from riskweave.features.application import BINARY_COLUMNS, CATEGORY_COLUMNS
from riskweave.queries.common_sql import (
    FORM_NUMERIC_COLUMNS,
    IS_ELIGIBLE,
    cells,
    nan_to_null,
    ratio,
    string_list_literal,
    union,
)
from riskweave.sources.schemas import HISTORY_TABLES, SCHEMAS, string_columns

_ELIGIBLE_TRAINING_ROWS = f"(SELECT * FROM application_train WHERE {IS_ELIGIBLE})"
_ELIGIBLE_SCORING_ROWS = f"(SELECT * FROM application_test WHERE {IS_ELIGIBLE})"


def filter_by_applicants(table: str, applications: str) -> str:
    """Return a subquery that filters a history table to the applicants in ``applications``."""
    if table == "bureau_balance":
        credit_ids = (
            f"SELECT sk_id_bureau FROM {filter_by_applicants('bureau', applications)}"
        )
        return f"(SELECT * FROM bureau_balance WHERE sk_id_bureau IN ({credit_ids}))"
    return f"(SELECT * FROM {table} WHERE sk_id_curr IN (SELECT sk_id_curr FROM {applications}))"


def _all_statistics_sql(source: str, key: str, prefix: str) -> str:
    """Return SQL that computes every supported statistic of ``x``, grouped by key and ``name``."""
    return f"""
        SELECT {key}, '{prefix}' || name || '_' || statistic AS feature, statistic, {nan_to_null("result")} AS value
        FROM (
            SELECT {key}, name,
                unnest(['min', 'max', 'mean', 'sum', 'var', 'nunique', 'size']) AS statistic,
                unnest([
                    min(x), max(x), avg(x), coalesce(sum(x), 0),
                    CASE WHEN NOT bool_or(isinf(x)) THEN var_samp(x) FILTER (isfinite(x)) END,
                    count(DISTINCT x), count(*)
                ]) AS result
            FROM (SELECT {key}, name, {nan_to_null("x")} AS x FROM {source})
            GROUP BY {key}, name
        )"""


def measure_statistics_sql(
    source: str,
    aggregations: Mapping[str, Sequence[str]],
    prefix: str,
    predicate: str = "true",
    key: str = "sk_id_curr",
) -> str:
    feature_names = [
        f"{prefix}{column}_{statistic}"
        for column, statistics in aggregations.items()
        for statistic in statistics
    ]
    unpivoted = cells(
        f"(SELECT * FROM {source} WHERE {predicate})", key, list(aggregations)
    )
    return f"""
        SELECT {key}, feature, value
        FROM (SELECT {key}, unnest({string_list_literal(feature_names)}) AS feature FROM (SELECT DISTINCT {key} FROM {source}))
        LEFT JOIN ({_all_statistics_sql(unpivoted, key, prefix)}) USING ({key}, feature)"""


def row_count_sql(source: str, feature: str) -> str:
    return f"SELECT sk_id_curr, '{feature}' AS feature, count(*)::DOUBLE AS value FROM {source} GROUP BY sk_id_curr"


def _category_counts_sql(source: str, table: str) -> str:
    """Return a subquery counting rows per category of a history table's string columns, always including ``nan``."""
    columns = string_columns(SCHEMAS[table])
    return f"""(
        SELECT name, coalesce(x, 'nan') AS category, sum(weight)::BIGINT AS n_rows
        FROM (FROM {cells(source, "1 AS weight", columns)} UNION ALL SELECT 0, unnest({string_list_literal(columns)}), NULL)
        GROUP BY ALL
    )"""


def _category_statistics_sql(
    source: str,
    vocab_source: str,
    table: str,
    prefix: str,
    statistics: Sequence[str] = ("mean",),
    key: str = "sk_id_curr",
) -> str:
    indicators = f"""(
        SELECT {key}, name || '_OHE_' || category AS name, (coalesce(x, 'nan') = category)::DOUBLE AS x
        FROM {cells(source, key, string_columns(SCHEMAS[table]))} JOIN {_category_counts_sql(vocab_source, table)} USING (name)
    )"""
    return f"""
        SELECT {key}, feature, value FROM ({_all_statistics_sql(indicators, key, prefix)})
        WHERE statistic IN {string_list_literal(statistics)}"""


_CATEGORY_CODES = f"""(
    SELECT name, x, (row_number() OVER (PARTITION BY name ORDER BY min(sk_id_curr)) - 1)::INT AS code
    FROM {cells(_ELIGIBLE_TRAINING_ROWS, "sk_id_curr", BINARY_COLUMNS)} WHERE x IS NOT NULL GROUP BY name, x
)"""
_FORM_CATEGORIES = f"""(
    SELECT name, x AS category, count(*) AS n_rows
    FROM {cells(_ELIGIBLE_TRAINING_ROWS, "sk_id_curr", CATEGORY_COLUMNS)} WHERE x IS NOT NULL GROUP BY ALL
)"""


def _label_encode(source: str, key: str) -> str:
    return f"""
        SELECT {key}, name AS feature, coalesce(code, -1) AS value
        FROM {cells(source, key, BINARY_COLUMNS)} LEFT JOIN {_CATEGORY_CODES} USING (name, x)"""


def _one_hot_encode(source: str, key: str) -> str:
    return f"""
        SELECT {key}, name || '_OHE_' || category AS feature, (x IS NOT DISTINCT FROM category)::INT AS value
        FROM {cells(source, key, CATEGORY_COLUMNS)} JOIN {_FORM_CATEGORIES} USING (name)"""


def form_features_sql(applications: str, key: str = "sk_id_curr") -> str:
    """Return SQL for the form features of eligible applications, using the training codes and categories."""
    source = f"""(
        SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {applications} WHERE {IS_ELIGIBLE}
    )"""
    numeric_exprs = {column: column for column in FORM_NUMERIC_COLUMNS} | {
        "days_employed_perc": ratio("days_employed", "days_birth"),
        "income_credit_perc": ratio("amt_income_total", "amt_credit"),
        "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
        "annuity_income_perc": ratio("amt_annuity", "amt_income_total"),
        "payment_rate": ratio("amt_annuity", "amt_credit"),
    }
    numeric_features = f"SELECT {key}, name AS feature, {nan_to_null('x')} AS value FROM {cells(source, key, numeric_exprs)}"
    return union(
        [numeric_features, _label_encode(source, key), _one_hot_encode(source, key)]
    )


def _bureau_measures_sql(credits: str) -> str:
    source = f"""(
        FROM {credits} LEFT JOIN (
            SELECT sk_id_bureau, min({nan_to_null("months_balance")}) AS months_balance_min,
                max({nan_to_null("months_balance")}) AS months_balance_max, count(*) AS months_balance_size
            FROM bureau_balance GROUP BY sk_id_bureau
        ) USING (sk_id_bureau)
    )"""
    aggregations = history.BUREAU_AGGREGATIONS | history.BUREAU_MONTH_AGGREGATIONS
    segments = {
        "buro_": "true",
        "active_": "credit_active = 'Active'",
        "closed_": "credit_active = 'Closed'",
    }
    return union(
        measure_statistics_sql(source, aggregations, prefix, predicate)
        for prefix, predicate in segments.items()
    )


def _bureau_category_shares_sql(
    credits: str, credit_vocab_source: str, balance_vocab_source: str
) -> str:
    per_credit_shares = _category_statistics_sql(
        "bureau_balance",
        balance_vocab_source,
        "bureau_balance",
        "buro_",
        key="sk_id_bureau",
    )
    status_means = f"""
        SELECT sk_id_curr, feature || '_mean' AS feature, avg(value) AS value
        FROM (SELECT sk_id_curr, sk_id_bureau, 'buro_status_OHE_' || category || '_mean' AS feature
              FROM {credits}, {_category_counts_sql(balance_vocab_source, "bureau_balance")})
        LEFT JOIN ({per_credit_shares}) USING (sk_id_bureau, feature)
        GROUP BY ALL"""
    return union(
        [
            _category_statistics_sql(credits, credit_vocab_source, "bureau", "buro_"),
            status_means,
        ]
    )


def _previous_measures_sql(applications: str) -> str:
    source = f"(SELECT *, {ratio('amt_application', 'amt_credit')} AS app_credit_perc FROM {applications})"
    segments = {
        "prev_": "true",
        "approved_": "name_contract_status = 'Approved'",
        "refused_": "name_contract_status = 'Refused'",
    }
    return union(
        measure_statistics_sql(source, history.PREVIOUS_AGGREGATIONS, *segment)
        for segment in segments.items()
    )


def _pos_features_sql(balances: str, vocab_source: str) -> str:
    shares = _category_statistics_sql(
        balances, vocab_source, "pos_cash_balance", "pos_"
    )
    return union(
        [
            measure_statistics_sql(balances, history.POS_AGGREGATIONS, "pos_"),
            shares,
            row_count_sql(balances, "pos_count"),
        ]
    )


def _with_payment_gaps(payments: str) -> str:
    return f"""(
        SELECT *, {ratio("amt_payment", "amt_instalment")} AS payment_perc,
            {nan_to_null("amt_instalment - amt_payment")} AS payment_diff,
            greatest(coalesce({nan_to_null("days_entry_payment - days_instalment")}, 0), 0) AS dpd,
            greatest(coalesce({nan_to_null("days_instalment - days_entry_payment")}, 0), 0) AS dbd
        FROM {payments}
    )"""


def _installment_features_sql(payments: str) -> str:
    statistics = measure_statistics_sql(
        _with_payment_gaps(payments), history.INSTALLMENT_AGGREGATIONS, "instal_"
    )
    return union([statistics, row_count_sql(payments, "instal_count")])


def _card_features_sql(balances: str, vocab_source: str) -> str:
    indicator_stats = _category_statistics_sql(
        balances, vocab_source, "credit_card_balance", "cc_", history.CARD_STATISTICS
    )
    measure_stats = measure_statistics_sql(balances, history.CARD_AGGREGATIONS, "cc_")
    return union([measure_stats, indicator_stats, row_count_sql(balances, "cc_count")])


def history_features_sql(applications: str) -> str:
    """Return SQL for all history features of the applicants in ``applications``, using the training categories."""
    credits, _, previous, pos, payments, cards = (
        filter_by_applicants(table, applications) for table in HISTORY_TABLES
    )
    vocab_sources = {
        table: filter_by_applicants(table, "application_train")
        for table in HISTORY_TABLES
    }
    return union(
        [
            _bureau_measures_sql(credits),
            _bureau_category_shares_sql(
                credits, vocab_sources["bureau"], vocab_sources["bureau_balance"]
            ),
            _previous_measures_sql(previous),
            _category_statistics_sql(
                previous,
                vocab_sources["previous_application"],
                "previous_application",
                "prev_",
            ),
            _pos_features_sql(pos, vocab_sources["pos_cash_balance"]),
            _installment_features_sql(payments),
            _card_features_sql(cards, vocab_sources["credit_card_balance"]),
        ]
    )


APPLICATION_FEATURES = form_features_sql("application_train")

ROUNDED_AND_RENAMED_FEATURES = f"""
    WITH features AS MATERIALIZED ({APPLICATION_FEATURES}),
    names AS (SELECT DISTINCT feature, regexp_replace(feature, '[^A-Za-z0-9_]', '', 'g') AS clean_name FROM features)
    SELECT sk_id_curr, feature, clean_name, collides,
        CASE WHEN isfinite(value) THEN round_even(value * 100, 0) / 100 ELSE value END AS value
    FROM features
    JOIN (SELECT *, count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS collides FROM names) USING (feature)"""

BINARY_CODES = union(
    f"""SELECT '{name}' AS table_name, sk_id_curr,
        {", ".join(f"max(value) FILTER (feature = '{column}') AS {column}" for column in BINARY_COLUMNS)}
    FROM ({_label_encode(source, "sk_id_curr")}) GROUP BY sk_id_curr"""
    for name, source in {
        "application_train": _ELIGIBLE_TRAINING_ROWS,
        "application_test": _ELIGIBLE_SCORING_ROWS,
    }.items()
)

_TRAINING_CATEGORIES = {"application_train": _FORM_CATEGORIES} | {
    table: _category_counts_sql(filter_by_applicants(table, "application_train"), table)
    for table in HISTORY_TABLES
    if string_columns(SCHEMAS[table])
}
CATEGORY_VOCABULARY = union(
    f"""SELECT '{table}' AS table_name, name AS column_name, category, name || '_OHE_' || category AS indicator_name,
        row_number() OVER (PARTITION BY name ORDER BY category = 'nan', category)::INT AS position, n_rows
    FROM {categories}"""
    for table, categories in _TRAINING_CATEGORIES.items()
)

ALIGNED_INDICATORS = f"""
    SELECT *, max(value) OVER (PARTITION BY feature) = 0 AS added FROM ({_one_hot_encode(_ELIGIBLE_SCORING_ROWS, "sk_id_curr")})"""

BUREAU_CREDIT_MONTHS = union(
    [
        measure_statistics_sql(
            "bureau_balance",
            history.BUREAU_BALANCE_AGGREGATIONS,
            "",
            key="sk_id_bureau",
        ),
        _category_statistics_sql(
            "bureau_balance", "bureau_balance", "bureau_balance", "", key="sk_id_bureau"
        ),
    ]
)
BUREAU_FEATURES = _bureau_measures_sql("bureau")
BUREAU_CATEGORY_SHARES = _bureau_category_shares_sql(
    "bureau", "bureau", filter_by_applicants("bureau_balance", "bureau")
)
PREVIOUS_FEATURES = _previous_measures_sql("previous_application")
PREVIOUS_CATEGORY_SHARES = _category_statistics_sql(
    *["previous_application"] * 3, "prev_"
)
POS_FEATURES = _pos_features_sql("pos_cash_balance", "pos_cash_balance")
CARD_FEATURES = _card_features_sql("credit_card_balance", "credit_card_balance")

INSTALLMENT_GAPS = f"""
    SELECT sk_id_prev, sk_id_curr, {nan_to_null("num_instalment_number")} AS num_instalment_number,
        payment_perc, payment_diff, dpd, dbd
    FROM {_with_payment_gaps("installments_payments")}"""

_INSTALLMENT_COLUMNS = ", ".join(
    f"(max(value) FILTER (feature = '{name}')){'::BIGINT' if name.endswith(('nunique', 'count')) else ''} AS {name}"
    for name in history.INSTALLMENT_ROLLUP.aggregates({})
)
INSTALLMENT_FEATURES = f"""
    SELECT sk_id_curr, {_INSTALLMENT_COLUMNS}
    FROM ({_installment_features_sql("installments_payments")}) GROUP BY sk_id_curr"""
