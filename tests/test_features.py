"""Example-based tests for feature engineering and cleaning."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskweave.features import history
from riskweave.operators import encoding
from riskweave.operators.cleaning import CleaningRules, fill_missing, compute_medians
from riskweave.operators.joins import KeySet
from riskweave.plans.ingestion import CardFeatureStore
from riskweave.plans.preprocessing import read_features, write_features
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import read_table, create_small_dataframe
from tests.helpers import assert_same_rows, make_feature_table

NAN, INF = math.nan, math.inf


def make_input_df(spark, table, *records):
    """Build a DataFrame with the input table's schema, using null for columns missing from a record."""
    return create_small_dataframe(
        spark,
        [map(record.get, SCHEMAS[table].names) for record in records],
        SCHEMAS[table],
    )


def get_single_row_features(table):
    (row,) = table.rows.collect()
    return dict(zip(table.names, row.features))


def test_credits_are_equally_weighted_and_missing_segments_are_null(spark):
    credits = [
        {"sk_id_bureau": credit_id, "sk_id_curr": 1, "credit_active": "Closed"}
        for credit_id in (1, 2, 3)
    ]
    balances = [
        {"sk_id_bureau": credit_id, "status": status}
        for credit_id, status in zip((1, 2, 2, 2, 99), "C000C")
    ]
    tables = make_input_df(spark, "bureau", *credits), make_input_df(
        spark, "bureau_balance", *balances
    )
    actual = get_single_row_features(
        history.aggregate_bureau(*tables, *map(history.history_vocabulary, tables))
    )
    assert (
        actual["buro_status_OHE_C_mean_mean"] == 0.5
        and actual["buro_status_OHE_nan_mean_mean"] == 0
    )
    assert (
        actual["buro_months_balance_size_mean"],
        actual["buro_months_balance_size_sum"],
    ) == (2, 4)
    assert (
        actual["closed_amt_credit_sum_sum"],
        actual["closed_amt_credit_sum_mean"],
    ) == (0, None)
    assert all(
        value is None for name, value in actual.items() if name.startswith("active_")
    )


def test_infinite_ratio_propagates_to_aggregates(spark):
    amounts = [(50.0, 100.0), (10.0, 0.0), (0.0, 0.0), (NAN, 1.0)]
    records = [
        {"sk_id_curr": 1, "amt_payment": paid, "amt_instalment": owed}
        for paid, owed in amounts
    ]
    actual = get_single_row_features(
        history.INSTALLMENT_ROLLUP.apply(
            make_input_df(spark, "installments_payments", *records), {}
        )
    )
    assert [
        actual[f"instal_payment_perc_{name}"] for name in ("max", "mean", "sum", "var")
    ] == [INF, INF, INF, None]
    assert [
        actual[f"instal_{name}"]
        for name in ("count", "num_instalment_version_nunique", "dpd_mean")
    ] == [4, 0, 0]


def test_unseen_category_sets_no_indicator_but_counts_in_denominator(spark):
    records = [
        {"sk_id_curr": 1, "name_contract_status": status}
        for status in ("Active", "active", None, None)
    ]
    vocabulary = {"name_contract_status": ["Active", "nan"]}
    actual = get_single_row_features(
        history.POS_ROLLUP.apply(
            make_input_df(spark, "pos_cash_balance", *records), vocabulary
        )
    )
    assert [value for name, value in actual.items() if "_OHE_" in name] == [0.25, 0.5]


def test_category_codes_are_ordered_by_min_key_not_row_order(spark):
    df = create_small_dataframe(
        spark, [(3, "a"), (2, None), (1, "b")], "key long, flag string"
    )
    codes = encoding.fit_category_codes(df, ["flag"], "key")
    assert dict(encoding.encode(df, codes).collect()) == {1: 0, 2: -1, 3: 1}


def test_fit_vocabulary_rejects_high_cardinality_column(spark):
    df = spark.range(encoding.MAX_CATEGORIES + 1).selectExpr("string(id) AS note")
    with pytest.raises(ValueError, match="too many to encode, in: note"):
        encoding.fit_vocabulary(df, ["note"], null_category=False)


def test_max_categories_is_configurable(spark):
    df = spark.range(3).selectExpr("string(id) AS note")
    assert encoding.fit_vocabulary(df, ["note"], False, max_categories=3) == {
        "note": ["0", "1", "2"]
    }
    with pytest.raises(ValueError, match="Over 2 categories"):
        encoding.fit_vocabulary(df, ["note"], False, max_categories=2)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_fit_vocabularies_keeps_categories_separate_per_table(spark, max_broadcast):
    loans_df = create_small_dataframe(
        spark, [(1, "open"), (1, "closed"), (2, "sold")], "key long, status string"
    )
    cards_df = create_small_dataframe(
        spark,
        [(1, None, "gold"), (1, "blocked", "gold")],
        "key long, status string, tier string",
    )
    batch_keys = KeySet.of(loans_df.where("key = 1"), "key", max_broadcast)
    tables = [(loans_df, ["status"]), (loans_df, []), (cards_df, ["status", "tier"])]
    assert encoding.fit_vocabularies(tables, null_category=True, among=batch_keys) == [
        {"status": ["closed", "open", "nan"]},
        {},
        {"status": ["blocked", "nan"], "tier": ["gold", "nan"]},
    ]


def test_cleaning_keeps_indicators_and_features_exactly_at_missing_limit(spark):
    columns = {
        "three_gaps": [NAN, INF, -INF, 1, 2, 3, 4, 5, 6, 7],
        "four_gaps": [NAN] * 4 + [1] * 6,
        "c_OHE_x_mean": [NAN] * 9 + [1],
    }
    table = make_feature_table(
        spark, np.array(list(columns.values())).T, names=list(columns)
    )
    rules = CleaningRules.fit(table, missing_limit=0.3)
    assert (rules.dropped_columns, rules.fill_values) == (
        ["four_gaps"],
        {"c_OHE_x_mean": 0, "three_gaps": 4},
    )
    cleaned = rules.apply(table)
    assert cleaned.rows.sort("sk_id_curr").first().features == [0, 4]
    assert_same_rows(CleaningRules.fit(cleaned).apply(cleaned).long(), cleaned.long())


def test_batch_is_imputed_with_training_median(spark):
    medians = compute_medians(
        make_feature_table(spark, [[1, NAN], [2, NAN], [3, NAN], [4, NAN]])
    )
    imputed = fill_missing(make_feature_table(spark, [[100, 1], [NAN, INF]]), medians)
    assert [row.features for row in imputed.rows.collect()] == [[100, 1], [2.5, None]]


def test_stored_features_keep_names_that_differ_only_in_case(spark, tmp_path):
    names = ["c_OHE_Shop", "c_OHE_SHOP", "c_OHE_Shop ", "c_OHE_`a`.b,;${env:HOME}"]
    table = make_feature_table(spark, [[1, 2, 3, INF]], [1], names)
    write_features(table, str(tmp_path))
    stored = read_features(spark, str(tmp_path))
    assert list(stored.names) == sorted(table.names)
    assert_same_rows(stored.long(), table.long())


def test_incremental_card_aggregation_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    balances_df = read_table(spark, odd_dir, "credit_card_balance")
    store = CardFeatureStore(spark, str(tmp_path))
    for bucket in (0, 1, 1, 2, 0):
        store.fold_in(
            balances_df.where(f"pmod(hash(months_balance), 3) = {bucket}"),
            f"part-{bucket}",
        )
    assert_same_rows(
        store.read().long(), history.CARD_ROLLUP.apply(balances_df, {}).long()
    )
