"""Queries that compute each feature block over its full source table, with one row per key and feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features import history
from riskweave.features.application import (
    BINARY_COLUMNS,
    CATEGORY_COLUMNS,
    ApplicationEncoding,
    filter_eligible,
    build_application_features,
    build_application_indicators,
)
from riskweave.features.related import RelatedTables
from riskweave.features.selection import FeatureFilter, everything
from riskweave.functions.arrays import lookup
from riskweave.functions.names import is_indicator
from riskweave.operators.aggregation import aggregate_columns
from riskweave.operators.encoding import (
    describe_categories,
    encode,
    indicator_conditions,
    fit_category_codes,
    fit_vocabulary,
)
from riskweave.operators.joins import KeySet
from riskweave.operators.reshape import union_tagged
from riskweave.plans.training import FEATURE_DECIMALS
from riskweave.runtime import map_concurrently, run_concurrently, scratch_folder
from riskweave.sources import files
from riskweave.sources.schemas import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    LABEL,
    PREVIOUS_LOAN_ID,
    SCORING_TABLE,
    TRAINING_TABLE,
    string_columns,
)
from riskweave.sources.tables import read_table, read_tables


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application form features: numeric columns, ratios, binary codes and one-hot indicators."""
    applications_df = read_table(spark, data_dir, TRAINING_TABLE).drop(LABEL)
    return build_application_features(
        applications_df, ApplicationEncoding.fit(applications_df)
    ).long()


def round_and_rename_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the form features to two decimals, add sanitized ASCII names and flag name collisions."""
    applications_df = read_table(spark, data_dir, TRAINING_TABLE)
    table = build_application_features(
        applications_df, ApplicationEncoding.fit(applications_df)
    ).rounded(FEATURE_DECIMALS)
    return table.long_with_clean_names().drop(LABEL)


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the binary columns of both application tables using saved codes fitted on the training data."""
    tables = {
        name: filter_eligible(read_table(spark, data_dir, name))
        for name in (TRAINING_TABLE, SCORING_TABLE)
    }
    path = f"{scratch_folder(spark, 'codes')}/codes.json"
    files.write_json(
        spark,
        path,
        fit_category_codes(tables[TRAINING_TABLE], BINARY_COLUMNS, APPLICANT_ID),
    )
    combined_df = union_tagged(
        {name: df.select(APPLICANT_ID, *BINARY_COLUMNS) for name, df in tables.items()},
        "table_name",
    )
    return encode(combined_df, files.read_json(spark, path))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories that are one-hot encoded in training, with their positions and row counts."""
    tables = RelatedTables.load(spark, data_dir, TRAINING_TABLE)

    def describe_table_categories(name: str) -> DataFrame:
        if name == TRAINING_TABLE:
            return describe_categories(
                filter_eligible(tables.applications),
                CATEGORY_COLUMNS,
                null_category=False,
            )
        df = tables.history[name]
        return describe_categories(
            df,
            string_columns(df.schema),
            null_category=True,
            among=tables.keys_of(name),
        )

    table_names = [TRAINING_TABLE, *tables.history]
    return union_tagged(
        dict(
            zip(
                table_names,
                map_concurrently(spark, describe_table_categories, table_names),
            )
        ),
        "table_name",
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring batch to the training one-hot columns; ``added`` flags categories absent from the batch."""
    tables = read_tables(spark, data_dir, [TRAINING_TABLE, SCORING_TABLE])
    train_vocab, batch_vocab = map_concurrently(
        spark,
        lambda df: fit_vocabulary(
            filter_eligible(df), CATEGORY_COLUMNS, null_category=False
        ),
        tables.values(),
    )
    table = build_application_indicators(tables[SCORING_TABLE], train_vocab)
    batch_indicators = indicator_conditions(batch_vocab)
    return table.cells().select(
        APPLICANT_ID,
        lookup(table.names, "position").alias("feature"),
        F.col("value").cast("int"),
        lookup(
            [name not in batch_indicators for name in table.names],
            "position",
            "boolean",
        ).alias("added"),
    )


def bureau_credit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and last month, month count and payment status shares per bureau credit."""
    return _fit_and_apply_rollup(
        history.BUREAU_BALANCE_ROLLUP, read_table(spark, data_dir, "bureau_balance")
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all, active and closed bureau credits and their monthly balances per applicant."""
    credits_df, balances_df = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    return history.aggregate_bureau(
        credits_df, balances_df, categories={}, statuses={}
    ).long()


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's credit status, currency and type shares, and mean payment status shares."""
    credits_df, balances_df = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    categories, statuses = run_concurrently(
        spark,
        lambda: history.history_vocabulary(credits_df),
        lambda: history.history_vocabulary(
            balances_df, among=KeySet.of(credits_df, BUREAU_CREDIT_ID)
        ),
    )
    return history.aggregate_bureau(
        credits_df, balances_df, categories, statuses, is_indicator
    ).long()


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, timing and requested-to-granted ratio per applicant for all, approved and refused previous applications."""
    return history.PREVIOUS_ROLLUP.apply(
        read_table(spark, data_dir, "previous_application"), categories={}
    ).long()


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of previous applications in each category per applicant."""
    return _fit_and_apply_rollup(
        history.PREVIOUS_ROLLUP,
        read_table(spark, data_dir, "previous_application"),
        is_indicator,
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly loan balances per applicant: recency, days past due, status shares and row count."""
    return _fit_and_apply_rollup(
        history.POS_ROLLUP, read_table(spark, data_dir, "pos_cash_balance")
    )


def installment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction paid, the shortfall and the days late or early for each payment."""
    payments_df = history.with_payment_gaps(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments_df.select(
        PREVIOUS_LOAN_ID,
        APPLICANT_ID,
        "num_instalment_number",
        "payment_perc",
        "payment_diff",
        "dpd",
        "dbd",
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment delays, shortfalls, amounts and schedule versions per applicant, in wide format."""
    payments_df = history.with_payment_gaps(
        read_table(spark, data_dir, "installments_payments")
    )
    return aggregate_columns(
        payments_df, APPLICANT_ID, history.INSTALLMENT_ROLLUP.aggregates({})
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five statistics per applicant for each measure and status indicator of the monthly card balances."""
    return _fit_and_apply_rollup(
        history.CARD_ROLLUP, read_table(spark, data_dir, "credit_card_balance")
    )


def _fit_and_apply_rollup(
    rollup: history.Rollup, df: DataFrame, feature_filter: FeatureFilter = everything
) -> DataFrame:
    return rollup.apply(df, history.history_vocabulary(df), feature_filter).long()
