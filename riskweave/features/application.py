"""Features derived from the application table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.features.selection import FeatureFilter, everything, only
from riskweave.functions.numeric import nullify_days_sentinel, finite_or_null, ratio
from riskweave.operators.encoding import (
    MAX_CATEGORIES,
    Vocabulary,
    encode,
    indicator_conditions,
    fit_category_codes,
    fit_vocabulary,
)
from riskweave.operators.feature_table import FeatureTable
from riskweave.runtime import run_concurrently
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_SCHEMA,
    double_columns,
    string_columns,
)

NUMERIC_COLUMNS = double_columns(APPLICATION_SCHEMA)
BINARY_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
CATEGORY_COLUMNS = [
    column
    for column in string_columns(APPLICATION_SCHEMA)
    if column not in BINARY_COLUMNS
]

# Feature name -> (numerator column, denominator column).
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

UNKNOWN_GENDER = "XNA"


def filter_eligible(applications: DataFrame) -> DataFrame:
    """Filter out applications whose gender is ``XNA`` (not available). Rows with a null gender are kept."""
    return applications.where(~F.col("code_gender").eqNullSafe(UNKNOWN_GENDER))


def get_unavailable_features(columns: Collection[str]) -> set[str]:
    """Return the features that cannot be computed from ``columns``, excluding one-hot indicators."""
    source_columns = {
        column: (column,) for column in (*BINARY_COLUMNS, *NUMERIC_COLUMNS)
    } | RATIOS
    return {
        feature
        for feature, required in source_columns.items()
        if not set(required) <= set(columns)
    }


@dataclass(frozen=True)
class ApplicationEncoding:
    """Label encodings for the binary columns and one-hot vocabularies for all other string columns."""

    codes: Vocabulary
    categories: Vocabulary

    @classmethod
    def fit(
        cls, applications: DataFrame, max_categories: int = MAX_CATEGORIES
    ) -> ApplicationEncoding:
        eligible_df = filter_eligible(applications)
        codes, categories = run_concurrently(
            eligible_df.sparkSession,
            lambda: fit_category_codes(
                eligible_df, BINARY_COLUMNS, APPLICANT_ID, max_categories
            ),
            lambda: fit_vocabulary(
                eligible_df,
                CATEGORY_COLUMNS,
                null_category=False,
                max_categories=max_categories,
            ),
        )
        return cls(codes, categories)

    def definitions(self) -> dict[str, str]:
        """Map feature names to SQL expressions, which expect encoded applications with the ratio columns added."""
        numeric_exprs = {
            name: f"nanvl({name}, NULL)" for name in (*NUMERIC_COLUMNS, *RATIOS)
        }
        return (
            numeric_exprs
            | {column: f"double({column})" for column in self.codes}
            | _build_indicator_exprs(self.categories)
        )


def build_application_features(
    applications: DataFrame,
    encoding: ApplicationEncoding,
    feature_filter: FeatureFilter = everything,
) -> FeatureTable:
    """Build numeric, ratio, label-encoded and one-hot features for eligible applications.

    Null and unseen values are encoded as -1 or as all-zero indicators. Columns outside the schema are passed through.
    """
    encoded_df = (
        encode(filter_eligible(applications), {**encoding.codes, **encoding.categories})
        .withColumn("days_employed", nullify_days_sentinel(F.col("days_employed")))
        .withColumns(
            {
                name: ratio(F.col(numerator), F.col(denominator))
                for name, (numerator, denominator) in RATIOS.items()
            }
        )
    )
    return FeatureTable.from_sql(
        encoded_df,
        only(encoding.definitions(), feature_filter),
        _get_passthrough_columns(applications),
    )


def build_application_indicators(
    applications: DataFrame, categories: Vocabulary
) -> FeatureTable:
    """One-hot encode with fixed ``categories``. Those absent from the batch are all 0; unseen values are ignored."""
    encoded_df = encode(filter_eligible(applications), categories)
    return FeatureTable.from_sql(
        encoded_df,
        _build_indicator_exprs(categories),
        _get_passthrough_columns(applications),
    )


def build_application_numeric_features(applications: DataFrame) -> FeatureTable:
    """Return the raw numeric columns as features for all applications."""
    return FeatureTable.from_columns(
        applications, NUMERIC_COLUMNS, _get_passthrough_columns(applications)
    )


def build_application_model_inputs(
    applications: DataFrame, features: Collection[str]
) -> FeatureTable:
    """Select ``features`` from the raw numeric columns and the payment rate, for models that need no history."""
    payment_rate = finite_or_null(ratio(*map(F.col, RATIOS["payment_rate"])))
    df = applications.withColumn("payment_rate", payment_rate)
    names = [name for name in (*NUMERIC_COLUMNS, "payment_rate") if name in features]
    return FeatureTable.from_columns(
        df, sorted(names), _get_passthrough_columns(applications)
    )


def _build_indicator_exprs(categories: Vocabulary) -> dict[str, str]:
    return {
        name: f"double({condition})"
        for name, condition in indicator_conditions(categories).items()
    }


def _get_passthrough_columns(applications: DataFrame) -> list[str]:
    return [
        column
        for column in applications.columns
        if column == APPLICANT_ID or column not in APPLICATION_SCHEMA.names
    ]
