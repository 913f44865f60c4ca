"""Aggregate the history tables to one row per applicant. Input rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.features.selection import FeatureFilter, everything, only
from riskweave.functions.names import is_indicator
from riskweave.functions.numeric import (
    nullify_days_sentinel,
    nan_to_null,
    positive_part,
    ratio,
    without_nan,
)
from riskweave.operators.aggregation import (
    ROW_COUNT,
    Measures,
    aggregate_features,
    build_indicator_aggregates,
    build_measure_aggregates,
)
from riskweave.operators.encoding import Vocabulary, encode, fit_vocabulary
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.joins import KeySet, join_lookup
from riskweave.sources.schemas import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    SCHEMAS,
    double_columns,
    string_columns,
)

# Aggregate functions to apply to each measure, by table.
BUREAU_BALANCE_AGGREGATIONS = {"months_balance": ("min", "max", "size")}
BUREAU_AGGREGATIONS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
}
BUREAU_MONTH_AGGREGATIONS = {
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
PREVIOUS_AGGREGATIONS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_AGGREGATIONS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
INSTALLMENT_AGGREGATIONS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}
CARD_STATISTICS = ("min", "max", "mean", "sum", "var")
CARD_AGGREGATIONS = dict.fromkeys(
    double_columns(SCHEMAS["credit_card_balance"]), CARD_STATISTICS
)

# Day offset columns of a previous application that do not apply until the loan is drawn, due or terminated.
PREVIOUS_LOAN_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def history_vocabulary(
    rows: DataFrame, among: KeySet | None = None
) -> dict[str, list[str]]:
    """Fit a vocabulary on all string columns of a history table, treating null as its own category."""
    return fit_vocabulary(
        rows, string_columns(rows.schema), null_category=True, among=among
    )


def with_credit_ratio(applications: DataFrame) -> DataFrame:
    """Replace sentinel day offsets with null and add the ratio of requested to granted credit."""
    derived_columns = {
        column: nullify_days_sentinel(F.col(column))
        for column in PREVIOUS_LOAN_DAY_COLUMNS
    }
    derived_columns["app_credit_perc"] = ratio(
        F.col("amt_application"), F.col("amt_credit")
    )
    return without_nan(applications).withColumns(derived_columns)


def with_payment_gaps(payments: DataFrame) -> DataFrame:
    """Add the payment ratio, shortfall, days past due (``dpd``) and days before due (``dbd``)."""
    amount_paid = F.col("amt_payment")
    amount_due = F.col("amt_instalment")
    delay_days = F.col("days_entry_payment") - F.col("days_instalment")
    return without_nan(payments).withColumns(
        {
            "payment_perc": ratio(amount_paid, amount_due),
            "payment_diff": nan_to_null(amount_due - amount_paid),
            "dpd": positive_part(delay_days),
            "dbd": positive_part(-delay_days),
        }
    )


@dataclass(frozen=True)
class Rollup:
    """Specification for reducing a history table to one row per ``key`` in a single aggregation.

    ``segments`` maps a feature prefix to a ``status_column`` value; ``measures`` are also aggregated over the rows
    with exactly that status. One-hot indicators are aggregated over all rows using ``category_statistics``.
    """

    prefix: str
    measures: Measures
    key: str = APPLICANT_ID
    derive: Callable[[DataFrame], DataFrame] = without_nan
    status_column: str = ""
    segments: Mapping[str, str] = field(default_factory=dict)
    category_statistics: Sequence[str] = ("mean",)
    other_aggregates: Mapping[str, str] = field(default_factory=dict)

    def aggregates(self, categories: Vocabulary) -> dict[str, str]:
        """Map feature names to SQL aggregate expressions."""
        agg_exprs = build_measure_aggregates(self.measures, self.prefix)
        for prefix in self.segments:
            agg_exprs |= build_measure_aggregates(
                self.measures, prefix, segment=f"{prefix}segment"
            )
        agg_exprs |= build_indicator_aggregates(
            categories, self.prefix, self.category_statistics
        )
        return {**agg_exprs, **self.other_aggregates}

    def apply(
        self,
        rows: DataFrame,
        categories: Vocabulary,
        feature_filter: FeatureFilter = everything,
    ) -> FeatureTable:
        """Compute the selected features for each key present in ``rows``."""
        flags = {
            f"{prefix}segment": F.col(self.status_column) == status
            for prefix, status in self.segments.items()
        }
        encoded_df = encode(
            self.derive(rows).withColumns(flags), categories, null_category=True
        )
        return aggregate_features(
            encoded_df, self.key, only(self.aggregates(categories), feature_filter)
        )


BUREAU_BALANCE_ROLLUP = Rollup("", BUREAU_BALANCE_AGGREGATIONS, key=BUREAU_CREDIT_ID)
BUREAU_ROLLUP = Rollup(
    "buro_",
    BUREAU_AGGREGATIONS,
    status_column="credit_active",
    segments={"active_": "Active", "closed_": "Closed"},
)
PREVIOUS_ROLLUP = Rollup(
    "prev_",
    PREVIOUS_AGGREGATIONS,
    derive=with_credit_ratio,
    status_column="name_contract_status",
    segments={"approved_": "Approved", "refused_": "Refused"},
)
POS_ROLLUP = Rollup("pos_", POS_AGGREGATIONS, other_aggregates={"pos_count": ROW_COUNT})
INSTALLMENT_ROLLUP = Rollup(
    "instal_",
    INSTALLMENT_AGGREGATIONS,
    derive=with_payment_gaps,
    other_aggregates={"instal_count": ROW_COUNT},
)
CARD_ROLLUP = Rollup(
    "cc_",
    CARD_AGGREGATIONS,
    category_statistics=CARD_STATISTICS,
    other_aggregates={"cc_count": ROW_COUNT},
)

# Tables aggregated directly by applicant. Bureau balances must be aggregated by credit first.
DIRECT_ROLLUPS = {
    "previous_application": PREVIOUS_ROLLUP,
    "pos_cash_balance": POS_ROLLUP,
    "installments_payments": INSTALLMENT_ROLLUP,
    "credit_card_balance": CARD_ROLLUP,
}


def build_bureau_rollup(statuses: Vocabulary) -> Rollup:
    """Build the rollup for bureau credits joined with their :data:`BUREAU_BALANCE_ROLLUP` features.

    Status proportions are averaged with equal weight per credit, regardless of its number of monthly balances.
    """
    status_means = {
        f"{BUREAU_ROLLUP.prefix}{name}_mean": f"avg({FEATURES}[{index}])"
        for index, name in enumerate(BUREAU_BALANCE_ROLLUP.aggregates(statuses))
        if is_indicator(name)
    }
    return replace(
        BUREAU_ROLLUP,
        measures=BUREAU_AGGREGATIONS | BUREAU_MONTH_AGGREGATIONS,
        other_aggregates=status_means,
    )


def aggregate_bureau(
    credits: DataFrame,
    balances: DataFrame,
    categories: Vocabulary,
    statuses: Vocabulary,
    feature_filter: FeatureFilter = everything,
) -> FeatureTable:
    """Aggregate monthly balances by credit, then credits by applicant. Balances with no matching credit are ignored."""
    rollup = build_bureau_rollup(statuses)
    if only(rollup.aggregates(categories), feature_filter) == only(
        BUREAU_ROLLUP.aggregates(categories), feature_filter
    ):
        return BUREAU_ROLLUP.apply(credits, categories, feature_filter)
    balance_features = BUREAU_BALANCE_ROLLUP.apply(balances, statuses)
    joined_df = join_lookup(credits, balance_features.rows, BUREAU_CREDIT_ID)
    joined_df = joined_df.withColumns(
        {name: balance_features.value(name) for name in BUREAU_MONTH_AGGREGATIONS}
    )
    return rollup.apply(joined_df, categories, feature_filter)
