"""Data drift monitoring of scoring batches against the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.names import sanitize_name, disambiguate_names, indicator_name
from riskweave.operators import drift
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.joins import MAX_BROADCAST_KEYS
from riskweave.operators.reshape import union_tagged
from riskweave.plans.preprocessing import read_features
from riskweave.runtime import checkpoint
from riskweave.sources.schemas import APPLICANT_ID
from riskweave.sources.tables import write_table

# The model's most important features.
MONITORED_FEATURES = (
    "ext_source_2",
    "ext_source_3",
    "obs_30_cnt_social_circle",
    "code_gender",
    "cnt_fam_members",
    indicator_name("name_education_type", "Secondary / secondary special"),
    indicator_name("name_education_type", "Higher education"),
)


def write_drift_report(
    baseline: DataFrame, current: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``drift_report`` (one row per column) and ``drift_summary`` tables."""
    report = write_table(
        drift.build_drift_report(baseline, current), output_dir, "drift_report"
    )
    return report, write_table(
        drift.summarise_drift(report), output_dir, "drift_summary"
    )


def report_feature_drift(
    spark: SparkSession,
    baseline_dir: str,
    current_dir: str,
    output_dir: str,
    features: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Compare two stored feature tables. Returns one row per sanitized feature name, with the dataset drift flag."""

    def read_monitored(path: str) -> DataFrame:
        table = read_features(spark, path, features)
        names = disambiguate_names([sanitize_name(name) for name in table.names])
        return FeatureTable(table.rows.select(FEATURES), tuple(names)).wide()

    report, summary = write_drift_report(
        read_monitored(baseline_dir), read_monitored(current_dir), output_dir
    )
    dataset_drifted = F.lit(summary.first().dataset_drifted)
    return report.withColumnRenamed("column_name", "feature").withColumn(
        "dataset_drifted", dataset_drifted
    )


def detect_history_drift(
    baseline: DataFrame,
    current: DataFrame,
    history: Mapping[str, DataFrame],
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Run an approximate Kolmogorov-Smirnov test on each history measure, comparing the applicants of two batches.

    Each history table is read once and joined once to the applicant IDs, which are tagged as baseline or current.
    """
    applicants = union_tagged(
        {False: baseline.select(APPLICANT_ID), True: current.select(APPLICANT_ID)},
        "is_current",
    )
    applicants = checkpoint(applicants.distinct())
    tagged_ids = (
        F.broadcast(applicants)
        if applicants.count() <= max_broadcast
        else applicants.hint("merge")
    )
    results = {
        name: drift.approximate_kolmogorov_smirnov_tagged(
            df.join(tagged_ids, APPLICANT_ID)
        )
        for name, df in history.items()
    }
    return union_tagged(results, "table_name")
