"""Queries that measure drift between the training applications and the scoring batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features.related import RelatedTables
from riskweave.models.trees import registered_model
from riskweave.operators import drift
from riskweave.plans.monitoring import (
    MONITORED_FEATURES,
    report_feature_drift,
    detect_history_drift,
    write_drift_report,
)
from riskweave.plans.preprocessing import write_features
from riskweave.queries.preprocessing import fit_on_training_tables
from riskweave.queries.scoring import MAIN_MODEL
from riskweave.runtime import scratch_folder
from riskweave.sources.schemas import SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_tables


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance for each continuous column, scaled by its training standard deviation."""
    return drift.wasserstein(*_read_baseline_and_current(spark, data_dir))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for each discrete column."""
    return drift.jensen_shannon(*_read_baseline_and_current(spark, data_dir))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each continuous column."""
    return drift.kolmogorov_smirnov(*_read_baseline_and_current(spark, data_dir))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each discrete column with more than two distinct values."""
    return drift.chi_square(*_read_baseline_and_current(spark, data_dir))


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-proportion z-test on each column with at most two distinct values."""
    return drift.z_test(*_read_baseline_and_current(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected test, score and drift flag for each application column."""
    report, _ = write_drift_report(
        *_read_baseline_and_current(spark, data_dir), scratch_folder(spark, "drift")
    )
    return report


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the batch as a whole has drifted."""
    return drift.summarise_drift(
        drift.build_drift_report(*_read_baseline_and_current(spark, data_dir))
    )


def approx_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kolmogorov-Smirnov drift, to within 0.005, between training and scoring payment and card histories."""
    history = read_tables(
        spark, data_dir, ["installments_payments", "credit_card_balance"]
    )
    return detect_history_drift(*_read_baseline_and_current(spark, data_dir), history)


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the monitored features between the cleaned training table and the cleaned scoring batch."""
    scratch_dir = scratch_folder(spark, "feature-drift")
    state, baseline = fit_on_training_tables(spark, data_dir, MONITORED_FEATURES)
    batch = RelatedTables.load(spark, data_dir, SCORING_TABLE)
    write_features(baseline, f"{scratch_dir}/baseline")
    write_features(state.prepare(batch), f"{scratch_dir}/current")
    return report_feature_drift(
        spark, f"{scratch_dir}/baseline", f"{scratch_dir}/current", scratch_dir
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in each cleaned input feature of the main model, including credit history features."""
    state, baseline = fit_on_training_tables(
        spark, data_dir, registered_model(spark, data_dir, MAIN_MODEL).features
    )
    current = state.prepare(RelatedTables.load(spark, data_dir, SCORING_TABLE))
    return drift.build_drift_report(baseline.wide(), current.wide())


def _read_baseline_and_current(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, [TRAINING_TABLE, SCORING_TABLE]).values())
