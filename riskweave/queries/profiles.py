"""Data profiling queries for the source tables and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import profiling
from riskweave.operators.reshape import union_tagged
from riskweave.plans.exports import export_profile
from riskweave.plans.training import FEATURE_DECIMALS
from riskweave.queries.preprocessing import fit_on_training_tables
from riskweave.runtime import scratch_folder
from riskweave.sources.schemas import HISTORY_TABLES, SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_table, read_tables


def null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of null or NaN values in each column of the application and history tables."""
    tables = read_tables(
        spark, data_dir, [TRAINING_TABLE, SCORING_TABLE, *HISTORY_TABLES]
    )
    return union_tagged(
        {name: profiling.profile_missing_values(df) for name, df in tables.items()},
        "table_name",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median of each measure column in the history tables."""
    return profiling.profile_columns(read_tables(spark, data_dir, HISTORY_TABLES))


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median of each history measure column in one pass, with at most 0.1% rank error."""
    tables = read_tables(spark, data_dir, HISTORY_TABLES)
    return union_tagged(
        {name: profiling.approximate_medians(df) for name, df in tables.items()},
        "table_name",
    )


def profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each rounded model feature, overall and by class (repaid or defaulted)."""
    _, table = fit_on_training_tables(spark, data_dir)
    return export_profile(
        table.rounded(FEATURE_DECIMALS), scratch_folder(spark, "profile")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of repaid and defaulted loans, and the cost of approving every application."""
    return profiling.compute_class_balance(read_table(spark, data_dir, TRAINING_TABLE))
