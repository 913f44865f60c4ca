"""Ingestion queries that read, validate, export and merge incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features.application import ApplicationEncoding
from riskweave.features.related import RelatedTables
from riskweave.operators.reshape import unpivot_by_type
from riskweave.plans.exports import export_by_label
from riskweave.plans.ingestion import (
    ApplicationStore,
    CardFeatureStore,
    extract_batch,
    find_missing_features_per_file,
    parse_and_reject,
)
from riskweave.runtime import map_concurrently, scratch_folder
from riskweave.sources import entry_files
from riskweave.sources.csv_files import read_csv, write_csv
from riskweave.sources.schemas import (
    APPLICANT_ID,
    HISTORY_TABLES,
    LABEL,
    LABELLED_APPLICATION_SCHEMA,
    SCORING_TABLE,
    TRAINING_TABLE,
)
from riskweave.sources.tables import read_table, read_tables


def load_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scoring and history tables to CSV, extract the batch from them and return ingestion counts."""
    tables = read_tables(spark, data_dir, [SCORING_TABLE, *HISTORY_TABLES])
    scratch_dir = scratch_folder(spark, "related-tables")
    map_concurrently(
        spark,
        lambda name: write_csv(tables[name], f"{scratch_dir}/export", name),
        tables,
    )
    return extract_batch(
        spark, f"{scratch_dir}/export", f"{scratch_dir}/batch", multi_line=True
    )


def batch_bureau_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bureau balances of the scoring batch's applicants, matched by bureau credit ID."""
    tables = read_tables(spark, data_dir, [SCORING_TABLE, "bureau", "bureau_balance"])
    return RelatedTables.of(tables.pop(SCORING_TABLE), tables).restricted(
        "bureau_balance"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entry files into one typed value per line and application column, with each line's status."""
    lines_df = parse_and_reject(
        read_table(spark, data_dir, "entry_files"), scratch_folder(spark, "entry-lines")
    )
    metadata_columns = ["file_id", "line_no", "status"]
    return unpivot_by_type(
        entry_files.as_applications(lines_df, metadata_columns),
        [*metadata_columns, APPLICANT_ID],
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entry file's column types and flag conflicts with the declared schema."""
    return entry_files.infer_column_types(read_table(spark, data_dir, "entry_files"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the training applications through CSV files partitioned by label."""
    applications_df = read_table(spark, data_dir, TRAINING_TABLE)
    path = export_by_label(
        applications_df, scratch_folder(spark, "export"), TRAINING_TABLE
    )
    return unpivot_by_type(
        read_csv(spark, path, LABELLED_APPLICATION_SCHEMA, multi_line=True),
        [APPLICANT_ID, LABEL],
    )


def missing_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training columns missing from each entry file and whether they can be zero-filled."""
    files_df, applications_df = read_tables(
        spark, data_dir, ["entry_files", TRAINING_TABLE]
    ).values()
    return find_missing_features_per_file(
        files_df, ApplicationEncoding.fit(applications_df)
    )


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected applications from the entry files into the scoring batch."""
    applications_df, files_df = read_tables(
        spark, data_dir, [SCORING_TABLE, "entry_files"]
    ).values()
    store = ApplicationStore(spark, scratch_folder(spark, "applications"))
    store.start_from(applications_df)
    store.merge(files_df, "entry-files")
    return unpivot_by_type(store.read(), [APPLICANT_ID, "file_id", "line_no"])


def incremental_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card statistics incrementally: store the older months first, then merge in the latest month."""
    balances_df = read_table(spark, data_dir, "credit_card_balance")
    is_older_month = F.coalesce(F.col("months_balance") < -1, F.lit(False))
    store = CardFeatureStore(spark, scratch_folder(spark, "card-features"))
    store.fold_in(balances_df.where(is_older_month), "older-months")
    store.fold_in(balances_df.where(~is_older_month), "newest-month")
    return store.read().long()
