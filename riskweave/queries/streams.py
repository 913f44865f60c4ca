"""Queries that run a streaming job until its source table is fully processed, then return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.models.trees import registered_model
from riskweave.plans.preprocessing import PreprocessingState, read_features
from riskweave.queries.evaluation import MAIN_SCORE
from riskweave.queries.preprocessing import fit_and_save_training_state
from riskweave.queries.scoring import FORM_MODEL
from riskweave.runtime import scratch_folder
from riskweave.sources.schemas import HISTORY_TABLES, SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_table, read_tables
from riskweave.streaming.decisions import score_entry_file_stream, get_decision_table
from riskweave.streaming.features import (
    start_feature_stream,
    repayment_table,
    track_repayments,
)
from riskweave.streaming.micro_batches import read_table_stream
from riskweave.streaming.monitors import (
    cost_table,
    daily_drift_table,
    monitor_cost,
    monitor_daily_drift,
)


def stream_entry_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the entry file stream and return the latest decision for each applicant."""
    output_dir = scratch_folder(spark, "stream-decisions")
    model = registered_model(spark, data_dir, FORM_MODEL)
    score_entry_file_stream(
        read_table_stream(spark, data_dir, "entry_files"), model, output_dir
    ).awaitTermination()
    return get_decision_table(spark, output_dir).read()


def stream_preprocess_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the scoring applications as a stream and return their model-ready features."""
    output_dir = scratch_folder(spark, "stream-features")
    state = PreprocessingState.load(spark, fit_and_save_training_state(spark, data_dir))
    applications = read_table_stream(spark, data_dir, SCORING_TABLE)
    history = read_tables(spark, data_dir, HISTORY_TABLES)
    start_feature_stream(applications, history, state, output_dir).awaitTermination()
    return read_features(spark, output_dir).long().drop("batch")


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's repayment features from the stream of instalment payments."""
    output_dir = scratch_folder(spark, "stream-repayments")
    track_repayments(
        read_table_stream(spark, data_dir, "installments_payments"), output_dir
    ).awaitTermination()
    return repayment_table(spark, output_dir).read()


def stream_cost_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main external score's cost per threshold from the stream of labelled applications."""
    output_dir = scratch_folder(spark, "stream-cost")
    monitor_cost(
        read_table_stream(spark, data_dir, TRAINING_TABLE), MAIN_SCORE, output_dir
    ).awaitTermination()
    return cost_table(spark, output_dir).read()


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily categorical drift in the entry file stream, using the training applications as the baseline."""
    output_dir = scratch_folder(spark, "stream-drift")
    baseline_df = read_table(spark, data_dir, TRAINING_TABLE)
    monitor_daily_drift(
        read_table_stream(spark, data_dir, "entry_files"), baseline_df, output_dir
    ).awaitTermination()
    return daily_drift_table(spark, output_dir).read()
