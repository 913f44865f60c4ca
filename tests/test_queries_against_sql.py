"""Compare each deterministic query with its DuckDB reference SQL on edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskweave.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    preprocessing,
    preprocessing_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_QUERY = {
    features.application_features: features_sql.APPLICATION_FEATURES,
    features.round_and_rename_features: features_sql.ROUNDED_AND_RENAMED_FEATURES,
    features.factorize: features_sql.BINARY_CODES,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.align_schema: features_sql.ALIGNED_INDICATORS,
    features.bureau_credit_months: features_sql.BUREAU_CREDIT_MONTHS,
    features.bureau_features: features_sql.BUREAU_FEATURES,
    features.bureau_category_shares: features_sql.BUREAU_CATEGORY_SHARES,
    features.previous_features: features_sql.PREVIOUS_FEATURES,
    features.previous_category_shares: features_sql.PREVIOUS_CATEGORY_SHARES,
    features.pos_features: features_sql.POS_FEATURES,
    features.installment_gaps: features_sql.INSTALLMENT_GAPS,
    features.installment_features: features_sql.INSTALLMENT_FEATURES,
    features.card_features: features_sql.CARD_FEATURES,
    profiles.null_fraction: profiles_sql.MISSING_RATES,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.profile_by_class: profiles_sql.PROFILE_BY_CLASS,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    evaluation.apply_threshold: evaluation_sql.THRESHOLD_DECISIONS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.feasible_thresholds: evaluation_sql.FEASIBLE_THRESHOLDS,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.ranking_curves: evaluation_sql.RANKING_CURVES,
    evaluation.outcome_means: evaluation_sql.OUTCOME_MEANS,
    evaluation.score_density: evaluation_sql.SCORE_DENSITY,
    evaluation.majority_baseline: evaluation_sql.MAJORITY_BASELINE,
    ingestion.load_related: ingestion_sql.BATCH_INGESTION_COUNTS,
    ingestion.batch_bureau_months: ingestion_sql.BATCH_BUREAU_MONTHS,
    ingestion.csv_scan: ingestion_sql.ENTRY_LINE_VALUES,
    ingestion.csv_type_inference: ingestion_sql.INFERRED_COLUMN_TYPES,
    ingestion.csv_sink: ingestion_sql.EXPORTED_APPLICATIONS,
    ingestion.missing_column_report: ingestion_sql.MISSING_COLUMNS_PER_FILE,
    ingestion.upsert_applications: ingestion_sql.MERGED_APPLICATIONS,
    ingestion.incremental_card_features: ingestion_sql.CARD_MEASURE_STATISTICS,
    drift.drift_wasserstein: drift_sql.WASSERSTEIN_DRIFT,
    drift.drift_jensen_shannon: drift_sql.JENSEN_SHANNON_DRIFT,
    drift.drift_ks: drift_sql.KOLMOGOROV_SMIRNOV_DRIFT,
    drift.drift_chi_square: drift_sql.CHI_SQUARE_DRIFT,
    drift.drift_z_test: drift_sql.PROPORTION_DRIFT,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.drift_summary: drift_sql.DRIFT_SUMMARY,
    drift.model_input_drift: drift_sql.MODEL_INPUT_DRIFT,
    drift.drift_report_job: drift_sql.FEATURE_DRIFT,
    explanations.importance_split: explanations_sql.SPLIT_IMPORTANCE,
    explanations.importance_gain: explanations_sql.GAIN_IMPORTANCE,
    scoring.score_batch: scoring_sql.SCORED_APPLICATIONS,
    scoring.compare_models: scoring_sql.MODEL_AGREEMENT,
    scoring.what_if: scoring_sql.SLOWER_REPAYMENT_EFFECT,
    scoring.score_position_by_class: scoring_sql.SCORE_PERCENTILES,
    scoring.registered_model_report: scoring_sql.REGISTERED_MODEL_REPORT,
    scoring.threshold_tuning_job: scoring_sql.MAIN_MODEL_THRESHOLDS,
    scoring.batch_scoring_job: scoring_sql.BATCH_DECISIONS,
    scoring.entry_file_scoring_job: scoring_sql.ENTRY_FILE_DECISIONS,
    preprocessing.feature_table: preprocessing_sql.FEATURE_TABLE,
    preprocessing.preprocess_train: preprocessing_sql.CLEANED_TRAINING_TABLE,
    preprocessing.preprocess_score: preprocessing_sql.PREPROCESSED_BATCH,
    preprocessing.cleaned_csv_handover: preprocessing_sql.EXPORTED_FEATURE_TABLES,
    preprocessing.batch_lacking_columns: preprocessing_sql.MISSING_BATCH_COLUMNS,
    preprocessing.fitted_state_io: preprocessing_sql.FITTED_STATE,
    preprocessing.drop_sparse: preprocessing_sql.SPARSE_COLUMNS,
    preprocessing.impute_median: preprocessing_sql.IMPUTED_MEASURES,
    preprocessing.missing_value_treatment: preprocessing_sql.CLEANED_PREVIOUS_FEATURES,
    streams.stream_entry_scoring: streams_sql.LATEST_DECISIONS,
    streams.stream_preprocess_score: preprocessing_sql.PREPROCESSED_BATCH,
    streams.stream_installment_features: features_sql.INSTALLMENT_FEATURES,
    streams.stream_cost_monitor: streams_sql.MONITORED_COST,
    streams.stream_daily_drift: streams_sql.DAILY_DRIFT,
}

# An aggregate on a two-decimal rounding boundary can round either way, depending on summation order.
TOLERANCES = {profiles.profile_by_class: 0.0100001}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, odd_dir).toArrow(), query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, odd_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected, TOLERANCES.get(query, 1e-9))
