"""Queries that score applications with the registered tree models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskweave.features.application import (
    filter_eligible,
    build_application_model_inputs,
)
from riskweave.models import explanations
from riskweave.models.base import (
    get_required_features,
    predict_probabilities,
    with_probability,
)
from riskweave.models.stacking import (
    COMBINER_SETTINGS,
    STACKING_RUN,
    StackedModel,
    fit_combiner,
    score_stacked,
)
from riskweave.models.store import ModelStore, Run
from riskweave.models.trees import TreeModel, registered_model, with_margin
from riskweave.operators.evaluation import (
    REPORT_METRICS,
    compute_model_agreement,
    evaluate,
    compute_score_percentiles,
    with_outcomes,
)
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.reshape import union_tagged
from riskweave.plans.advice import archive_applicants, report_applicants
from riskweave.plans.scoring import (
    score_applications,
    score_entry_files,
    tune_threshold,
)
from riskweave.queries.preprocessing import (
    fit_on_training_tables,
    fit_and_save_training_state,
)
from riskweave.runtime import scratch_folder
from riskweave.sources.schemas import SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_table

# Registered models: the main model uses the cleaned feature table; the other two need only application form fields.
MAIN_MODEL = "main"
FORM_MODEL = "form_a"
CHALLENGER_FORM_MODEL = "form_b"


def read_form_features(
    spark: SparkSession, data_dir: str, table_name: str, features: Collection[str]
) -> FeatureTable:
    """Load the given form model features from an application table, reading only the required columns."""
    return build_application_model_inputs(
        read_table(spark, data_dir, table_name), features
    )


def build_model_training_features(
    spark: SparkSession, data_dir: str, model: TreeModel
) -> FeatureTable:
    """Build the cleaned training table, computing only the features the model requires."""
    _, table = fit_on_training_tables(spark, data_dir, model.features)
    return table


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, class probabilities, prediction and outcome for each training application."""
    model = registered_model(spark, data_dir, FORM_MODEL)
    scored = with_margin(
        read_form_features(spark, data_dir, TRAINING_TABLE, model.features), model
    )
    return with_outcomes(scored.rows.drop(FEATURES))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the agreement and prediction errors of the two form models."""
    models = _load_form_models(spark, data_dir)
    return compute_model_agreement(
        predict_probabilities(
            read_form_features(
                spark, data_dir, TRAINING_TABLE, get_required_features(models.values())
            ),
            models,
        )
    )


def stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic stacking ensemble of the two form models, then apply it to the scoring batch."""
    models = _load_form_models(spark, data_dir)
    features = get_required_features(models.values())
    combiner = fit_combiner(
        read_form_features(spark, data_dir, TRAINING_TABLE, features), models
    )
    store = ModelStore(spark, scratch_folder(spark, "models"))
    for name, model in models.items():
        store.save(name, Run(model))
    store.save(STACKING_RUN, Run(StackedModel(models, combiner), COMBINER_SETTINGS))
    return score_stacked(
        read_form_features(spark, data_dir, SCORING_TABLE, features), models, combiner
    )


def what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag applicants whose decision would change with a payment rate of 0.01."""
    model = registered_model(spark, data_dir, FORM_MODEL)
    table = read_form_features(
        spark, data_dir, TRAINING_TABLE, {*model.features, "payment_rate"}
    )
    table = table.with_column("rate_before", table.value("payment_rate"))
    return explanations.what_if(table, model, explanations.SLOWER_REPAYMENT)


def score_position_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each new applicant's margin among repaid loans and among defaulted loans."""
    model = registered_model(spark, data_dir, FORM_MODEL)
    batch_df, reference_df = (
        with_margin(
            read_form_features(spark, data_dir, table_name, model.features), model
        ).rows.withColumnRenamed("margin", "score")
        for table_name in (SCORING_TABLE, TRAINING_TABLE)
    )
    return compute_score_percentiles(batch_df, reference_df)


def registered_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost, rates, log loss and AUCs for the three registered models on the same eligible training applicants."""
    models = {
        name: registered_model(spark, data_dir, name)
        for name in (MAIN_MODEL, FORM_MODEL, CHALLENGER_FORM_MODEL)
    }
    cleaned_features = build_model_training_features(
        spark, data_dir, models[MAIN_MODEL]
    )
    form_features = build_application_model_inputs(
        filter_eligible(read_table(spark, data_dir, TRAINING_TABLE)),
        get_required_features(models.values()),
    )
    scores = {
        name: with_probability(
            cleaned_features if name == MAIN_MODEL else form_features, models[name]
        ).rows
        for name in models
    }
    return evaluate(union_tagged(scores, "score_name"), ["score_name"]).select(
        "score_name", *REPORT_METRICS
    )


def threshold_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's recall, precision and cost per threshold from the raw training tables."""
    model = registered_model(spark, data_dir, MAIN_MODEL)
    return tune_threshold(
        build_model_training_features(spark, data_dir, model),
        model,
        scratch_folder(spark, "thresholds"),
    )


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's credit decisions for the scoring batch."""
    state_dir = fit_and_save_training_state(spark, data_dir)
    model = registered_model(spark, data_dir, MAIN_MODEL)
    return score_applications(
        spark, data_dir, state_dir, model, scratch_folder(spark, "decisions")
    )


def entry_file_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's credit decision for each entry file line that can be scored."""
    state_dir = fit_and_save_training_state(spark, data_dir)
    model = registered_model(spark, data_dir, MAIN_MODEL)
    return score_entry_files(
        spark, data_dir, state_dir, model, scratch_folder(spark, "decisions")
    )


def applicant_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new applicant's decision, with feature contributions and a comparison to historical loans."""
    output_dir = scratch_folder(spark, "reports")
    model = registered_model(spark, data_dir, MAIN_MODEL)
    state, training_features = fit_on_training_tables(spark, data_dir, model.features)
    state.save(spark, f"{output_dir}/state")
    archive_applicants(training_features, model, f"{output_dir}/archive")
    return report_applicants(
        spark,
        data_dir,
        f"{output_dir}/state",
        f"{output_dir}/archive",
        model,
        output_dir,
    )


def _load_form_models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    return {
        "proba_a": registered_model(spark, data_dir, FORM_MODEL),
        "proba_b": registered_model(spark, data_dir, CHALLENGER_FORM_MODEL),
    }
