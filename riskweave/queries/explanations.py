"""Model explainability queries: feature importance and SHAP values for the registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.models import explanations
from riskweave.models.shapley import with_attributions
from riskweave.models.trees import registered_model
from riskweave.operators.feature_table import FeatureTable
from riskweave.plans.explanation import explain_model
from riskweave.plans.exports import export_by_label
from riskweave.queries.scoring import (
    FORM_MODEL,
    MAIN_MODEL,
    read_form_features,
    build_model_training_features,
)
from riskweave.runtime import checkpoint, scratch_folder
from riskweave.sources.schemas import APPLICANT_ID, LABEL, SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import read_table


def importance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten features by split count."""
    return explanations.top_features(
        read_table(spark, data_dir, "model_nodes"), "splits"
    ).drop("share")


def importance_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten features by gain, with their share of the model's total gain."""
    top_features_df = explanations.top_features(
        read_table(spark, data_dir, "model_nodes"), "total_gain"
    )
    return top_features_df.withColumnRenamed("share", "gain_share")


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form model's exact SHAP values for each training application."""
    return explanations.attribution_rows(
        _compute_form_attributions(spark, data_dir, TRAINING_TABLE)
    ).drop(LABEL)


def shap_scores_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each training application's score from its SHAP values and export the scores by label."""
    scores_df = checkpoint(
        explanations.explained_scores(
            _compute_form_attributions(spark, data_dir, TRAINING_TABLE)
        )
    )
    export_by_label(
        scores_df.select(APPLICANT_ID, LABEL, "score"),
        scratch_folder(spark, "archive"),
        "scores",
    )
    return scores_df


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the form model's features by mean absolute SHAP value over the scoring batch."""
    summary_df = explanations.attribution_summary(
        _compute_form_attributions(spark, data_dir, SCORING_TABLE)
    )
    return summary_df.select(
        "feature", "shap_rank", "mean_abs_shap", "min_shap", "max_shap"
    )


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring application's top SHAP contributions, accumulated from the base value."""
    return explanations.waterfall(
        _compute_form_attributions(spark, data_dir, SCORING_TABLE)
    )


def explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main model's splits, gain and mean attributions per feature over the cleaned training table."""
    model = registered_model(spark, data_dir, MAIN_MODEL)
    return explain_model(
        build_model_training_features(spark, data_dir, model),
        model,
        scratch_folder(spark, "explanation"),
    )


def _compute_form_attributions(
    spark: SparkSession, data_dir: str, table_name: str
) -> FeatureTable:
    model = registered_model(spark, data_dir, FORM_MODEL)
    return with_attributions(
        read_form_features(spark, data_dir, table_name, model.features), model
    )
