"""Applicant reports and what-if analysis that help loan officers explain credit decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features.related import RelatedTables
from riskweave.functions.arrays import array_literal
from riskweave.functions.outcomes import DECISION_THRESHOLD, predict_label
from riskweave.models import explanations
from riskweave.models.base import Model
from riskweave.models.shapley import with_attributions
from riskweave.models.trees import TreeModel, with_margin
from riskweave.operators.evaluation import PROBABILITY, compute_score_percentiles
from riskweave.operators.feature_table import FeatureTable
from riskweave.operators.profiling import profile_by_label
from riskweave.plans.preprocessing import PreprocessingState
from riskweave.runtime import run_concurrently
from riskweave.sources.schemas import APPLICANT_ID, LABEL, SCORING_TABLE
from riskweave.sources.tables import write_table

REQUEST_SCHEMA = f"{APPLICANT_ID} bigint, feature string, value double"

_REPORT_COLUMNS = (
    *(APPLICANT_ID, "feature", "value", "median0", "median1", "shap", "base_value"),
    *("margin", PROBABILITY, "pred", "share_below_0", "share_below_1"),
)


def archive_applicants(table: FeatureTable, model: TreeModel, archive_dir: str) -> None:
    """Write the reference data for applicant reports: labelled applicants' ``scores`` and the feature ``profile``."""
    scores = with_margin(table, model).rows.select(
        APPLICANT_ID, LABEL, F.col("margin").alias("score")
    )
    run_concurrently(
        table.rows.sparkSession,
        lambda: write_table(scores, archive_dir, "scores"),
        lambda: write_table(
            profile_by_label(table).coalesce(1), archive_dir, "profile"
        ),
    )


def report_applicants(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    archive_dir: str,
    model: TreeModel,
    output_dir: str,
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write and return the ``reports`` table, with one row per applicant and model feature.

    Each row has the cleaned feature value, its medians for repaid and defaulted loans, and its SHAP contribution
    to the margin. The applicant's prediction and score percentile within each class are repeated on every row.
    Nothing is fitted on the batch, so an applicant's rows do not depend on other applicants.
    """
    state = PreprocessingState.load(spark, state_dir)
    table = state.prepare(
        RelatedTables.load(spark, data_dir, entry_table), model.features
    )
    scored = with_margin(table.select(model.features), model).checkpoint()
    reference_scores, profile = (
        spark.read.parquet(f"{archive_dir}/{name}.parquet")
        for name in ("scores", "profile")
    )
    percentiles = compute_score_percentiles(
        scored.rows.withColumnRenamed("margin", "score"), reference_scores
    ).drop("score")
    ranked = scored.apply(lambda df: df.join(percentiles.hint("merge"), APPLICANT_ID))
    # The profile has one row per feature, so it is small enough to broadcast.
    medians = F.broadcast(profile.select("feature", "median0", "median1"))
    reports = explanations.attribution_rows(with_attributions(ranked, model)).join(
        medians, "feature", "left"
    )
    reports = reports.withColumn("pred", predict_label(F.col(PROBABILITY), threshold))
    return write_table(reports.select(*_REPORT_COLUMNS), output_dir, "reports")


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    model: Model,
    requests: DataFrame,
    output_dir: str,
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write and return the ``answers`` table, with the prediction before and after each what-if request.

    ``requests`` must match :data:`REQUEST_SCHEMA`. Only the requested applicants are preprocessed.
    Raises ``ValueError`` if a request names a feature that was not seen in training.
    """
    state = PreprocessingState.load(spark, state_dir)
    is_known = F.array_contains(
        array_literal([*state.training_columns, *model.features], "string"),
        F.col("feature"),
    )
    requested = (
        requests.groupBy(F.when(is_known, F.col("feature")).alias("known"))
        .agg(F.min("feature"))
        .collect()
    )
    if unknown_features := [
        example for known_feature, example in requested if known_feature is None
    ]:
        raise ValueError(f"There is no feature named {unknown_features[0]!r}")
    tables = RelatedTables.load(spark, data_dir, entry_table, only=requests)
    table = state.prepare(
        tables, {*model.features, *(known_feature for known_feature, _ in requested)}
    )
    return write_table(
        explanations.what_if_each(table, model, requests, threshold),
        output_dir,
        "answers",
    )
