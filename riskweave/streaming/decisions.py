"""Streaming scoring of applications from incoming entry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.features.application import build_application_model_inputs
from riskweave.functions.outcomes import DECISION_THRESHOLD, predict_label
from riskweave.models.base import Model, with_probability
from riskweave.operators.evaluation import PROBABILITY
from riskweave.runtime import ship_package
from riskweave.sources import entry_files
from riskweave.sources.entry_files import LINE_ORDER
from riskweave.sources.keyed_table import KeyedTable, latest
from riskweave.sources.schemas import APPLICANT_ID
from riskweave.streaming.micro_batches import append_batch, start, upsert_batch


def get_decision_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each applicant's latest decision, by send time rather than arrival time."""
    return KeyedTable(spark, f"{output_dir}/decisions", [APPLICANT_ID], LINE_ORDER)


def score_entry_file_stream(
    files_df: DataFrame,
    model: Model,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of entry files with an application-only model, writing invalid lines to ``rejected_lines``.

    There is no watermark: files can arrive days late, and the decision table keeps the latest line per applicant.
    """
    ship_package(files_df.sparkSession)
    decision_table = get_decision_table(files_df.sparkSession, output_dir)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        lines_df.persist()
        try:
            append_batch(
                entry_files.get_rejected_lines(lines_df),
                output_dir,
                "rejected_lines",
                batch_id,
            )
            scored_df = with_probability(
                build_application_model_inputs(
                    entry_files.get_valid_applications(lines_df), model.features
                ),
                model,
            ).rows
            decisions_df = scored_df.withColumn(
                "pred", predict_label(F.col(PROBABILITY), threshold)
            )
            decisions_df = decisions_df.select(
                APPLICANT_ID, "file_id", "line_no", "sent_at", PROBABILITY, "pred"
            )
            upsert_batch(
                decision_table,
                latest(decisions_df, [APPLICANT_ID], LINE_ORDER),
                batch_id,
            )
        finally:
            lines_df.unpersist()

    return start(
        entry_files.parse_lines(files_df), process_batch, output_dir, every=every
    )
