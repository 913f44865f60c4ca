"""Streaming monitors for business cost and data drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.functions.arrays import array_sum, lookup
from riskweave.functions.numeric import safe_divide
from riskweave.functions.outcomes import metric_columns
from riskweave.operators import drift
from riskweave.operators.encoding import category_code, fit_vocabulary
from riskweave.operators.evaluation import (
    SWEEP_THRESHOLDS,
    confusion_from_bands,
    count_by_band,
    unpivot_scores,
)
from riskweave.operators.reshape import with_computed_once
from riskweave.runtime import checkpoint
from riskweave.sources import entry_files
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.schemas import APPLICATION_SCHEMA, string_columns
from riskweave.streaming.micro_batches import start, upsert_batch

_SECONDS_PER_DAY = 86400


def monitor_cost(
    applications: DataFrame, score: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update :func:`cost_table` from a stream of labelled applications, using the probability column ``score``.

    State is bounded: it holds one count per label and score band between consecutive thresholds.
    """
    table = cost_table(applications.sparkSession, output_dir)

    def upsert_metrics(bands_df: DataFrame, batch_id: int) -> None:
        confusion_df = confusion_from_bands(bands_df, [], SWEEP_THRESHOLDS)
        upsert_batch(
            table,
            confusion_df.select("*", *metric_columns("recall", "precision", "cost")),
            batch_id,
        )

    counts = count_by_band(unpivot_scores(applications, [score]), [], SWEEP_THRESHOLDS)
    return start(counts, upsert_metrics, output_dir, "complete", every)


def cost_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of cumulative confusion matrices and business cost per candidate threshold."""
    return KeyedTable(spark, f"{output_dir}/cost_by_threshold", ["threshold_pct"])


def monitor_daily_drift(
    files_df: DataFrame, baseline: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update :func:`daily_drift_table` from a stream of entry files.

    The state holds one count per UTC day, string column and baseline category. Categories not in the baseline
    share one count, which does not affect the distance. There is no watermark: a late file updates its day's
    counts, and that day's drift results are recomputed.
    """
    spark = files_df.sparkSession
    columns = string_columns(APPLICATION_SCHEMA)
    vocabulary = fit_vocabulary(baseline, columns, null_category=False)

    def count_categories(df: DataFrame, *group_columns: str) -> DataFrame:
        codes = [_encode_category(F.col(name), vocabulary[name]) for name in columns]
        exploded_df = df.select(
            *group_columns, F.posexplode(F.array(*codes)).alias("position", "code")
        )
        return (
            exploded_df.where("code IS NOT NULL")
            .groupBy(*group_columns, "position", "code")
            .agg(F.count("*").alias("n"))
        )

    baseline_counts_df = checkpoint(
        _collect_counts_by_code(count_categories(baseline), "position").toDF(
            "position", "expected"
        )
    )
    counts_table = KeyedTable(
        spark, f"{output_dir}/daily_counts", ["sent_day", "position", "code"]
    )
    drift_table = daily_drift_table(spark, output_dir)

    def update_drift(updates_df: DataFrame, batch_id: int) -> None:
        updates_df.persist()
        try:
            upsert_batch(counts_table, updates_df, batch_id)
            updated_days_df = updates_df.select("sent_day").distinct()
            current_counts_df = counts_table.read(
                lambda df: df.join(updated_days_df, "sent_day", "left_semi")
            )
            joined_df = _collect_counts_by_code(
                current_counts_df, "sent_day", "position"
            ).join(F.broadcast(baseline_counts_df), "position")
            upsert_batch(
                drift_table, _compute_daily_verdicts(joined_df, columns), batch_id
            )
        finally:
            updates_df.unpersist()

    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("sent_at") / _SECONDS_PER_DAY).cast("int")
    )
    applications = entry_files.get_valid_applications(
        entry_files.parse_lines(files_df)
    ).withColumn("sent_day", utc_day)
    return start(
        count_categories(applications, "sent_day"),
        update_drift,
        output_dir,
        "update",
        every,
    )


def daily_drift_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of Jensen-Shannon distances from the baseline and drift flags, per day and string column."""
    return KeyedTable(spark, f"{output_dir}/daily_drift", ["sent_day", "column_name"])


def _encode_category(value: Column, categories: Sequence[str]) -> Column:
    """Encode a baseline category as ``=`` followed by its value, and any other non-null value as ``?``.

    Vocabulary indices would not be stable if the stream resumed with a larger baseline.
    """
    return F.when(
        category_code(value, categories) >= 0, F.concat(F.lit("="), value)
    ).when(value.isNotNull(), "?")


def _collect_counts_by_code(counts: DataFrame, *group_columns: str) -> DataFrame:
    """Collect each group's counts into a map, bounded by the number of baseline categories plus one."""
    return counts.groupBy(*group_columns).agg(
        F.map_from_entries(F.collect_list(F.struct("code", "n"))).alias("counts")
    )


def _compute_daily_verdicts(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def divergence_term(
        code: Column, baseline_count: Column, current_count: Column
    ) -> Column:
        return drift.jensen_shannon_term(
            safe_divide(baseline_count, F.col("n_baseline")),
            safe_divide(current_count, F.col("n_current")),
        )

    totals_df = with_computed_once(
        joined_df,
        n_baseline=array_sum(F.map_values("expected")),
        n_current=array_sum(F.map_values("counts")),
    )
    distance = drift.jensen_shannon_distance(
        array_sum(F.map_values(F.map_zip_with("expected", "counts", divergence_term)))
    )
    scores_df = totals_df.select(
        "sent_day",
        lookup(columns, "position").alias("column_name"),
        F.col("n_current").cast("bigint"),
        distance.alias("score"),
    )
    return drift.with_distance_drift_flag(scores_df)
