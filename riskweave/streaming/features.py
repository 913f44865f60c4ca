"""Incremental feature table updates from streams of applications and payments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.features.application import build_application_features
from riskweave.features.assembly import join_feature_blocks, build_history_features
from riskweave.features.history import INSTALLMENT_ROLLUP, with_payment_gaps
from riskweave.features.selection import make_feature_filter
from riskweave.operators.aggregation import aggregate_columns
from riskweave.operators.feature_table import FeatureTable
from riskweave.operators.joins import KeySet
from riskweave.plans.preprocessing import FEATURE_TABLE, PreprocessingState
from riskweave.runtime import map_concurrently
from riskweave.sources import files
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.schemas import APPLICANT_ID
from riskweave.streaming.micro_batches import append_batch, start, upsert_batch


def start_feature_stream(
    applications: DataFrame,
    history_tables: Mapping[str, DataFrame],
    state: PreprocessingState,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one model-ready row per incoming application to the feature table in ``output_dir``.

    History features are aggregated on the first run and materialized under ``history``, so micro-batches and
    restarts only need a lookup by applicant. Use a new output directory if ``state`` or the history changes.
    """
    feature_filter = make_feature_filter(state.final_columns)
    blocks = build_history_features(history_tables, state.encodings, feature_filter)
    bucketed_history = BucketedHistory.open(
        applications.sparkSession, f"{output_dir}/history", blocks
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = join_feature_blocks(
            build_application_features(batch, state.encodings.form, feature_filter),
            bucketed_history.blocks_of(batch),
        )
        append_batch(
            state.finish(table, state.final_columns).wide(),
            output_dir,
            FEATURE_TABLE,
            batch_id,
        )

    return start(applications, process_batch, output_dir, every=every)


@dataclass(frozen=True)
class BucketedHistory:
    """History feature blocks, hash-partitioned by applicant ID and sorted by it within each bucket."""

    blocks: Sequence[FeatureTable]
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, blocks: Sequence[FeatureTable]
    ) -> BucketedHistory:
        """Load the blocks from ``folder``, first writing any that are not yet materialized."""
        feature_names = [list(block.names) for block in blocks]
        if not files.exists(spark, f"{folder}/layout.json"):
            # Buckets match the aggregation's output partitioning, so writing them needs no extra shuffle.
            n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_json(
                spark,
                f"{folder}/layout.json",
                {"features": feature_names, "buckets": n_buckets},
            )
        layout = files.read_json(spark, f"{folder}/layout.json")
        if layout["features"] != feature_names:
            raise ValueError(
                f"{folder} was started from a state with other features; use a new output folder"
            )

        def materialize_block(index: int) -> FeatureTable:
            path = f"{folder}/block_{index}"
            df = blocks[index].rows.withColumn("bucket", _bucket_id(layout["buckets"]))
            if not files.exists(spark, f"{path}/_SUCCESS"):
                df.sortWithinPartitions("bucket", APPLICANT_ID).write.parquet(
                    path, "overwrite", partitionBy="bucket"
                )
            return FeatureTable(
                spark.read.schema(df.schema).parquet(path), blocks[index].names
            )

        return cls(
            map_concurrently(spark, materialize_block, range(len(blocks))),
            layout["buckets"],
        )

    def blocks_of(self, batch: DataFrame) -> list[FeatureTable]:
        """Return the blocks filtered to a superset of the batch's applicants, pruning scans by bucket and ID range."""
        applicant_keys = KeySet.of(batch, APPLICANT_ID)
        pruning_aggs = (
            F.collect_set(_bucket_id(self.n_buckets)),
            F.min(APPLICANT_ID),
            F.max(APPLICANT_ID),
        )
        buckets, min_id, max_id = applicant_keys.keys.agg(*pruning_aggs).first()
        predicate = F.col("bucket").isin(buckets) & F.col(APPLICANT_ID).between(
            min_id, max_id
        )
        pruned_blocks = (
            block.apply(lambda df: df.where(predicate).drop("bucket"))
            for block in self.blocks
        )
        return [block.apply(applicant_keys.prefilter) for block in pruned_blocks]


def _bucket_id(n_buckets: int) -> Column:
    return F.pmod(F.hash(APPLICANT_ID), F.lit(n_buckets))


def repayment_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each applicant's instalment features, aggregated over all payments to date."""
    return KeyedTable(spark, f"{output_dir}/repayments", [APPLICANT_ID])


def track_repayments(
    payments: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of instalment payments, and upsert the applicants whose features changed.

    Streaming does not support exact distinct counts, so the state stores each applicant's set of schedule versions.
    Like the other aggregates, it is combined map-side and does not grow with the number of payments.
    """
    # Adding zero normalizes -0.0 to 0.0, so they count as one value.
    version_count_agg = {
        "instal_num_instalment_version_nunique": "bigint(size(collect_set(num_instalment_version + 0D)))"
    }
    features_df = aggregate_columns(
        with_payment_gaps(payments),
        APPLICANT_ID,
        INSTALLMENT_ROLLUP.aggregates({}) | version_count_agg,
    )
    table = repayment_table(payments.sparkSession, output_dir)
    return start(features_df, partial(upsert_batch, table), output_dir, "update", every)
