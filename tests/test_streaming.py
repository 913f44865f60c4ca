"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskweave.features.related import RelatedTables
from riskweave.models.trees import registered_model
from riskweave.plans.preprocessing import fit_preprocessing, read_features
from riskweave.queries import features_sql, streams_sql
from riskweave.sources.schemas import APPLICATION_SCHEMA, SCHEMAS
from riskweave.sources.tables import (
    conform_to_schema,
    read_table,
    create_small_dataframe,
)
from riskweave.streaming import decisions, features, micro_batches, monitors
from riskweave.streaming.micro_batches import read_table_stream
from tests.helpers import (
    assert_same_rows,
    make_feature_table,
    get_physical_plan,
    run_sql,
)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches. Crash after the second is written but before Spark commits it, then restart."""

    def run(module, table_name, start_job):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        failing_batch_ids = [1]
        input_dir = Path(tmp_path, "data", f"{table_name}.parquet")
        input_dir.mkdir(parents=True)

        def start_with_failing_sink(stream, sink, *args, **kwargs):
            def failing_sink(batch_df, batch_id):
                sink(batch_df, batch_id)
                if batch_id in failing_batch_ids:
                    failing_batch_ids.clear()
                    raise RuntimeError("stopped by the test")

            return micro_batches.start(stream, failing_sink, *args, **kwargs)

        def process_available_files():
            start_job(
                read_table_stream(
                    spark, str(input_dir.parent), table_name, files_per_batch=1
                ),
                output_dir,
            ).awaitTermination()

        monkeypatch.setattr(module, "start", start_with_failing_sink)
        output_dir = str(tmp_path / "output")
        midpoint = table.num_rows // 2
        pq.write_table(table[:midpoint], input_dir / "0.parquet")
        pq.write_table(table[midpoint:-1], input_dir / "1.parquet")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            process_available_files()
        pq.write_table(table[-1:], input_dir / "2.parquet")
        process_available_files()
        return output_dir

    return run


def test_decision_table_keeps_latest_record(spark, odd_dir, run_with_a_crash):
    model = registered_model(spark, odd_dir, "form_a")

    def start_job(files, output_dir):
        return decisions.score_entry_file_stream(files, model, output_dir)

    output_dir = run_with_a_crash(decisions, "entry_files", start_job)
    assert_same_rows(
        decisions.get_decision_table(spark, output_dir).read(),
        run_sql(streams_sql.LATEST_DECISIONS, odd_dir),
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_lines.parquet").select(
        "file_id", "line_no"
    )
    assert rejected_df.count() == rejected_df.distinct().count() > 0


def test_repayment_features_count_payments_exactly_once(
    spark, odd_dir, run_with_a_crash
):
    output_dir = run_with_a_crash(
        features, "installments_payments", features.track_repayments
    )
    expected = run_sql(features_sql.INSTALLMENT_FEATURES, odd_dir)
    assert_same_rows(features.repayment_table(spark, output_dir).read(), expected)


def test_repayment_stream_uses_one_scan_and_one_stateful_aggregation(
    spark, tiny_dir, tmp_path, capsys
):
    query = features.track_repayments(
        read_table_stream(spark, tiny_dir, "installments_payments"), str(tmp_path)
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("StateStoreSave") == 1
    assert "partial_collect_set" in plan and "Deduplicate" not in plan


def test_small_batch_prunes_history_partitions(spark, tmp_path):
    history = features.BucketedHistory.open(
        spark, str(tmp_path), [make_feature_table(spark, [[n] for n in range(200)])]
    )
    [block] = history.blocks_of(
        create_small_dataframe(spark, [(7,)], "sk_id_curr bigint")
    )
    assert block.rows.collect() == [(7, [7.0])]
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+ = ", get_physical_plan(block.rows)
    )
    assert history.blocks_of(create_small_dataframe(spark, [], "sk_id_curr bigint"))[
        0
    ].rows.isEmpty()


def test_preprocessed_applications_are_appended_exactly_once(
    spark, odd_dir, run_with_a_crash
):
    model_features = registered_model(spark, odd_dir, "main").features
    state, _ = fit_preprocessing(
        RelatedTables.load(spark, odd_dir, "application_train"), features=model_features
    )
    batch = RelatedTables.load(spark, odd_dir, "application_test")

    def start_job(applications, output_dir):
        return features.start_feature_stream(
            applications, batch.history, state, output_dir
        )

    output_dir = run_with_a_crash(features, "application_test", start_job)
    assert_same_rows(
        read_features(spark, output_dir).long().drop("batch"),
        state.prepare(batch).long(),
    )

    incompatible_state = replace(
        state, cleaning=replace(state.cleaning, final_columns=["pos_sk_dpd_mean"])
    )
    with pytest.raises(ValueError, match="other features"):
        stream_df = read_table_stream(spark, odd_dir, "application_test")
        features.start_feature_stream(
            stream_df, batch.history, incompatible_state, output_dir
        )


def test_cost_monitor_counts_applications_exactly_once(
    spark, odd_dir, run_with_a_crash
):
    def start_job(applications, output_dir):
        return monitors.monitor_cost(applications, "ext_source_2", output_dir)

    output_dir = run_with_a_crash(monitors, "application_train", start_job)
    assert_same_rows(
        monitors.cost_table(spark, output_dir).read(),
        run_sql(streams_sql.MONITORED_COST, odd_dir),
    )


def test_late_arriving_files_update_daily_drift(spark, odd_dir, run_with_a_crash):
    baseline = read_table(spark, odd_dir, "application_train")

    def start_job(files, output_dir):
        return monitors.monitor_daily_drift(files, baseline, output_dir)

    output_dir = run_with_a_crash(monitors, "entry_files", start_job)
    assert_same_rows(
        monitors.daily_drift_table(spark, output_dir).read(),
        run_sql(streams_sql.DAILY_DRIFT, odd_dir),
    )


def test_daily_counts_stay_valid_when_category_is_added_to_baseline(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for file_id, (category, baseline_categories) in enumerate(
        [("Typists", ["Typists"]), ("Bakers", ["Bakers", "Typists"])]
    ):
        file_record = (
            file_id,
            "a.csv",
            datetime(2024, 3, 4, tzinfo=UTC),
            f"sk_id_curr,occupation_type\n1,{category}",
        )
        create_small_dataframe(
            spark, [file_record], SCHEMAS["entry_files"]
        ).write.parquet(f"{tmp_path}/entry_files.parquet", "append")
        baseline = conform_to_schema(
            create_small_dataframe(
                spark, zip(baseline_categories), "occupation_type string"
            ),
            APPLICATION_SCHEMA,
        )
        stream_df = read_table_stream(spark, str(tmp_path), "entry_files")
        monitors.monitor_daily_drift(stream_df, baseline, output_dir).awaitTermination()
    assert monitors.daily_drift_table(spark, output_dir).read().select(
        "n_current", "score"
    ).collect() == [(2, 0)]
