"""End-to-end tests of the CLI commands and their outputs. Commands that fit ensembles are tested elsewhere."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskweave import cli
from riskweave.models.base import logistic
from riskweave.models.learners import fit_model
from riskweave.models.logistic import LogisticSettings
from riskweave.models.stacking import StackedModel
from riskweave.models.store import ModelStore, Run
from riskweave.models.training_set import TrainingSet
from riskweave.models.trees import registered_model
from riskweave.plans.ingestion import ApplicationStore
from riskweave.plans.preprocessing import read_features
from riskweave.queries import evaluation, features, preprocessing, scoring, streams
from riskweave.sources.csv_files import read_csv
from riskweave.sources.schemas import HISTORY_TABLES, SCHEMAS
from riskweave.sources.tables import read_table, create_small_dataframe, write_table
from riskweave.streaming.decisions import get_decision_table
from riskweave.streaming.features import repayment_table
from riskweave.streaming.monitors import cost_table, daily_drift_table
from tests.helpers import assert_same_rows


def run_cli(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def wide(spark, path: Path) -> pd.DataFrame:
    long_pdf = read_features(spark, str(path)).long().toArrow().to_pandas()
    return long_pdf.pivot(index="sk_id_curr", columns="feature", values="value")


@pytest.fixture(scope="module")
def work(spark, tiny_dir, tmp_path_factory) -> Path:
    """Create a directory with the preprocessing ``state`` and the ``train`` and ``batch`` feature tables."""
    work_dir = tmp_path_factory.mktemp("work")
    run_cli(
        "preprocess",
        data=tiny_dir,
        state=work_dir / "state",
        output=work_dir / "train",
        missing_limit=0.3,
    )
    run_cli(
        "prepare", data=tiny_dir, state=work_dir / "state", output=work_dir / "batch"
    )
    return work_dir


def test_score_supports_boosted_logistic_and_stacked_runs(
    spark, tiny_dir, work, tmp_path
):
    train = read_features(spark, str(work / "train")).checkpoint()
    store = ModelStore(spark, str(tmp_path / "runs"))
    linear = fit_model(
        TrainingSet.of(train.select(["ext_source_2", "instal_dpd_mean"])),
        LogisticSettings(),
    )
    base_models = {
        "boosted": registered_model(spark, tiny_dir, "main"),
        "logistic": linear,
    }
    for name, model in {
        **base_models,
        "stack": StackedModel.fit(train, base_models),
    }.items():
        store.save(name, Run(model))
        run_cli(
            "score",
            data=tiny_dir,
            state=work / "state",
            store=store.folder,
            model=name,
            output=tmp_path,
        )
        expected = (
            Run(model)
            .score(read_features(spark, str(work / "batch"), model.features))
            .rows.drop("features")
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/decisions.parquet").select(
                expected.columns
            ),
            expected,
        )


def test_stream_decisions_imputes_with_saved_fill_values(spark, tiny_dir, tmp_path):
    model = registered_model(spark, tiny_dir, "form_a")
    ModelStore(spark, str(tmp_path)).save(
        "filled", Run(model, fill_values=dict.fromkeys(model.features, 0.9))
    )
    file_row = (
        1,
        "a.csv",
        datetime(2024, 3, 4, tzinfo=UTC),
        "sk_id_curr,ext_source_2\n5,",
    )
    write_table(
        create_small_dataframe(spark, [file_row], SCHEMAS["entry_files"]),
        str(tmp_path),
        "entry_files",
    )
    run_cli(
        "stream-decisions",
        data=tmp_path,
        store=tmp_path,
        model="filled",
        output=tmp_path / "out",
    )
    imputed_proba, raw_proba = model.probability(
        np.full((len(model.features), 2), [0.9, np.nan]).T
    )
    assert (
        get_decision_table(spark, str(tmp_path / "out")).read().first().proba1
        == imputed_proba
        != raw_proba
    )


def test_report_includes_shap_values_and_archive_percentiles(
    spark, tiny_dir, work, tmp_path
):
    run_cli(
        "archive",
        table=work / "train",
        data=tiny_dir,
        model="main",
        output=tmp_path / "archive",
    )
    run_cli(
        "report",
        data=tiny_dir,
        state=work / "state",
        archive=tmp_path / "archive",
        model="main",
        output=tmp_path,
    )
    reports = pd.read_parquet(tmp_path / "reports.parquet")
    model = registered_model(spark, tiny_dir, "main")
    train, batch = (
        wide(spark, work / split).reindex(columns=model.features)
        for split in ("train", "batch")
    )
    by_applicant = reports.groupby("sk_id_curr")
    applicants = by_applicant.first()
    margins = model.margin(batch.to_numpy())
    np.testing.assert_allclose(
        reports.pivot(index="sk_id_curr", columns="feature", values="value"), batch
    )
    np.testing.assert_allclose(applicants.base_value + by_applicant.shap.sum(), margins)
    np.testing.assert_allclose(
        applicants[["margin", "proba1"]], np.c_[margins, logistic(margins)]
    )
    labels = (
        pd.read_parquet(f"{tiny_dir}/application_train.parquet")
        .set_index("sk_id_curr")
        .target
    )
    for label, archived in train.groupby(labels):
        percentile_ranks = (model.margin(archived.to_numpy()) <= margins[:, None]).mean(
            axis=1
        )
        np.testing.assert_allclose(applicants[f"share_below_{label}"], percentile_ranks)
        np.testing.assert_allclose(
            reports[f"median{label}"], archived.median()[reports.feature]
        )
    assert_same_rows(
        scoring.applicant_report_job(spark, tiny_dir),
        spark.read.parquet(f"{tmp_path}/reports.parquet"),
    )


def test_extract_filters_history_to_batch_applicants(tiny_dir, tmp_path):
    run_cli("extract", data=tiny_dir, output=tmp_path)
    batch_ids = pd.read_parquet(f"{tiny_dir}/application_test.parquet").sk_id_curr
    credits, extracted = (
        pd.read_parquet(f"{data_dir}/bureau.parquet")
        for data_dir in (tiny_dir, tmp_path)
    )
    assert (
        sorted(extracted.sk_id_bureau)
        == sorted(credits.sk_id_bureau[credits.sk_id_curr.isin(batch_ids)])
        != []
    )


def test_shap_values_sum_to_margin_minus_base_value(spark, tiny_dir, work, tmp_path):
    run_cli(
        "explain", table=work / "train", data=tiny_dir, model="main", output=tmp_path
    )
    model = registered_model(spark, tiny_dir, "main")
    margins = model.margin(
        wide(spark, work / "train").reindex(columns=model.features).to_numpy()
    )
    base_values = (
        margins
        - pd.read_parquet(tmp_path / "attributions.parquet")
        .groupby("sk_id_curr")
        .shap.sum()
    )
    np.testing.assert_allclose(base_values, base_values.iloc[0], atol=1e-9)


def test_merge_files_upserts_corrected_application(spark, tiny_dir, tmp_path):
    source_df = write_table(
        read_table(spark, tiny_dir, "application_test"),
        str(tmp_path),
        "application_test",
    )
    key = source_df.first().sk_id_curr
    file_row = (
        1,
        "a.csv",
        datetime(2024, 3, 4, tzinfo=UTC),
        f"sk_id_curr,amt_credit\n{key},123.5",
    )
    write_table(
        create_small_dataframe(spark, [file_row], SCHEMAS["entry_files"]),
        str(tmp_path),
        "entry_files",
    )
    run_cli("merge-files", data=tmp_path, delivery="monday", output=tmp_path / "store")
    stored_df = ApplicationStore(spark, str(tmp_path / "store")).read()
    assert (
        stored_df.count() == source_df.count()
        and stored_df.where(f"sk_id_curr = {key}").first().amt_credit == 123.5
    )


def test_card_balance_ingestion_is_idempotent_per_delivery(tiny_dir, tmp_path):
    for delivery_id in ("march", "april", "march"):
        run_cli("fold-in-cards", data=tiny_dir, delivery=delivery_id, output=tmp_path)
    month_counts = (
        pd.read_parquet(f"{tiny_dir}/credit_card_balance.parquet")
        .groupby("sk_id_curr")
        .size()
    )
    counts = (
        pd.read_parquet(tmp_path / "card_features.parquet")
        .set_index("sk_id_curr")
        .cc_count
    )
    assert counts.to_dict() == (2 * month_counts).to_dict()


def test_streaming_features_match_batch_features(spark, tiny_dir, work, tmp_path):
    run_cli("stream-features", data=tiny_dir, state=work / "state", output=tmp_path)
    pd.testing.assert_frame_equal(wide(spark, tmp_path), wide(spark, work / "batch"))


@pytest.mark.parametrize(
    ("command", "options", "table", "query"),
    [
        ("stream-repayments", {}, repayment_table, features.installment_features),
        (
            "stream-cost",
            {"column": streams.MAIN_SCORE},
            cost_table,
            streams.stream_cost_monitor,
        ),
        ("stream-drift", {}, daily_drift_table, streams.stream_daily_drift),
    ],
    ids=["repayments", "cost", "drift"],
)
def test_monitor_restart_is_idempotent(
    spark, tiny_dir, tmp_path, command, options, table, query
):
    for _ in range(2):
        run_cli(command, data=tiny_dir, output=tmp_path, **options)
    assert_same_rows(table(spark, str(tmp_path)).read(), query(spark, tiny_dir))


def test_what_if_handles_single_request(spark, tiny_dir, work, tmp_path):
    model = registered_model(spark, tiny_dir, "main")
    path_options = {"data": tiny_dir, "state": work / "state"}
    row = wide(spark, work / "batch").reindex(columns=model.features)[:1]
    baseline = model.probability(row.to_numpy())[0]
    perturbed = {
        name: model.probability(row.assign(**{name: 1e6}).to_numpy())[0]
        for name in row.dropna(axis=1)
    }
    feature = max(perturbed, key=lambda name: abs(perturbed[name] - baseline))
    run_cli(
        "what-if",
        request=f"{row.index[0]}:{feature}=1e6",
        model="main",
        output=tmp_path,
        **path_options,
    )
    [result] = pd.read_parquet(tmp_path / "answers.parquet").itertuples()
    assert [result.value_before, result.value_after] == pytest.approx(
        [row[feature].iloc[0], 1e6]
    )
    assert (
        result.proba_before
        == pytest.approx(baseline)
        != result.proba_after
        == pytest.approx(perturbed[feature])
    )
    run_cli(
        "what-if",
        request="-1:ext_source_2=0.99",
        model="main",
        output=tmp_path,
        **path_options,
    )
    assert pd.read_parquet(
        tmp_path / "answers.parquet"
    ).proba_after.isna().tolist() == [True]
    with pytest.raises(ValueError, match="no feature named 'typo'"):
        run_cli(
            "what-if", request="1:typo=1", model="main", output=tmp_path, **path_options
        )


def test_drift_report_matches_for_csv_and_parquet_inputs(spark, work, tmp_path):
    for split in ("train", "batch"):
        run_cli("export-csv", table=work / split, output=tmp_path / split)
    run_cli(
        "drift", baseline=work / "train", table=work / "batch", output=tmp_path / "a"
    )
    run_cli(
        "drift",
        baseline=tmp_path / "train" / "features.csv",
        table=tmp_path / "batch",
        output=tmp_path / "b",
    )
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{name}/drift_report.parquet")
            for name in "ab"
        )
    )


def test_tune_threshold_reports_accuracy_for_two_sweep_thresholds(
    tiny_dir, work, tmp_path
):
    run_cli(
        "tune-threshold",
        table=work / "train",
        data=tiny_dir,
        model="main",
        output=tmp_path,
    )
    sweep, metrics = (
        pd.read_parquet(tmp_path / f"threshold_{name}.parquet")
        for name in ("sweep", "metrics")
    )
    assert len(metrics.merge(sweep)) == len(metrics) == 2
    np.testing.assert_allclose(
        metrics.accuracy, metrics.eval("(tp + tn) / (tp + tn + fp + fn)")
    )


def test_score_files_rejects_file_missing_required_columns(
    spark, tiny_dir, work, tmp_path
):
    for name in (*HISTORY_TABLES, "model_nodes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_dir}/{name}.parquet")
    file_row = (
        -1,
        "thin.csv",
        datetime(2024, 3, 4, tzinfo=UTC),
        "sk_id_curr,amt_credit\n5,100",
    )
    files_df = read_table(spark, tiny_dir, "entry_files").union(
        create_small_dataframe(spark, [file_row], SCHEMAS["entry_files"])
    )
    write_table(files_df, str(tmp_path), "entry_files")
    run_cli(
        "score-files",
        data=tmp_path,
        state=work / "state",
        model="main",
        output=tmp_path,
    )
    missing_by_file = (
        pd.read_parquet(tmp_path / "refused_files.parquet").set_index("file_id").lacking
    )
    assert (
        "amt_annuity" in missing_by_file[-1] and "amt_credit" not in missing_by_file[-1]
    )
    assert (
        not pd.read_parquet(tmp_path / "decisions.parquet")
        .file_id.isin(missing_by_file.index)
        .any()
    )


def test_sparse_columns_are_dropped_from_both_stored_tables(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(preprocessing, "scratch_folder", lambda *_: str(tmp_path))
    for limit, report in (
        preprocessing.drop_sparse(spark, tiny_dir).toPandas().groupby("limit_pct")
    ):
        dropped = json.loads(
            (tmp_path / f"limit_{limit}" / "dropped_columns.json").read_text()
        )
        assert dropped and set(dropped) == set(report.column_name[report.dropped])
        for name in ("application_train", "application_test"):
            stored_df = spark.read.parquet(f"{tmp_path}/limit_{limit}/{name}.parquet")
            assert_same_rows(
                stored_df, read_table(spark, tiny_dir, name).drop(*dropped)
            )


def test_review_sample_is_exported_with_and_without_labels(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(evaluation, "scratch_folder", lambda *_: str(tmp_path))
    sample_df = evaluation.balanced_outcome_sample(spark, small_dir).select(
        "sk_id_curr", "target"
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/sample_labels.csv", sample_df.schema), sample_df
    )
    unlabelled_df = read_csv(
        spark, f"{tmp_path}/sample_features.csv", sample_df.schema, multi_line=True
    )
    assert_same_rows(unlabelled_df, sample_df.drop("target"))


@pytest.mark.parametrize(
    ("query", "n_features", "examples"),
    [
        (
            features.bureau_features,
            81,
            ["buro_days_credit_var", "closed_months_balance_size_sum"],
        ),
        (
            features.previous_features,
            90,
            ["prev_app_credit_perc_var", "refused_cnt_payment_sum"],
        ),
        (features.card_features, 101, ["cc_amt_recivable_var", "cc_count"]),
    ],
    ids=["bureau", "previous", "cards"],
)
def test_history_aggregations_produce_expected_features(
    spark, tiny_dir, query, n_features, examples
):
    names = {
        name
        for name in query(spark, tiny_dir).toArrow()["feature"].to_pylist()
        if "_OHE_" not in name
    }
    assert len(names) == n_features and names >= set(examples)
