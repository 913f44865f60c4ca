"""Tests for evaluation and drift metrics against known values, and for error bounds of approximate statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskweave.operators import drift, evaluation, profiling
from riskweave.queries.drift import approx_drift_ks
from riskweave.queries.evaluation import approx_roc_auc
from riskweave.queries.profiles import approx_column_medians
from riskweave.sources.tables import read_table, create_small_dataframe
from tests.helpers import roc_auc


def make_scores_df(spark, labels, scores):
    return create_small_dataframe(
        spark, zip(labels, scores), "target int, proba1 double"
    )


def make_single_column_df(spark, values):
    return spark.createDataFrame(pa.table({"x": values}))


def exact_ks(sample_a, sample_b):
    points = np.r_[sample_a, sample_b]
    ecdfs = [
        np.searchsorted(np.sort(values), points, side="right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_evaluation_with_scores_tied_at_threshold(spark):
    scores = make_scores_df(
        spark, [0, 0, 0, 0, 1, 1, 1, 0], [0.1, 0.2, 0.41, 0.6, 0.41, 0.7, 0.9, 0.3]
    )
    row = evaluation.evaluate(scores, [], threshold=0.41).first()
    assert (row.tn, row.fp, row.fn, row.tp, row.cost) == (4, 1, 1, 2, 1.375)
    assert (row.roc_auc, row.pr_auc) == pytest.approx((0.9, (1 + 1 + 3 / 5) / 3))


def test_auc_is_null_for_single_class_and_log_loss_is_clipped(spark):
    row = evaluation.evaluate(make_scores_df(spark, [1, 1], [0.0, 1.0]), []).first()
    assert (row.roc_auc, row.pr_auc) == (None, None) and row.log_loss == pytest.approx(
        -math.log(1e-15) / 2
    )


def test_sweep_returns_all_thresholds_for_empty_input(spark):
    sweep = evaluation.confusion_by_threshold(make_scores_df(spark, [], []))
    assert sorted(sweep.collect()) == [
        (percent, 0, 0, 0, 0) for percent in range(35, 61)
    ]


def test_percentile_of_repeated_score_includes_tied_reference_scores(
    spark, many_partitions
):
    reference_df = create_small_dataframe(
        spark, [(0, 1.0), (0, 2.0), (0, 2.0), (0, 3.0)], "target int, score double"
    )
    batch_df = spark.range(500).selectExpr("id AS sk_id_curr", "2D AS score")
    assert evaluation.compute_score_percentiles(batch_df, reference_df).drop(
        "sk_id_curr"
    ).distinct().collect() == [(2.0, 0.75, None)]


def test_numeric_drift_metrics_on_shifted_column(spark, many_partitions):
    sample_dfs = make_single_column_df(
        spark, 1e9 + np.arange(6)
    ), make_single_column_df(spark, np.r_[1e9 + np.arange(1, 7), np.nan, np.inf])
    assert drift.wasserstein(*sample_dfs).first()[1:5] == pytest.approx(
        (6, 6, 1, 0.585540044)
    )
    assert drift.kolmogorov_smirnov(*sample_dfs).first().statistic == pytest.approx(
        1 / 6
    )


def test_categorical_drift_metrics(spark):
    def make_df(**counts):
        return make_single_column_df(
            spark, [value for value, count in counts.items() for _ in range(count)]
        )

    assert drift.jensen_shannon(
        make_df(a=3), make_df(b=5)
    ).first().score == pytest.approx(0.832554611)
    result = drift.chi_square(
        make_df(a=50, b=30, c=20), make_df(a=40, b=30, c=30)
    ).first()
    assert (result.dof, result.statistic, result.p_value) == pytest.approx(
        (2, 7, 0.030197383)
    )
    assert drift.chi_square(make_df(a=5, b=5), make_df(a=5, c=1)).first()[4:] == (
        math.inf,
        0,
        True,
    )
    assert drift.z_test(make_df(a=50, b=50), make_df(a=70, b=30)).first()[
        3:5
    ] == pytest.approx((2.886751, 0.003892417))
    assert drift.z_test(make_df(a=5), make_df(a=9)).first()[3:] == (0, 1, False)


def test_identical_tables_have_no_drift_and_empty_table_is_skipped(spark, odd_dir):
    applications = read_table(spark, odd_dir, "application_train")
    assert drift.summarise_drift(
        drift.build_drift_report(applications, applications)
    ).first() == (120, 0, 0, False)
    assert drift.summarise_drift(
        drift.build_drift_report(applications, applications.limit(0))
    ).first() == (0, 0, 0, False)


def test_sketch_error_bounds_hold_for_clustered_values_across_partitions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(400_000) < 0.1).astype(np.int32)
    scores = np.where(
        rng.random(len(labels)) < 1 / 3, 0.5, 0.5 + 1e-9 * rng.normal(labels)
    )
    df = spark.createDataFrame(
        pa.table({"target": labels, "proba1": scores})
    ).repartitionByRange(16, "proba1")

    exact_auc = evaluation.evaluate(df, []).first().roc_auc
    assert evaluation.approximate_roc_auc(df, []).first().roc_auc == pytest.approx(
        exact_auc, abs=0.002
    )
    class_dfs = df.where("target = 0"), df.where("target = 1")
    statistic = drift.approximate_kolmogorov_smirnov(*class_dfs).first().statistic
    assert statistic == pytest.approx(
        exact_ks(scores[labels == 0], scores[labels == 1]), abs=0.005
    )
    median = (
        profiling.approximate_medians(df.where("proba1 != 0.5")).first().approx_median
    )
    assert (scores[scores != 0.5] <= median).mean() == pytest.approx(0.5, abs=0.001)


def test_approximate_queries_are_within_error_bounds(spark, odd_dir):
    def read_pandas_table(name):
        return pd.read_parquet(f"{odd_dir}/{name}.parquet").replace(
            [np.inf, -np.inf], np.nan
        )

    train_pdf = read_pandas_table("application_train")
    test_pdf = read_pandas_table("application_test")
    auc_rows = approx_roc_auc(spark, odd_dir).collect()
    for name, positives, negatives, auc in auc_rows:
        valid_pdf = train_pdf[train_pdf[name].between(0, 1)]
        assert (positives, positives + negatives) == (
            valid_pdf.target.sum(),
            len(valid_pdf),
        )
        assert auc == pytest.approx(
            roc_auc(valid_pdf.target, valid_pdf[name]), abs=0.002
        )

    median_rows = approx_column_medians(spark, odd_dir).collect()
    for name, column, n, median in median_rows:
        values = read_pandas_table(name)[column].dropna()
        assert n == len(values) and (values == median).any()
        assert max((values < median).sum(), (values > median).sum()) <= math.ceil(
            0.501 * n
        )

    ks_rows = approx_drift_ks(spark, odd_dir).collect()
    for name, column, *sizes, statistic in ks_rows:
        pdf = read_pandas_table(name)
        samples = [
            pdf[column][pdf.sk_id_curr.isin(split_pdf.sk_id_curr)].dropna()
            for split_pdf in (train_pdf, test_pdf)
        ]
        assert sizes == [
            len(sample) for sample in samples
        ] and statistic == pytest.approx(exact_ks(*samples), abs=0.005)
    assert (len(auc_rows), len(median_rows), len(ks_rows)) == (3, 55, 26)
