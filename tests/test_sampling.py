from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.operators.sampling import (
    sample_balanced,
    sample_one_per_group,
    sample_exactly,
    with_folds,
    with_split,
)
from riskweave.queries import evaluation
from tests.helpers import assert_same_rows


def make_labelled_df(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(labels, start=2**40)), "sk_id_curr long, target int"
    )


def counts(df, *columns):
    return {row[:-1]: row[-1] for row in df.groupBy(*columns).count().collect()}


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, 0), (2, 0), (6, 2), (10, 2), (1001, 250)]
)
def test_exact_sample_size_rounds_half_to_even(spark, n_rows, expected):
    assert sample_exactly(make_labelled_df(spark, n_rows), 0.25).count() == expected


def test_split_preserves_class_proportions(spark):
    expected = {(0, "train"): 72, (0, "test"): 18, (1, "train"): 8, (1, "test"): 2}
    assert (
        counts(with_split(make_labelled_df(spark, 90, 10)), "target", "split")
        == expected
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 300, 40)
    split_df = with_split(df)
    assert_same_rows(split_df, with_split(df.orderBy(F.rand(1)).repartition(7)))
    assert split_df.exceptAll(with_split(df, seed=5)).count() > 50


def test_class_with_fewer_rows_than_folds_skips_some_folds(spark):
    fold_counts = counts(with_folds(make_labelled_df(spark, 7, 2)), "target", "fold")
    assert fold_counts == {
        (0, 0): 2,
        (0, 1): 1,
        (0, 2): 2,
        (0, 3): 1,
        (0, 4): 1,
        (1, 0): 1,
        (1, 2): 1,
    }


@pytest.mark.parametrize(("most", "expected"), [(500, 3), (2, 2)])
def test_balanced_sample_is_capped_by_smallest_group(spark, most, expected):
    sample = sample_balanced(make_labelled_df(spark, 9, 4, 3, 5), "target", most)
    assert counts(sample, "target") == {(label,): expected for label in range(4)}


def test_sample_one_per_group_is_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 50, 20)
    assert_same_rows(
        sample_one_per_group(df, "target"),
        sample_one_per_group(df.repartition(5), "target"),
    )


def test_outcome_samples_match_confusion_matrix_counts(spark, odd_dir):
    scored = pd.read_parquet(f"{odd_dir}/application_train.parquet").query(
        "0 <= ext_source_2 <= 1"
    )

    def count_outcomes(threshold):
        return scored.groupby(
            ["target", (scored.ext_source_2 > threshold).astype(int)]
        ).size()

    sample = evaluation.balanced_outcome_sample(spark, odd_dir)
    assert counts(sample, "target", "pred") == dict.fromkeys(
        count_outcomes(0.5).index, count_outcomes(0.5).min()
    )
    exemplars = evaluation.outcome_exemplars(spark, odd_dir).collect()
    assert {(row.target, row.pred): row.n for row in exemplars} == count_outcomes(
        0.39
    ).to_dict()
    assert all(
        scored.set_index("sk_id_curr").ext_source_2[row.sk_id_curr] == row.proba1
        for row in exemplars
    )
