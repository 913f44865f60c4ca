"""Tests that order statistics and running totals are exact regardless of data distribution and partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.operators.order_statistics import compute_order_statistics
from riskweave.operators.running_totals import with_running_totals


@pytest.mark.parametrize("buckets", [4, 8192])
def test_medians_are_exact_on_edge_case_distributions(spark, buckets):
    rng = np.random.default_rng(0)
    groups = {
        "even": np.array([1.0, 2.0, 3.0, 4.0]),
        "single": np.array([-7.5]),
        "heavy tails": rng.standard_cauchy(2001),
        "hot value": np.r_[np.zeros(700), rng.normal(1, 1, 1400)],
        "narrow band": 1e9 + rng.random(1000) * 1e-3,
        "zeros": np.array([-0.0, 0.0, 5e-324, -5e-324]),
        "far apart": np.array([-1e300, -1e300, 1e300, 1e300]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "x": values}) for name, values in groups.items()
    )
    df = spark.createDataFrame(pa.table(pdf.to_dict("list")))
    stats_by_group = compute_order_statistics(
        df, F.col("name"), F.col("x"), buckets=buckets
    )
    for name, values in groups.items():
        stats = stats_by_group[name]
        assert (stats.n, stats.minimum, stats.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert stats.median == np.median(values)


def test_bigint_ranks_are_exact_beyond_double_precision(spark):
    values = np.r_[2**63 - 1 - np.arange(300), -(2**63) + np.arange(300)]
    df = spark.createDataFrame(pa.table({"x": values}))
    ranks = [1, 7, 301, 599, 600]
    stats_by_group = compute_order_statistics(
        df, F.lit("all"), F.col("x"), lambda n: [*map(F.lit, ranks), n + 1], buckets=8
    )
    assert stats_by_group["all"].picks == dict(
        enumerate(np.sort(values)[np.array(ranks) - 1])
    )


def test_empty_input_returns_no_groups(spark):
    assert compute_order_statistics(spark.range(0), F.lit("all"), F.col("id")) == {}


def test_null_and_non_finite_values_are_skipped(spark):
    df = spark.createDataFrame(
        pa.table({"x": [None, np.nan, np.inf, -np.inf, 1.0, 2.0]})
    )
    stats = compute_order_statistics(df, F.lit("all"), F.col("x"))["all"]
    assert (stats.n, stats.median) == (2, 1.5)


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["a", "b", "c"], 3000, p=[0.9, 0.09, 0.01]),
            "x": rng.random(3000),
        }
    )
    pdf["n"] = rng.integers(0, 9, len(pdf))
    totals = with_running_totals(
        spark.createDataFrame(pa.table(pdf)), ["g"], [F.desc("x")], ["n"]
    )
    actual = totals.toPandas().sort_values("x", ascending=False)
    assert len(actual) == len(pdf)
    assert actual.running_n.equals(actual.groupby("g").n.cumsum())
    assert actual.total_n.equals(actual.groupby("g").n.transform("sum"))
