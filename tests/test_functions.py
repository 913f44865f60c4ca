from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskweave.functions import numeric, tails
from riskweave.functions.arrays import array_literal
from riskweave.functions.names import sanitize_name, collisions, disambiguate_names
from riskweave.functions.outcomes import (
    predict_label,
    metric_columns,
    confusion_outcome,
)
from riskweave.functions.randomness import random_uniform
from riskweave.sources.tables import create_small_dataframe

INF, NAN = math.inf, math.nan


def apply(spark, function, *columns):
    """Apply ``function`` to the given double columns and collect the result for each row."""
    df = create_small_dataframe(
        spark,
        zip(*columns),
        ", ".join(f"c{index} double" for index in range(len(columns))),
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def test_ratio_with_zero_denominator_uses_numerator_sign(spark):
    dividends = [50.0, 10.0, -10.0, 10.0, 0.0, None, NAN, INF]
    divisors = [100.0, 0.0, 0.0, -0.0, 0.0, 0.0, 1.0, INF]
    assert apply(spark, numeric.ratio, dividends, divisors) == [
        0.5,
        INF,
        -INF,
        INF,
        None,
        None,
        None,
        None,
    ]


def test_positive_part_makes_missing_values_zero(spark):
    assert apply(spark, numeric.positive_part, [-3.0, 0.0, 4.0, None, NAN]) == [
        0,
        0,
        4,
        0,
        0,
    ]


def test_round_half_even_scales_before_rounding(spark):
    rounded = apply(
        spark,
        lambda value: numeric.round_half_even(value, 2),
        [0.125, 1.005, 2.675, 8.345, INF, None],
    )
    assert rounded == [0.12, 1.0, 2.68, 8.35, INF, None]


def test_non_finite_values_become_null(spark):
    assert apply(spark, numeric.finite_or_null, [1.0, INF, -INF, NAN, None]) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_threshold_is_exclusive_and_null_score_has_empty_outcome(spark):
    labels = [0.0, 0.0, 1.0, 1.0, 1.0]
    scores = [0.41, 0.42, 0.41, 0.9, None]
    actual = apply(
        spark,
        lambda label, score: confusion_outcome(label, predict_label(score, 0.41)),
        labels,
        scores,
    )
    assert actual == ["tn", "fp", "fn", "tp", ""]


def test_metrics_are_zero_for_zero_denominator_and_cost_is_configurable(spark):
    confusion_df = create_small_dataframe(
        spark, [(4, 1, 1, 2), (0, 0, 0, 0)], "tn long, fp long, fn long, tp long"
    )
    assert confusion_df.select(*metric_columns("cost", "recall", "f1")).collect() == [
        (1.375, 2 / 3, 2 / 3),
        (0, 0, 0),
    ]
    assert (
        confusion_df.select(*metric_columns("cost", missed_default_cost=3)).first().cost
        == 0.5
    )


def test_array_literal_preserves_special_characters_and_precision(spark):
    texts = ["it's", 'a "b"', "back\\slash", "${spark.master}", "工房😀", None]
    numbers = [0.1 + 0.2, 5e-324, None]
    row = (
        spark.range(1)
        .select(array_literal(texts, "string"), array_literal(numbers, "double"))
        .first()
    )
    assert row == (texts, numbers)


def test_sanitized_name_collisions_are_case_insensitive():
    names = [
        sanitize_name(name)
        for name in ("a_OHE_Shop clerks", "a_OHE_SHOP CLERKS", "a_OHE_Café/bar")
    ]
    assert names == ["a_OHE_Shopclerks", "a_OHE_SHOPCLERKS", "a_OHE_Cafbar"]
    assert collisions(names) == [True, True, False]


def test_duplicate_names_get_unique_suffixes():
    assert disambiguate_names(["a", "A", "a~2", "b", "A"]) == [
        "a",
        "A~3",
        "a~2",
        "b",
        "A~4",
    ]


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(50_000).select(
        *(random_uniform(salt, 1, "id").alias(salt) for salt in "ab")
    )
    mean, low, high, correlation = samples_df.agg(
        F.avg("a"), F.min("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < high < 1 and abs(mean - 0.5) < 0.01 and abs(correlation) < 0.02


def test_normal_tail_is_accurate_for_large_z_scores(spark):
    z_scores = [0.0, 0.3, 1.999, 2.0, 2.886751, 8.0, 30.0, 1e6]
    expected = [math.erfc(z / math.sqrt(2)) for z in z_scores]
    assert apply(spark, tails.two_sided_normal_tail, z_scores) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_chi_square_tail_matches_tabulated_critical_values(spark):
    statistics = [
        5.991464547,
        7.814727903,
        18.30703805,
        123.2252215,
        1074.679449,
        0.0,
        INF,
    ]
    dofs = [2.0, 3.0, 10.0, 99.0, 1000.0, 3.0, 3.0]
    actual = apply(
        spark,
        lambda statistic, dof: tails.chi_square_sf(statistic, dof.cast("int")),
        statistics,
        dofs,
    )
    assert actual == pytest.approx([0.05] * 5 + [1, 0], abs=1e-8)


def test_kolmogorov_tail_matches_tabulated_critical_values(spark):
    actual = apply(spark, tails.kolmogorov_tail, [0.0, 0.1, 1.3580986, 1.6276236])
    assert actual == pytest.approx([1, 1, 0.05, 0.01], abs=1e-7)
