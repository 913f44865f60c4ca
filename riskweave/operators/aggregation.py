"""Per-key statistics, expressed as SQL aggregates so that any number of them share one ``groupBy``.

Segment statistics and category proportions are conditional aggregates over the same rows. A table is therefore
scanned once and shuffled once, after map-side aggregation, which also handles skew from hot keys.

Nulls are ignored. With no non-null values, a sum is 0 and other statistics are null. Infinite values are included,
and any result they make undefined is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import double_array_sql
from riskweave.functions.names import quoted
from riskweave.operators.encoding import Vocabulary, indicator_conditions
from riskweave.operators.feature_table import FEATURES, FeatureTable

# Maps each column name to the statistics to compute for it.
Measures = Mapping[str, Sequence[str]]

ROW_COUNT = "count(1)"

_MEASURE_AGG_TEMPLATES = {
    "min": "min({value})",
    "max": "max({value})",
    "mean": "nanvl(try_divide(sum({value}), count({value})), NULL)",
    "sum": "nanvl(coalesce(sum({value}), IF({rows} > 0, 0D, NULL)), NULL)",
    "var": "nanvl(var_samp({value}), NULL)",
    "nunique": "count(DISTINCT {value})",
    "size": "{rows}",
}

# Every statistic of a 0/1 indicator can be derived from its count of ones and the row count.
_INDICATOR_AGG_TEMPLATES = {
    "min": "IF({hits} = {rows}, 1D, 0D)",
    "max": "IF({hits} > 0, 1D, 0D)",
    "mean": "{hits} / {rows}",
    "sum": "{hits}",
    "var": "try_divide({hits} / {rows} * ({rows} - {hits}), {rows} - 1)",
}


def build_measure_aggregates(
    measures: Measures, prefix: str = "", segment: str | None = None
) -> dict[str, str]:
    """Build SQL aggregate expressions named ``{prefix}{column}_{statistic}``.

    If a ``segment`` condition is given, only matching rows are aggregated. If no rows match, sums are also null.
    """

    def restrict_to_segment(expr: str) -> str:
        return f"IF({segment}, {expr}, NULL)" if segment else expr

    count_sql = f"count({restrict_to_segment('1')})"
    return {
        f"{prefix}{column}_{statistic}": _MEASURE_AGG_TEMPLATES[statistic].format(
            value=restrict_to_segment(quoted(column)), rows=count_sql
        )
        for column, statistics in measures.items()
        for statistic in statistics
    }


def build_indicator_aggregates(
    vocabulary: Vocabulary, prefix: str = "", statistics: Sequence[str] = ("mean",)
) -> dict[str, str]:
    """Build SQL aggregate expressions named ``{prefix}{indicator}_{statistic}`` over encoded rows.

    The mean is the proportion of rows in the category.
    """
    return {
        f"{prefix}{indicator}_{statistic}": _INDICATOR_AGG_TEMPLATES[statistic].format(
            hits=f"count(IF({condition}, 1, NULL))", rows=ROW_COUNT
        )
        for indicator, condition in indicator_conditions(vocabulary).items()
        for statistic in statistics
    }


def aggregate_columns(
    df: DataFrame, group_key: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per key, with one column per aggregate."""
    return df.groupBy(group_key).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def aggregate_features(
    df: DataFrame, group_key: str, aggregates: Mapping[str, str]
) -> FeatureTable:
    """Return a feature table with one row per key and the aggregates as its features."""
    feature_array = F.expr(double_array_sql(aggregates.values()))
    return FeatureTable(
        df.groupBy(group_key).agg(feature_array.alias(FEATURES)), tuple(aggregates)
    )
