"""Fit reusable category vocabularies and use them to encode string columns as numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.names import NULL_CATEGORY, indicator_name, quoted
from riskweave.operators.joins import KeySet
from riskweave.operators.reshape import pack_columns, union_all
from riskweave.sources.tables import create_small_dataframe

# Cap cardinality because every category becomes a feature. Exceeding this indicates free-text or ID columns.
MAX_CATEGORIES = 20_000

# Maps each column name to its categories, in indicator or code order.
Vocabulary = Mapping[str, Sequence[str]]

# A DataFrame and the names of its categorical columns.
TextColumns = tuple[DataFrame, Sequence[str]]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], null_category: bool, *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per record and column, with the column's ``position`` and its ``category``.

    Nulls become the category ``nan`` if ``null_category`` is set, and are dropped otherwise.
    """
    long_df = df.select(
        *passthrough_cols,
        F.posexplode(pack_columns(columns, "string")).alias("position", "category"),
    )
    return (
        long_df.fillna(NULL_CATEGORY, ["category"])
        if null_category
        else long_df.where("category IS NOT NULL")
    )


def describe_categories(
    df: DataFrame,
    columns: Sequence[str],
    null_category: bool,
    among: KeySet | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Return the vocabulary as a DataFrame with each category's indicator name, 1-based ``position`` and row count."""
    [counts_by_column] = _count_categories(
        [(df, columns)], null_category, among, max_categories
    )
    records = [
        (column, category, indicator_name(column, category), position, n_rows)
        for column, counts in counts_by_column.items()
        for position, (category, n_rows) in enumerate(counts.items(), start=1)
    ]
    schema = "column_name string, category string, indicator_name string, position int, n_rows bigint"
    return create_small_dataframe(df.sparkSession, records, schema)


def fit_vocabulary(
    df: DataFrame,
    columns: Sequence[str],
    null_category: bool,
    among: KeySet | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> dict[str, list[str]]:
    """Return each column's distinct values in code point order, optionally filtering rows to the keys in ``among``.

    If ``null_category`` is set, ``nan`` is always the last category.
    """
    return fit_vocabularies([(df, columns)], null_category, among, max_categories)[0]


def fit_vocabularies(
    tables: Sequence[TextColumns],
    null_category: bool,
    among: KeySet | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> list[dict[str, list[str]]]:
    """Like :func:`fit_vocabulary`, but for multiple tables, using a single key join and a single aggregation."""
    counts_by_table = _count_categories(tables, null_category, among, max_categories)
    return [
        {column: list(counts) for column, counts in table_counts.items()}
        for table_counts in counts_by_table
    ]


def fit_category_codes(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    max_categories: int = MAX_CATEGORIES,
) -> dict[str, list[str]]:
    """Return each column's distinct values sorted by their minimum ``key``, so codes do not depend on row order."""
    min_keys_df = (
        unpivot_categories(df, columns, False, key)
        .groupBy("position", "category")
        .agg(F.min(key).alias("first"))
    )
    codes: dict[str, list[str]] = {column: [] for column in columns}
    for row in sorted(
        _collect_categories(min_keys_df, columns, max_categories),
        key=lambda row: (row.first, row.category),
    ):
        codes[columns[row.position]].append(row.category)
    return codes


def category_code(value: Column, categories: Sequence[str]) -> Column:
    """Return the 0-based index of ``value`` in ``categories``, or -1 if it is null or unseen."""
    return (
        F.coalesce(
            F.array_position(array_literal(categories, "string"), value), F.lit(0)
        )
        - 1
    ).cast("int")


def encode(
    df: DataFrame, vocabulary: Vocabulary, null_category: bool = False
) -> DataFrame:
    """Replace each column in the vocabulary with its :func:`category_code`."""
    fill_value = F.lit(NULL_CATEGORY if null_category else None)
    return df.withColumns(
        {
            column: category_code(F.coalesce(column, fill_value), categories)
            for column, categories in vocabulary.items()
        }
    )


def indicator_conditions(vocabulary: Vocabulary) -> dict[str, str]:
    """Map each one-hot indicator name to its SQL predicate on the output of :func:`encode`."""
    return {
        indicator_name(column, category): f"{quoted(column)} = {code}"
        for column, categories in vocabulary.items()
        for code, category in enumerate(categories)
    }


def _count_categories(
    tables: Sequence[TextColumns],
    null_category: bool,
    among: KeySet | None,
    max_categories: int,
) -> list[dict[str, dict[str, int]]]:
    """Count rows per table, column and category in a single aggregation, returning categories in indicator order."""
    counts_by_table: list[dict[str, dict[str, int]]] = [
        {column: {} for column in columns} for _, columns in tables
    ]
    counts_by_position = [
        category_counts
        for table_counts in counts_by_table
        for category_counts in table_counts.values()
    ]
    column_names = []
    long_dfs = []
    key_cols = [among.key] if among else []
    for df, columns in tables:
        if columns:
            long_df = unpivot_categories(df, columns, null_category, *key_cols)
            long_dfs.append(
                long_df.withColumn("position", F.col("position") + len(column_names))
            )
            column_names += columns
    if not long_dfs:
        return counts_by_table
    long_df = union_all(long_dfs)
    counts_df = (
        among.count_by(long_df, "position", "category")
        if among
        else long_df.groupBy("position", "category").count()
    )
    count_rows = _collect_categories(counts_df, column_names, max_categories)
    for position, category, n_rows in sorted(
        count_rows, key=lambda row: (row.category == NULL_CATEGORY, row.category)
    ):
        counts_by_position[position][category] = n_rows
    if null_category:
        for category_counts in counts_by_position:
            category_counts.setdefault(NULL_CATEGORY, 0)
    return counts_by_table


def _collect_categories(
    categories_df: DataFrame, columns: Sequence[str], max_categories: int
) -> list[Row]:
    rows = categories_df.orderBy("position").limit(max_categories + 1).collect()
    if len(rows) > max_categories:
        raise ValueError(
            f"Over {max_categories} categories are too many to encode, in: {', '.join(columns)}"
        )
    return rows
