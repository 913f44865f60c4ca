"""Ingestion of related tables, application files from branches, and monthly card balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features.application import (
    NUMERIC_COLUMNS,
    ApplicationEncoding,
    filter_eligible,
)
from riskweave.features.history import CARD_AGGREGATIONS, CARD_ROLLUP
from riskweave.features.related import RelatedTables
from riskweave.functions.arrays import array_literal, lookup
from riskweave.functions.names import INDICATOR_SEPARATOR, quoted
from riskweave.functions.numeric import without_nan
from riskweave.operators.encoding import unpivot_categories, indicator_conditions
from riskweave.operators.feature_table import FeatureTable
from riskweave.operators.joins import KeySet
from riskweave.operators.moments import (
    merge_moments,
    moments_to_features,
    compute_moments,
)
from riskweave.operators.reshape import union_tagged
from riskweave.runtime import checkpoint, map_concurrently
from riskweave.sources import entry_files
from riskweave.sources.entry_files import LINE_ORDER
from riskweave.sources.files import qualify_path
from riskweave.sources.keyed_table import KeyedTable, latest
from riskweave.sources.schemas import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    SCORING_TABLE,
    string_columns,
)
from riskweave.sources.tables import write_table


def extract_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    entry_table: str = SCORING_TABLE,
    multi_line: bool = False,
) -> DataFrame:
    """Write the entry table and the history tables, filtered to its applicants, to ``output_dir``.

    Returns audit counts per table: rows read and written, and the output's distinct keys, missing cells and total
    string length. ``multi_line`` allows line breaks inside CSV fields.
    """
    if qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError(
            "The extract needs a folder of its own, or it would replace the tables it is taken from"
        )
    tables = RelatedTables.load(spark, data_dir, entry_table, multi_line=multi_line)
    sources = {entry_table: tables.applications, **tables.history}

    def extract_table(name: str) -> DataFrame:
        filtered_df = (
            tables.restricted(name) if name in tables.history else sources[name]
        )
        return _compute_ingestion_counts(
            write_table(filtered_df, output_dir, name), sources[name].count()
        )

    return union_tagged(
        dict(zip(sources, map_concurrently(spark, extract_table, sources))),
        "table_name",
    )


def _compute_ingestion_counts(df: DataFrame, rows_read: int) -> DataFrame:
    null_count_expr = " + ".join(
        f"int({quoted(column)} IS NULL)" for column in df.columns
    )
    char_count_expr = " + ".join(
        f"coalesce(length({quoted(column)}), 0)" for column in string_columns(df.schema)
    )
    return without_nan(df).selectExpr(
        f"{rows_read}L AS rows_read",
        "count(1) AS rows_kept",
        f"count(DISTINCT {APPLICANT_ID if APPLICANT_ID in df.columns else BUREAU_CREDIT_ID}) AS distinct_keys",
        f"coalesce(sum({null_count_expr}), 0) AS missing_cells",
        f"coalesce(sum({char_count_expr or 0}), 0) AS text_chars",
    )


def parse_and_reject(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse entry files once, quarantine invalid lines in the ``rejected_lines`` table, and return all lines."""
    lines = checkpoint(entry_files.parse_lines(files))
    write_table(entry_files.get_rejected_lines(lines), output_dir, "rejected_lines")
    return lines


def find_missing_features_per_file(
    files: DataFrame, encoding: ApplicationEncoding
) -> DataFrame:
    """Return the application features from training that each entry file would be missing if encoded on its own.

    Indicators for categories absent from the file are ``fillable`` with zeros; columns missing from the header are not.
    """
    indicators = array_literal(indicator_conditions(encoding.categories), "string")
    columns = list(encoding.categories)
    applications = filter_eligible(
        entry_files.get_valid_applications(entry_files.parse_lines(files))
    )
    observed_indicators = (
        unpivot_categories(applications, columns, False, "file_id")
        .select(
            "file_id",
            F.concat(
                lookup(columns, "position"), F.lit(INDICATOR_SEPARATOR), "category"
            ).alias("indicator"),
        )
        .distinct()
        .where(F.array_contains(indicators, F.col("indicator")))
        .groupBy("file_id")
        .agg(F.collect_list("indicator").alias("shown"))
    )
    missing_columns = F.array_except(
        array_literal([*encoding.codes, *NUMERIC_COLUMNS], "string"), "header"
    )
    missing_columns_by_file = entry_files.with_header(files).select(
        "file_id", missing_columns.alias("unnamed")
    )
    missing_indicators = F.coalesce(F.array_except(indicators, "shown"), indicators)
    missing_features = missing_columns_by_file.join(
        observed_indicators.hint("merge"), "file_id", "left"
    ).select(
        "file_id", F.explode(F.concat("unnamed", missing_indicators)).alias("feature")
    )
    return missing_features.withColumn(
        "fillable", F.col("feature").contains(INDICATOR_SEPARATOR)
    )


class ApplicationStore:
    """Stores the latest version of each application submitted by a branch for scoring."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._folder = store_dir
        self._table = KeyedTable(
            spark, f"{store_dir}/applications", [APPLICANT_ID], LINE_ORDER
        )

    def start_from(self, applications: DataFrame) -> None:
        """Seed the store with applications that have no source file. Any matching entry file line overwrites them."""
        column_types = dict(zip(LINE_ORDER, ("timestamp", "bigint", "int")))
        null_order_columns = {
            column: F.lit(None).cast(data_type)
            for column, data_type in column_types.items()
        }
        self._table.upsert(
            without_nan(applications).withColumns(null_order_columns), "start"
        )

    def merge(self, files: DataFrame, batch_id: str) -> None:
        """Upsert applications, replacing whole rows. Files may arrive in any order or grouping, and more than once."""
        lines = parse_and_reject(files, f"{self._folder}/deliveries/{batch_id}")
        self._table.upsert(
            latest(
                entry_files.get_valid_applications(lines), [APPLICANT_ID], LINE_ORDER
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CardFeatureStore:
    """Per-applicant card balance statistics, updated incrementally without rereading earlier months."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._table = KeyedTable(spark, f"{store_dir}/card_moments", [APPLICANT_ID])

    def fold_in(self, balances: DataFrame, batch_id: str) -> None:
        """Add a delivery's rows to its applicants' statistics. A delivery that was applied before changes nothing."""
        if self._table.has_applied(batch_id):
            return
        moments = compute_moments(balances, APPLICANT_ID, list(CARD_AGGREGATIONS))
        if self._table.exists():
            stored_moments = self._table.read(
                KeySet.of(balances, APPLICANT_ID).prefilter
            )
            moments = merge_moments(moments, stored_moments, APPLICANT_ID)
        self._table.upsert(moments, batch_id)

    def read(self) -> FeatureTable:
        return moments_to_features(
            self._table.read(),
            APPLICANT_ID,
            list(CARD_AGGREGATIONS),
            CARD_ROLLUP.prefix,
        )
