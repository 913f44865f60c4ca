"""Join the application features with the five history feature blocks."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.features import history
from riskweave.features.application import (
    ApplicationEncoding,
    build_application_features,
)
from riskweave.features.related import RelatedTables
from riskweave.features.selection import FeatureFilter, everything
from riskweave.functions.names import indicator_name
from riskweave.operators.encoding import (
    MAX_CATEGORIES,
    TextColumns,
    Vocabulary,
    fit_vocabularies,
)
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.joins import KeySet, join_lookup
from riskweave.runtime import run_concurrently
from riskweave.sources import files
from riskweave.sources.schemas import APPLICANT_ID, string_columns


@dataclass(frozen=True)
class Encodings:
    """Categorical encodings fitted on the training data. They determine the full set of feature names."""

    form: ApplicationEncoding
    history: Mapping[str, Vocabulary]

    @classmethod
    def fit(
        cls,
        tables: RelatedTables,
        features: Collection[str] | None = None,
        max_categories: int = MAX_CATEGORIES,
    ) -> Encodings:
        """Fit encodings on the eligible applications and on the history of all applicants in the batch.

        If ``features`` is given, only the history columns those features reference are scanned.
        """

        def is_required(column: str) -> bool:
            return features is None or any(
                indicator_name(column, "") in feature for feature in features
            )

        def get_text_columns(table: str) -> TextColumns:
            df = tables.history[table]
            return df, list(filter(is_required, string_columns(df.schema)))

        def fit_vocabularies_for_keys(keys: KeySet) -> dict[str, Vocabulary]:
            inputs = {
                table: get_text_columns(table)
                for table in tables.history
                if tables.keys_of(table) is keys
            }
            return dict(
                zip(
                    inputs,
                    fit_vocabularies(list(inputs.values()), True, keys, max_categories),
                )
            )

        application_encoding, applicant_vocabularies, credit_vocabularies = (
            run_concurrently(
                tables.applications.sparkSession,
                partial(ApplicationEncoding.fit, tables.applications, max_categories),
                partial(fit_vocabularies_for_keys, tables.applicants),
                partial(fit_vocabularies_for_keys, tables.credits),
            )
        )
        return cls(application_encoding, applicant_vocabularies | credit_vocabularies)

    def feature_names(self) -> list[str]:
        """Return the sorted names of all features these encodings produce."""
        names = [*self.form.definitions()]
        names += history.build_bureau_rollup(self.history["bureau_balance"]).aggregates(
            self.history["bureau"]
        )
        for table, rollup in history.DIRECT_ROLLUPS.items():
            names += rollup.aggregates(self.history[table])
        return sorted(names)

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/encodings.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Encodings:
        payload = files.read_json(spark, f"{directory}/encodings.json")
        return cls(ApplicationEncoding(**payload["form"]), payload["history"])


def build_history_features(
    tables: Mapping[str, DataFrame],
    encodings: Encodings,
    feature_filter: FeatureFilter = everything,
) -> list[FeatureTable]:
    """Aggregate the history tables per applicant, omitting blocks with no selected features."""
    categories = encodings.history
    tasks = [
        lambda: history.aggregate_bureau(
            tables["bureau"],
            tables["bureau_balance"],
            categories["bureau"],
            categories["bureau_balance"],
            feature_filter,
        ),
        *(
            partial(rollup.apply, tables[name], categories[name], feature_filter)
            for name, rollup in history.DIRECT_ROLLUPS.items()
        ),
    ]
    return [
        block
        for block in run_concurrently(tables["bureau"].sparkSession, *tasks)
        if block.names
    ]


def join_feature_blocks(
    table: FeatureTable, blocks: Sequence[FeatureTable]
) -> FeatureTable:
    """Left join feature blocks to a table with one row per applicant. Unmatched applicants get null features.

    The blocks are already partitioned by applicant after aggregation, so sort-merge joins only add a single
    shuffle of ``table``. The merge hint is needed because Spark's size estimate counts an array as one
    element, so it would otherwise broadcast blocks that are hundreds of times larger than estimated.
    """
    df = table.rows
    for i, block in enumerate(blocks):
        df = df.join(
            block.rows.withColumnRenamed(FEATURES, f"block_{i}").hint("merge"),
            APPLICANT_ID,
            "left",
        )
    return _concat_features(
        df, table, {f"block_{i}": block for i, block in enumerate(blocks)}
    )


def join_block_many_to_one(table: FeatureTable, block: FeatureTable) -> FeatureTable:
    """Like :func:`join_feature_blocks`, but ``table`` may have multiple rows per applicant."""
    joined_df = join_lookup(
        table.rows, block.rows.withColumnRenamed(FEATURES, "block"), APPLICANT_ID
    )
    return _concat_features(joined_df, table, {"block": block})


def build_features(
    tables: RelatedTables,
    encodings: Encodings,
    feature_filter: FeatureFilter = everything,
    allow_duplicate_ids: bool = False,
) -> FeatureTable:
    """Build one row of uncleaned features per eligible application. NaN becomes null; infinities are preserved."""
    application_features = build_application_features(
        tables.applications, encodings.form, feature_filter
    )
    blocks = build_history_features(tables.prefiltered(), encodings, feature_filter)
    if not allow_duplicate_ids:
        return join_feature_blocks(application_features, blocks)
    applicants = FeatureTable.from_columns(tables.applicants.keys, [], [APPLICANT_ID])
    return join_block_many_to_one(
        application_features, join_feature_blocks(applicants, blocks)
    )


def _concat_features(
    joined_df: DataFrame, table: FeatureTable, blocks: Mapping[str, FeatureTable]
) -> FeatureTable:
    null_double = F.lit(None).cast("double")
    arrays = [
        F.coalesce(column, F.array_repeat(null_double, len(block.names)))
        for column, block in blocks.items()
    ]
    names = table.names + tuple(
        name for block in blocks.values() for name in block.names
    )
    return FeatureTable(
        joined_df.select(*table.carried, F.concat(FEATURES, *arrays).alias(FEATURES)),
        names,
    )
