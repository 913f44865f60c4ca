"""A batch of applications and its related history tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.joins import MAX_BROADCAST_KEYS, KeySet
from riskweave.sources.schemas import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    HISTORY_TABLES,
    LABELLED_APPLICATION_SCHEMA,
)
from riskweave.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class RelatedTables:
    """Input tables for a batch. ``history`` is unfiltered; ``applicants`` and ``credits`` are the batch's join keys."""

    applications: DataFrame
    history: Mapping[str, DataFrame]
    applicants: KeySet
    credits: KeySet

    @classmethod
    def of(
        cls,
        applications: DataFrame,
        history: Mapping[str, DataFrame],
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ) -> RelatedTables:
        applicant_keys = KeySet.of(applications, APPLICANT_ID, max_broadcast)
        credit_keys = KeySet.of(
            applicant_keys.restrict(history["bureau"]), BUREAU_CREDIT_ID, max_broadcast
        )
        return cls(applications, history, applicant_keys, credit_keys)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        entry_table: str,
        only: DataFrame | None = None,
        multi_line: bool = False,
    ) -> RelatedTables:
        """Read the seven tables from ``data_dir``, optionally limiting the batch to the applicants in ``only``.

        The entry table's only required column is the applicant ID. ``multi_line`` allows line breaks in CSV fields.
        """
        applications = read_table(
            spark,
            data_dir,
            entry_table,
            LABELLED_APPLICATION_SCHEMA,
            [APPLICANT_ID],
            multi_line,
        )
        if only is not None:
            applications = KeySet.of(only, APPLICANT_ID).restrict(applications)
        return cls.of(
            applications, read_tables(spark, data_dir, HISTORY_TABLES, multi_line)
        )

    def restricted(self, table: str) -> DataFrame:
        """Filter a history table to exactly the rows that belong to the batch's applicants."""
        return self.keys_of(table).restrict(self.history[table])

    def prefiltered(self) -> dict[str, DataFrame]:
        """Filter the history tables to the batch where that is cheap. Rows outside the batch may remain."""
        return {
            table: self.keys_of(table).prefilter(df)
            for table, df in self.history.items()
        }

    def keys_of(self, table: str) -> KeySet:
        """Return the join keys that link a history table to the batch."""
        return (
            self.applicants
            if APPLICANT_ID in self.history[table].columns
            else self.credits
        )
