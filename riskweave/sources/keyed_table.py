"""Upserts on plain Parquet."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.joins import MAX_BROADCAST_KEYS
from riskweave.operators.reshape import union_all, union_tagged
from riskweave.operators.sampling import top_k_per_group
from riskweave.sources import files

# Compaction is skipped up to this many parts, since they are cheap to merge on read.
LOOSE_PARTS = 8

_DELIVERY_NAME = re.compile(r"[\w.-]+")


class Part(NamedTuple):
    folder: str
    n_bytes: int


class Manifest(NamedTuple):
    """Table metadata as of commit ``number``: the committed batch ID and the table's data parts, oldest first."""

    number: int = 0
    delivery: str | None = None
    parts: tuple[Part, ...] = ()


def latest(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts highest on ``version_columns``."""
    return top_k_per_group(
        rows,
        list(key),
        [F.col(column).desc_nulls_last() for column in version_columns],
        1,
    ).drop("rank")


def find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the index of the oldest part that is no larger than all newer parts combined, or None."""
    return next(
        (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        ),
        None,
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the highest ``version`` per ``key``, breaking ties by the latest batch.

    Each batch (``delivery``) appends a part containing only its own rows, and reads deduplicate across parts. A part is
    compacted with the newer parts only once their combined size reaches its own. Small batches therefore never rewrite
    a large table, and both the part count and write amplification grow logarithmically with table size.

    A batch is committed when its manifest is published. Files are never modified in place, so a job can be interrupted
    at any point and safely rerun. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    version: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self._manifest_path(1))

    def manifest(self) -> Manifest:
        """Return the latest manifest. Consecutive numbering allows a binary search instead of a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Manifest()
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        manifest_data = files.read_json(self.spark, self._manifest_path(number))
        return Manifest(
            number,
            manifest_data["delivery"],
            tuple(Part(**part) for part in manifest_data["parts"]),
        )

    def has_applied(self, delivery: str) -> bool:
        return self.manifest().delivery == delivery or files.exists(
            self.spark, self._receipt_path(delivery)
        )

    def upsert(self, rows: DataFrame, delivery: str) -> None:
        """Insert or replace ``rows``, which hold each key once. A ``delivery`` that was applied before is skipped."""
        if not _DELIVERY_NAME.fullmatch(delivery):
            raise ValueError(
                f"A delivery is named with letters, digits, '_', '.' and '-', not {delivery!r}"
            )
        if self.has_applied(delivery):
            return
        previous_manifest = self.manifest()
        parts = self._compacted([*previous_manifest.parts, self._write_part(rows)])
        # A manifest records only the latest batch ID, so write the previous batch's marker file before superseding it.
        if previous_manifest.delivery:
            files.write_bytes(
                self.spark, self._receipt_path(previous_manifest.delivery), b""
            )
        manifest = {"delivery": delivery, "parts": [part._asdict() for part in parts]}
        files.publish_json(
            self.spark, self._manifest_path(previous_manifest.number + 1), manifest
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """The current rows. A filter on the key, ``keep_keys``, is applied before the parts are merged."""
        parts = self.manifest().parts
        if not parts:
            raise FileNotFoundError(f"Nothing has been delivered to {self.path}")
        return self._winners([key_filter(part) for part in self._read_parts(parts)])

    def _compacted(self, parts: list[Part]) -> list[Part]:
        start_index = find_compaction_start([part.n_bytes for part in parts])
        if start_index is None or len(parts) <= LOOSE_PARTS:
            return parts
        return [
            *parts[:start_index],
            self._write_part(self._winners(self._read_parts(parts[start_index:]))),
        ]

    def _winners(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge a snapshot with later updates. If the updated keys can be broadcast, only their rows are shuffled."""
        snapshot, *updates = parts
        if not updates:
            return snapshot
        updated_keys = union_all(updates).select(*self.key)
        if updated_keys.count() > MAX_BROADCAST_KEYS:
            return self._latest(parts)
        matched_df, unmatched_df = (
            snapshot.join(F.broadcast(updated_keys), list(self.key), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self._latest([matched_df, *updates])).select(
            snapshot.columns
        )

    def _latest(self, parts: Sequence[DataFrame]) -> DataFrame:
        return latest(
            union_tagged(dict(enumerate(parts)), "part"),
            self.key,
            [*self.version, "part"],
        ).drop("part")

    def _read_parts(self, parts: Sequence[Part]) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{self.path}/{part.folder}") for part in parts]

    def _write_part(self, rows: DataFrame) -> Part:
        part_dir = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part_dir}")
        return Part(
            part_dir, files.get_size_bytes(self.spark, f"{self.path}/{part_dir}")
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/manifests/{number:08d}.json"

    def _receipt_path(self, delivery: str) -> str:
        return f"{self.path}/receipts/{delivery}.applied"
