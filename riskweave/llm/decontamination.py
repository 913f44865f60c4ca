"""Detect verbatim or edited benchmark items in documents, using CGK hashing and exact edit distance.

Documents are scanned word by word with one sliding window per item length class. A trigram count prefilter with no
false negatives discards most windows. The rest are embedded and looked up (see ``cgk``), and the text around each
collision is verified by exact alignment with its item. There are no false positives, and recall is configurable.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.alignment import find_fuzzy_matches
from riskweave.llm.batches import iter_text_blocks
from riskweave.llm.cgk import BloomFilter, WalkIndex
from riskweave.llm.frames import (
    broadcast_if_small,
    text_as_binary,
    column,
    keyed_schema,
    row_key,
    materialize,
    join_lookup,
    working_tables,
)
from riskweave.llm.words import ALPHANUMERIC_LOWER_TABLE, Words, rolling_hashes
from riskweave.runtime import ship_package

_NGRAM_SIZE = 3
_LENGTH_CLASS_RATIO = 1.5

# Conservative index size estimates, used to split the benchmark into shards.
_INDEX_BYTES_PER_ITEM = 16_000
_INDEX_BYTES_PER_CHAR = 32

_MATCH = pa.schema(
    [(name, pa.int64()) for name in ("row", "item", "start", "end", "edits")]
)


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy matching settings. A match may have at most ``max_edit_share`` of the item's words edited.

    Walks are added until ``recall`` is met on copies with that many random edits. Recall is higher with fewer edits,
    and verbatim copies are always found. Items shorter than ``min_words`` are skipped because they match by chance.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 6
    max_index_bytes: int = 64 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_share < 1
            or not 0 < self.recall <= 1
            or self.min_words < 1
        ):
            raise ValueError(
                "max_edit_share and recall must lie between 0 and 1, and min_words be positive"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted ``matches`` array of (item_id, start, end, edits) to each document.

    Offsets are in words, with ``end`` exclusive. Matching is case-insensitive and splits words on whitespace and
    ASCII punctuation. The benchmark is indexed in shards of about ``max_index_bytes``, each of which is broadcast
    for one pass over the documents.

    Null or empty documents and items never match, and long ones are not truncated. Duplicate documents get the same
    matches. Items are deduplicated, but identical texts with different IDs are all reported. IDs may be null or
    duplicated. An empty benchmark flags no documents, and empty input returns no rows. Other columns pass through
    unless a result column overwrites them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    join_key = row_key(id_col, text_col)
    texts = docs.select(join_key.alias("key"), text_as_binary(text_col).alias("text"))
    schema = keyed_schema(texts, "item long, start long, end long, edits long")
    with working_tables(spark, "benchmark") as checkpoint:
        items = benchmark.select(
            column(item_id_col).alias("item_id"),
            text_as_binary(item_text_col).alias("text"),
        )
        items = checkpoint(
            items.distinct().withColumn("item", F.monotonically_increasing_id())
        )
        shard_matches = []
        for shard in _iter_shards(items, settings.max_index_bytes):
            index = spark.sparkContext.broadcast(
                ItemIndex(shard["item"].to_pylist(), shard["text"], settings)
            )
            shard_matches.append(
                checkpoint(texts.mapInArrow(partial(_search_batches, index), schema))
            )
            index.destroy()
        match = F.struct("item_id", "start", "end", "edits")
        matches = (
            reduce(DataFrame.union, shard_matches)
            .join(items.drop("text"), "item")
            .groupBy("key")
        )
        matches = materialize(
            matches.agg(F.sort_array(F.collect_set(match)).alias("matches")),
            "contamination",
        )

    def build_result(match: Column) -> Column:
        matches_or_empty = F.coalesce(match["matches"], F.array())
        return F.struct(
            match.isNotNull().alias("contaminated"), matches_or_empty.alias("matches")
        )

    return join_lookup(docs, join_key, broadcast_if_small(matches), build_result)


def _iter_shards(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    index_bytes = items.agg(
        F.sum(
            _INDEX_BYTES_PER_ITEM
            + _INDEX_BYTES_PER_CHAR * F.length("text").cast("long")
        )
    ).first()[0]
    n_shards = math.ceil((index_bytes or 1) / max_bytes)
    for shard_id in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        yield shard_items.select("item", "text").toArrow().sort_by("text")


def _to_lowercase_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    try:
        strings = texts.cast(pa.string())
    except pa.ArrowInvalid:
        strings = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
    return pc.utf8_lower(strings).cast(pa.binary())


def _search_batches(
    index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        match_rows = [
            (first_row + text_idx, *match)
            for first_row, block in iter_text_blocks(_to_lowercase_bytes(batch["text"]))
            for text_idx, *match in index.value.matches(
                Words(block, ALPHANUMERIC_LOWER_TABLE)
            )
        ]
        if match_rows:
            matches = pa.record_batch(list(map(list, zip(*match_rows))), _MATCH)
            yield matches.set_column(0, "key", batch["key"].take(matches["row"]))


class ItemIndex:
    """A search index over one shard of benchmark items, with LSH tables for each length class."""

    def __init__(
        self, numbers: Sequence[int], texts: pa.ChunkedArray, settings: MatchSettings
    ):
        self._numbers = numbers
        self._words = words = Words(
            _to_lowercase_bytes(texts).to_pylist(), ALPHANUMERIC_LOWER_TABLE
        )
        self._max_edits = (settings.max_edit_share * words.counts + 1e-9).astype(
            np.int64
        )
        eligible_items = np.flatnonzero(words.counts >= settings.min_words)
        classes = (
            np.log(words.counts[eligible_items] / settings.min_words)
            / np.log(_LENGTH_CLASS_RATIO)
        ).astype(int)
        self._grams = BloomFilter(words.ngrams(_NGRAM_SIZE)[1])
        self._classes = []
        for items in (
            eligible_items[classes == length_class]
            for length_class in np.unique(classes)
        ):
            bounds = words.offsets[items], words.offsets[items + 1]
            lsh_index = WalkIndex.reaching(
                settings.recall,
                words.hashes,
                *bounds,
                self._max_edits[items],
                settings.seed,
            )
            self._classes.append((items, lsh_index))

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item, start, end, edits) for each verified match in a block of texts."""
        for item, start, end in self._suspect_regions(words):
            text_idx = int(np.searchsorted(words.offsets, start, "right") - 1)
            offset = start - int(words.offsets[text_idx])
            pattern = self._words.spelled(*self._words.offsets[item : item + 2])
            for match in find_fuzzy_matches(
                pattern, words.spelled(start, end), int(self._max_edits[item])
            ):
                yield text_idx, self._numbers[
                    item
                ], offset + match.start, offset + match.end, match.edits

    def _suspect_regions(self, words: Words) -> list[list[int]]:
        """Return candidate [item, start, end] word ranges around LSH collisions, merging overlaps for each item."""
        ngram_hits = np.flatnonzero(
            self._grams.passes(rolling_hashes(words.hashes, _NGRAM_SIZE))
        )
        regions: list[list[int]] = []
        for items, lsh_index in self._classes:
            lengths = self._words.counts[items]
            edits = self._max_edits[items]
            width = int((lengths + edits).max())
            # Each edit changes at most _NGRAM_SIZE of an item's n-grams.
            starts = _find_dense_windows(
                ngram_hits,
                width,
                int((lengths - _NGRAM_SIZE + 1 - _NGRAM_SIZE * edits).min()),
                words,
            )
            text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
            for item_idx, start in sorted(
                lsh_index.collisions(
                    words.hashes, starts, np.minimum(starts + width, text_ends)
                )
            ):
                text_idx = np.searchsorted(words.offsets, start, "right") - 1
                region_start, region_end = np.clip(
                    [start - width, start + 2 * width],
                    *words.offsets[text_idx : text_idx + 2],
                ).tolist()
                if (
                    regions
                    and regions[-1][0] == items[item_idx]
                    and region_start < regions[-1][2]
                ):
                    regions[-1][2] = region_end
                else:
                    regions.append([int(items[item_idx]), region_start, region_end])
        return regions


def _find_dense_windows(
    hits: np.ndarray, width: int, min_hits: int, words: Words
) -> np.ndarray:
    """Return the start of each ``width``-word window with at least ``min_hits`` of the sorted positions in ``hits``."""
    if min_hits < 1:
        return np.arange(words.offsets[-1])
    max_starts = hits[: max(len(hits) - min_hits + 1, 0)]
    min_starts = np.maximum(
        hits[min_hits - 1 :] - width + 1, np.append(0, max_starts + 1)[:-1]
    )
    counts = np.maximum(max_starts - min_starts + 1, 0)
    return np.repeat(min_starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
