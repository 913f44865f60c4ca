"""Exact substring deduplication of a corpus using a distributed suffix sort.

1. Split texts into anchored segments (see ``anchoring``). Equal windows share an anchor, so the anchor hash
   identifies a suffix array bucket that can be sorted independently. Only hashes are shuffled at this stage.
2. Count and deduplicate identical segments. Fetch the bytes for one copy of each segment whose bucket contains
   more than one distinct segment.
3. Split oversized buckets using longer substrings around the anchor until they are within the size limit.
4. Sort each bucket's suffixes at the anchor, forwards and backwards (see ``suffix_sort``). A window is a duplicate
   if and only if another segment matches far enough in both directions.
5. Join the repeated extents back to every copy and remove them from the texts.

Repeated word sequences are detected with the same steps, after replacing each word with its hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.anchoring import SEGMENT_SCHEMA, cut_pieces
from riskweave.llm.batches import (
    lengths_to_offsets,
    iter_run_bounds,
    iter_text_blocks,
    rebatch_by_key,
)
from riskweave.llm.expressions import let, make_span
from riskweave.llm.frames import (
    Materializer,
    broadcast_if_small,
    text_as_binary,
    content_digest,
    keyed_schema,
    row_key,
    materialize,
    join_lookup,
    working_tables,
)
from riskweave.llm.suffix_sort import sort_suffixes
from riskweave.llm.words import WHITESPACE_TABLE, Words
from riskweave.runtime import ship_package

_SPLIT_WAYS = 8
_SORT_BYTES = 1 << 21
_WORD_BYTES = 8


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged spans as start and end byte offsets) and ``kept``, the
    remaining UTF-8 bytes. ``kept`` is binary because a span boundary may fall inside a character. All occurrences
    are removed, including overlapping ones, and matches never cross documents. ``max_bucket`` limits the number of
    segments sorted together and does not affect the result.

    A long passage of short words can be shorter than ``min_bytes``. If ``min_words`` is set, ``repeated_passages``
    lists the repeated sequences of at least that many words, ignoring whitespace differences (merged spans as start
    and end word offsets). Words are compared by 64-bit hash. This does not affect which bytes are removed.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Long texts are not truncated.
    Duplicate rows match each other, so each is returned with its text fully removed. Null and duplicate ids are
    allowed, empty input returns no rows, and other columns pass through unless a result column replaces them.
    """
    if min_bytes < 1 or max_bucket < 1:
        raise ValueError("min_bytes and max_bucket must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    ship_package(docs.sparkSession)
    key = row_key(id_col, text_col)
    text = text_as_binary(text_col)
    texts = docs.select(key.alias("key"), text.alias("text"))
    repeats = _find_repeated_runs(texts, min_bytes, max_bucket)
    if min_words:
        hashed = texts.mapInArrow(_hash_words, keyed_schema(texts, "text binary"))
        passages = _find_repeated_runs(
            hashed, min_words, max_bucket, _WORD_BYTES
        ).withColumnRenamed("spans", "passages")
        repeats = materialize(repeats.join(passages, "key", "full"), "repeats")

    def build_result(match: Column) -> Column:
        result = _remove_spans(text, match["spans"])
        return (
            result.withField(
                "repeated_passages", F.coalesce(match["passages"], F.array())
            )
            if min_words
            else result
        )

    return join_lookup(docs, key, broadcast_if_small(repeats), build_result)


def _find_repeated_runs(
    texts: DataFrame, min_units: int, max_bucket: int, unit: int = 1
) -> DataFrame:
    """Return (key, spans) with the merged spans of repeats of at least ``min_units``, in units of ``unit`` bytes."""
    with working_tables(texts.sparkSession, "suffixes") as store:
        spans = _find_covered_spans(texts, min_units * unit, max_bucket, store)
        # Trim to unit boundaries, since a match may extend a few bytes into the adjacent units.
        aligned = spans.selectExpr(
            "key",
            f"(start + {unit - 1}) DIV {unit} AS start",
            f"`end` DIV {unit} AS `end`",
        )
        return materialize(_merge_spans(aligned.where("start < `end`")), "repeats")


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, texts in iter_text_blocks(batch["text"]):
            words = Words(texts, WHITESPACE_TABLE)
            hashed = [
                hashes.tobytes()
                for hashes in np.split(words.hashes, words.offsets[1:-1])
            ]
            yield pa.record_batch(
                {"key": batch["key"].slice(first_row, len(texts)), "text": hashed}
            )


def _find_covered_spans(
    texts: DataFrame, window: int, max_bucket: int, store: Materializer
) -> DataFrame:
    """Return (key, start, end) spans that together cover exactly the repeated windows. Spans may overlap."""
    segments = store(
        texts.mapInArrow(
            partial(cut_pieces, window=window), keyed_schema(texts, SEGMENT_SCHEMA)
        )
    )
    content_hash = F.xxhash64("digest")
    bucket_stats = segments.groupBy("bucket").agg(
        F.sum("copies").alias("pieces"),
        (F.min(content_hash) != F.max(content_hash)).alias("varied"),
    )
    segments = store(
        segments.join(store(bucket_stats.where("pieces > 1").drop("pieces")), "bucket")
    )

    location = F.struct("key", "start", "length", "anchor", "bucket", "varied")
    distinct = segments.groupBy("digest").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    distinct = store(distinct.select("digest", "copies", "place.*"))
    candidates = texts.join(distinct.where("varied"), "key").select(
        "digest",
        F.lit(0).alias("shift"),
        "bucket",
        "anchor",
        F.col("text")
        .substr(F.col("start").cast("int") + 1, F.col("length"))
        .alias("bytes"),
    )
    matched = _find_matched_extents(
        _split_oversized_buckets(store(candidates), window, max_bucket, store),
        window,
        store,
    )
    duplicates = distinct.where("copies > 1").select(
        "digest", F.lit(0).alias("low"), F.col("length").alias("high")
    )
    extents = (
        matched.unionByName(duplicates)
        .groupBy("digest")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return segments.join(store(extents), "digest").select(
        "key",
        (F.col("start") + F.col("low")).alias("start"),
        (F.col("reach") - F.col("length") + F.col("high")).alias("end"),
    )


def _split_oversized_buckets(
    parts: DataFrame, window: int, max_bucket: int, store: Materializer
) -> DataFrame:
    """Split parts until each bucket has at most ``max_bucket`` distinct parts or is down to a single window."""
    completed = []
    width = window
    while width > 1:
        bucket_sizes = parts.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("bytes")).alias("size")
        )
        oversized = store(
            bucket_sizes.where(F.col("size") > max_bucket).select("bucket")
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        completed.append(parts.join(oversized, "bucket", "left_anti"))
        width = math.ceil(width / _SPLIT_WAYS)
        parts = store(
            _split_by_anchor_offset(
                parts.join(oversized, "bucket", "left_semi"), window, width
            )
        )
    return reduce(DataFrame.unionByName, completed, parts)


def _split_by_anchor_offset(parts: DataFrame, window: int, width: int) -> DataFrame:
    """Split parts by the offset from each window's start to the anchor, in bands of ``width`` bytes.

    All windows in a band share ``window - width + 1`` bytes around the anchor, which determine the new bucket key.
    """
    anchor = F.col("anchor")
    content = F.col("bytes")
    band = F.col("band")
    last_window = F.length(content) - window
    bands = F.sequence(
        ((anchor - last_window) / width).cast("int"), (anchor / width).cast("int")
    )
    shared_start = anchor - band * width
    first_start = F.greatest(shared_start - width + 1, F.lit(0))
    last_start = F.least(shared_start, last_window)
    return parts.withColumn("band", F.explode(bands)).select(
        "digest",
        (F.col("shift") + first_start).alias("shift"),
        F.xxhash64(
            "bucket", band, content.substr(shared_start + 1, F.lit(window - width + 1))
        ).alias("bucket"),
        (anchor - first_start).alias("anchor"),
        content.substr(first_start + 1, last_start - first_start + window).alias(
            "bytes"
        ),
    )


def _find_matched_extents(
    parts: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return (digest, low, high), the segment byte ranges covered by windows shared with another part in the bucket."""
    part_digest = content_digest(F.col("bytes")).alias("part")
    extents = (
        parts.groupBy("bucket", "anchor", "bytes")
        .count()
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("*", part_digest)
        .mapInArrow(
            partial(_sort_buckets, window=window), "part binary, low long, high long"
        )
    )
    return (
        parts.select("digest", "shift", part_digest)
        .join(store(extents), "part")
        .select(
            "digest",
            *(
                (F.col("shift") + F.col(bound)).alias(bound)
                for bound in ("low", "high")
            ),
        )
    )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket"):
        buckets = table["bucket"].to_numpy()
        for start, end in iter_run_bounds(
            np.searchsorted(buckets, buckets) * 2 * window // _SORT_BYTES
        ):
            parts = table[start:end]
            low, high = _find_repeated_extents(parts, window)
            yield from pa.table(
                {"part": parts["part"], "low": low, "high": high}
            ).filter(low < high).to_batches()


def _find_repeated_extents(
    parts: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each part's first repeated window and the end of its last.

    Both windows contain the anchor, so they overlap and form one contiguous range.
    """
    contents = parts["bytes"].to_pylist()
    text = b"".join(contents)
    offsets = lengths_to_offsets([len(content) for content in contents])
    buckets = parts["bucket"].to_numpy()
    anchors = parts["anchor"].to_numpy()
    lengths = np.diff(offsets)
    forward = sort_suffixes(text, offsets[:-1] + anchors, lengths - anchors, buckets)
    backward = sort_suffixes(
        text[::-1], len(text) - offsets[:-1] - anchors, anchors, buckets
    )

    forward_lcp = forward.longest_matches()
    backward_lcp = backward.longest_matches()
    low, high = lengths.copy(), np.zeros_like(lengths)
    for offset in range(window - forward_lcp.max(), backward_lcp.max() + 1):
        candidates = np.flatnonzero(
            (backward_lcp >= offset) & (forward_lcp >= window - offset)
        )
        if len(candidates) > 1:
            classes = forward.classes(window - offset, candidates) * (
                len(contents) + 1
            ) + backward.classes(offset, candidates)
            _, class_indices, class_sizes = np.unique(
                classes, return_inverse=True, return_counts=True
            )
            repeated = candidates[class_sizes[class_indices] > 1]
            low[repeated] = anchors[repeated] - offset
            high[repeated] = np.maximum(high[repeated], low[repeated] + window)
    is_duplicate = parts["count"].to_numpy() > 1
    return np.where(is_duplicate, 0, low), np.where(is_duplicate, lengths, high)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(make_span(F.min("start"), F.max("end")).alias("span"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    spans = F.coalesce(spans, F.array())
    starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
    ends = F.concat(spans["start"].cast("array<int>"), F.array(F.length(text)))
    retained = let(
        text,
        lambda data: F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        ),
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return F.struct(
        F.length(text).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        spans.alias("removed_spans"),
        F.concat_ws("", retained).cast("binary").alias("kept"),
    )
