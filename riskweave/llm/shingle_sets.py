"""Word shingle sets, sorted by ascending document frequency.

Texts are hash-partitioned into blocks. Each block counts its shingles locally and sends packed four-byte
fingerprints to aggregation buckets, which return a one-byte frequency per fingerprint. These requests carry no
document ids, so even a shingle present in every document costs only one entry per block. Fingerprint collisions
can only overestimate a shingle's frequency, and do so consistently across blocks.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import (
    list_array,
    lengths_to_offsets,
    find_run_starts,
    iter_text_blocks,
)
from riskweave.llm.words import WHITESPACE_LOWER_TABLE, Words, rolling_hashes

# Frequencies are quantised to ceil(_LEVELS_PER_DOUBLING * log2(frequency)), so level 0 means a single document.
_LEVELS_PER_DOUBLING = 4
_FINGERPRINT_BITS = np.uint64(32)


def build_ordered_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build shingle sets (node, size, shared, scan_cost) from materialised (node, n_bytes, text) rows.

    ``shared`` lists the hashes of shingles that also occur in another text, rarest first; only these can contribute
    to an intersection. It is empty if there are too few to reach ``threshold``. ``scan_cost`` is the total length of
    the posting lists for the set's prefix.
    """
    n_blocks = math.ceil((texts.agg(F.sum("n_bytes")).first()[0] or 1) / block_bytes)
    bucket_bits = n_blocks.bit_length()

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, shingle_words, bucket_bits)

    def order_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _order_shingles_by_frequency(
            block, responses, shingle_words, bucket_bits, threshold
        )

    blocks = (
        texts.select(_assign_block(n_blocks), "node", "text")
        .repartition("block")
        .groupBy("block")
    )
    responses = (
        blocks.applyInArrow(
            build_requests,
            "block long, bucket long, fingerprints binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _build_frequency_responses, "block long, bucket long, levels binary"
        )
    )
    schema = "node long, size long, shared array<long>, scan_cost double"
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        order_shingles, schema
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(n_blocks)).alias("block")


def _hash_shingles(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``size`` words is one shingle."""
    sets = []
    for _, block in iter_text_blocks(texts):
        words = Words(block, WHITESPACE_LOWER_TABLE)
        for i, hashes in enumerate(
            np.split(words.ngrams(size)[1], words.ngram_offsets(size)[1:-1])
        ):
            if 0 < words.counts[i] < size:
                hashes = rolling_hashes(
                    words.hashes[words.offsets[i] : words.offsets[i + 1]],
                    words.counts[i],
                )
            hashes.sort()
            sets.append(hashes[find_run_starts(hashes)])
    return sets


def _compute_shingle_slots(sets: list[np.ndarray], bucket_bits: int) -> np.ndarray:
    """Return the leading bits of each shingle hash, which encode its bucket and fingerprint."""
    return np.concatenate(sets) >> (np.uint64(64 - bucket_bits) - _FINGERPRINT_BITS)


def _build_frequency_requests(
    block: pa.Table, shingle_words: int, bucket_bits: int
) -> pa.Table:
    slots = np.sort(
        _compute_shingle_slots(
            _hash_shingles(block["text"], shingle_words), bucket_bits
        )
    )
    run_starts = find_run_starts(slots)
    counts = np.minimum(np.diff(run_starts, append=len(slots)), 0xFFFF).astype(
        np.uint16
    )
    buckets = (slots[run_starts] >> _FINGERPRINT_BITS).view(np.int64)
    fingerprints = slots[run_starts].astype(np.uint32)
    bucket_starts = find_run_starts(buckets)
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block["block"][0].as_py()),
            "bucket": buckets[bucket_starts],
            "fingerprints": _pack_arrays(fingerprints, bucket_starts),
            "counts": _pack_arrays(counts, bucket_starts),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    fingerprints, starts = _unpack_arrays(questions["fingerprints"], np.uint32)
    _, inverse = np.unique(fingerprints, return_inverse=True)
    doc_frequencies = np.bincount(
        inverse, _unpack_arrays(questions["counts"], np.uint16)[0]
    )
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(doc_frequencies)).astype(np.uint8)
    return questions.select(["block", "bucket"]).append_column(
        "levels", _pack_arrays(levels[inverse], starts)
    )


def _order_shingles_by_frequency(
    block: pa.Table,
    responses: pa.Table,
    shingle_words: int,
    bucket_bits: int,
    threshold: Fraction,
) -> pa.Table:
    sets = _hash_shingles(block["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse = np.unique(
        _compute_shingle_slots(sets, bucket_bits), return_inverse=True
    )
    all_levels = _unpack_arrays(responses.sort_by("bucket")["levels"], np.uint8)[0][
        inverse
    ]

    shared, costs = [], []
    for shingles, levels in zip(sets, np.split(all_levels, np.cumsum(sizes)[:-1])):
        n_shared = np.count_nonzero(levels)
        prefix_length = n_shared - math.ceil(threshold * len(shingles)) + 1
        order = (
            np.argsort(levels, kind="stable")[len(levels) - n_shared :]
            if prefix_length > 0
            else np.zeros(0, int)
        )
        shared.append(shingles[order].view(np.int64))
        costs.append(
            np.exp2(levels[order[:prefix_length]] / _LEVELS_PER_DOUBLING).sum()
        )
    shared_array = list_array(
        np.concatenate(shared),
        lengths_to_offsets([len(shingles) for shingles in shared]),
    )
    return pa.table(
        {
            "node": block["node"],
            "size": sizes,
            "shared": shared_array,
            "scan_cost": costs,
        }
    )


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [segment.tobytes() for segment in np.split(values, starts)[1:]], pa.binary()
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    buffers = packed.to_pylist()
    starts = (
        lengths_to_offsets([len(buffer) for buffer in buffers])[:-1]
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), starts
