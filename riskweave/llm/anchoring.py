"""Split texts into overlapping segments so that identical byte windows fall into segments with identical anchors.

A window's anchor is its minimizer: the quarter-length substring with the smallest hash, leftmost on ties. It depends
only on the window's content. Consecutive windows usually share an anchor, and those that do form one segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from riskweave.llm.batches import lengths_to_offsets, find_run_starts, iter_text_blocks
from riskweave.llm.suffix_sort import HASH_BASE, compute_powers, compute_prefix_hashes

SEGMENT_SCHEMA = "start long, length int, anchor int, bucket long, digest binary, copies long, reach long"
_WINDOWS_PER_STEP = 1 << 16


def cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split (key, text) rows into segment rows with the key and the ``SEGMENT_SCHEMA`` columns.

    ``anchor`` is an offset from the segment's ``start``, and ``bucket`` is the anchor's hash. Runs of identical
    segments, common in periodic text, collapse into one row: ``copies`` is the run length and ``reach`` its end offset.
    """
    step_bytes = _WINDOWS_PER_STEP + window - 1
    powers = compute_powers(HASH_BASE, step_bytes + 1)[1:]
    inverse_powers = compute_powers(pow(HASH_BASE, -1, 1 << 64), step_bytes)
    for batch in batches:
        for first_row, texts in iter_text_blocks(batch["text"]):
            data, offsets = memoryview(b"".join(texts)), lengths_to_offsets(
                [len(text) for text in texts]
            )
            anchor_runs = [
                _find_anchor_runs(
                    data[start : start + step_bytes],
                    start,
                    offsets,
                    window,
                    powers,
                    inverse_powers,
                )
                for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP)
            ]
            if anchor_runs:
                row_indices, columns = _build_segment_columns(
                    data, offsets, *map(np.concatenate, zip(*anchor_runs))
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(first_row + row_indices), **columns}
                )


def _find_anchor_runs(
    data: memoryview,
    base_offset: int,
    offsets: np.ndarray,
    window: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor position and anchor hash of each segment in the block slice at ``base_offset``."""
    anchor_size = max(window // 4, 1)
    prefix_hashes = compute_prefix_hashes(data, powers)
    hashes = (
        prefix_hashes[anchor_size:] - prefix_hashes[:-anchor_size]
    ) * inverse_powers[: len(data) - anchor_size + 1]
    position_mask = np.uint64(0xFFFFFFFF)
    sort_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (
        _sliding_minimum(sort_keys, window - anchor_size + 1) & position_mask
    ).view(np.int64)
    for boundary in (
        offsets[(offsets > base_offset) & (offsets < base_offset + len(data))]
        - base_offset
    ).tolist():
        anchors[max(boundary - window + 1, 0) : boundary] = -1
    starts = find_run_starts(anchors)
    ends = np.append(starts[1:], len(anchors)) + window - 1
    within_one_text = anchors[starts] >= 0
    starts = starts[within_one_text]
    ends = ends[within_one_text]
    return (
        starts + base_offset,
        ends + base_offset,
        anchors[starts] + base_offset,
        hashes[anchors[starts]].view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_segment_columns(
    data: memoryview,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Collapse runs of identical segments and return their source row indices and output columns."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    segments = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    digests = np.array(
        [hashlib.sha256(segment).digest()[:16] for segment in segments], object
    )
    run_starts = np.union1d(find_run_starts(digests), find_run_starts(row_indices))
    run_lengths = np.diff(run_starts, append=len(starts))
    text_starts = offsets[row_indices[run_starts]]
    return row_indices[run_starts], {
        "start": starts[run_starts] - text_starts,
        "length": (ends - starts)[run_starts].astype(np.int32),
        "anchor": (anchors - starts)[run_starts].astype(np.int32),
        "bucket": buckets[run_starts],
        "digest": pa.array(digests[run_starts], pa.binary()),
        "copies": run_lengths,
        "reach": ends[run_starts + run_lengths - 1] - text_starts,
    }
