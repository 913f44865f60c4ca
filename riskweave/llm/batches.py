"""Helpers for splitting Arrow batches into chunks that NumPy can process in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield consecutive (start index, texts) blocks of about ``BLOCK_BYTES``, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    for start, end in iter_run_bounds((np.cumsum(lengths) - lengths) // BLOCK_BYTES):
        yield start, texts[start:end].to_pylist()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, exclusive end) indices of each run of equal values."""
    starts = find_run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key_col`` so that no key spans two tables."""
    buffered: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and keys[-1] != current_key):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        current_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
