"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose text in ``column`` stays under ``most_bytes``,
    or that hold a single longer text, so that working memory follows the
    slice and not the batch.  In a column of lists, their elements count."""
    if not batch.num_rows:
        return
    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    lengths = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per numpy array, without making Python numbers."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each list starts and ends."""
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]


def packed(values: pa.BinaryArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The same for numbers of one kind packed into a binary column without nulls."""
    bounds = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    numbers = np.frombuffer(values.buffers()[2] or b"", kind, (bounds[-1] - bounds[0]) // kind.itemsize, bounds[0])
    return numbers, (bounds - bounds[0]) // kind.itemsize
