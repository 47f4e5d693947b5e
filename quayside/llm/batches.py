"""Helpers for processing a task's Arrow batches as flat arrays, in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_binary_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather arbitrary slices of ``data`` into a binary array."""
    return binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def split_batch(
    batch: pa.RecordBatch, starts: np.ndarray, chunk_ids: np.ndarray
) -> list[pa.RecordBatch]:
    """Split a batch at the row indices in ``starts`` where ``chunk_ids`` changes value."""
    boundaries = starts[np.flatnonzero(np.diff(chunk_ids, prepend=-1))].tolist()
    return [
        batch.slice(start, end - start)
        for start, end in pairwise([*boundaries, len(batch)])
    ]


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``target_bytes`` of ``text``, exceeding it by less than the last row."""
    for batch in filter(len, batches):
        _, offsets = get_bytes_and_offsets(batch["text"])
        yield from split_batch(
            batch, np.arange(len(batch)), offsets[:-1] // target_bytes
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups and their start indices. Input must be sorted by ``keys``."""
    buffered = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, input_batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts[:-1]
        buffered = [batch.slice(starts[-1])]
    for batch in buffered:
        yield batch, np.zeros(1, np.int64)
