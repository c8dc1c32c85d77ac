"""Helpers for processing a task's texts as arrays, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsflow import workers

_SLICE_BYTES = 2 << 20
_MEMO_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120


def slice_by_bytes(
    sizes: np.ndarray, chunk_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` each, given the item ``sizes`` in bytes."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)) + 1
    )
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    workers.reduce_task_overhead()


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, a few megabytes each, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "")
    return (
        texts[chunk] for chunk in slice_by_bytes(pc.binary_length(texts).to_numpy())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches``, in order, into chunks with about ``chunk_bytes`` of ``text``, which must be non-null."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        )
    )


def binary_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to ``(data, bounds)``; value ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column whose value ``i`` holds the bytes of ``items[bounds[i]:bounds[i + 1]]``."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_uint32(values: pa.Array, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column of ``"<u4"`` integers into ``(items, bounds)``, with ``width`` integers per item."""
    data, bounds = binary_to_numpy(values)
    numbers = data.view("<u4")
    return numbers.reshape(-1, width) if width > 1 else numbers, bounds // (
        width * numbers.itemsize
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given ``sizes``, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and position within that run, both zero-based."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_bounds(sizes)[run_idx]


class MemoizedFunction:
    """Apply an expensive function once per distinct value of a binary column, caching results up to a memory budget."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute, self._room = compute, _MEMO_BYTES
        self._rows: dict[bytes, int] = {}
        self._results: list[pa.Array] = []

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(values)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        result_idx = np.fromiter(
            map(self._rows.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = np.flatnonzero(result_idx < 0)
        result_idx[misses] = len(self._rows) + np.arange(len(misses))
        results = pa.concat_arrays(
            [*self._results, self._compute(uncached := encoded.dictionary.take(misses))]
        )
        if self._room > 0:
            self._room -= uncached.nbytes + _BYTES_PER_ENTRY * len(misses)
            self._rows.update(zip(distinct[misses], result_idx[misses].tolist()))
            self._results = [results]
        return results.take(result_idx).take(encoded.indices)
