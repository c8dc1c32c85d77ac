"""Bloom filters for membership tests and duplicate detection on a table of hashes.

Each hash sets three bits in one segment of the filter. For duplicate detection, a bit is marked ``seen`` the first
time it is set and ``repeated`` the second, and only repeated bits are retained. There are no false negatives; at
16 bits per row, the false positive rate is about 1 in 200.

Bits are counted across the cluster, in bitmaps sized for the row count. Only the retained bits are then folded down
to the broadcast size limit, so the duplicate filter's saturation depends on the number of duplicates, not of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from newsflow.llm.batches import binary_to_numpy, to_binary_array
from newsflow.runtime import ship_package

MAX_FILTER_BYTES = 256 << 20

_SEGMENT_BITS = 1 << 20
_BITS_PER_ROW = 16
_NUM_HASHES = 3
_BATCHES_PER_SUMMARY = 100
# Segments that will be folded are widened by up to this factor during counting, to reduce bit collisions.
_MAX_WIDENING_FACTOR = 16
_SEGMENT_SCHEMA = "segment bigint, bits binary"


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column | str], Column]:
    """Build a Bloom filter from a single column of SHA-256 digests and return a UDF that flags possible duplicates.

    Each task pre-aggregates its own rows, and the partial summaries are merged by segment. The filter is broadcast
    and never exceeds ``max_bytes`` (or one 128 KB segment, if larger). Exceeding its capacity only raises the false
    positive rate.
    """
    return _build_filter(hashes, max_bytes, only_repeats=True)


def build_membership_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column | str], Column]:
    """Build a filter like :func:`build_duplicate_filter`, but flag digests that may be present in ``hashes``."""
    return _build_filter(hashes, max_bytes, only_repeats=False)


def _build_filter(
    hashes: DataFrame, max_bytes: int, only_repeats: bool
) -> Callable[[Column | str], Column]:
    ship_package(hashes.sparkSession)
    n_required = max(1, -(-hashes.count() * _BITS_PER_ROW // _SEGMENT_BITS))
    n_segments = max(1, min(n_required, 8 * max_bytes // _SEGMENT_BITS))
    bitmap = np.zeros((n_segments, _SEGMENT_BITS // 8), np.uint8)
    for segment, bits in _build_segment_bits(
        hashes, n_segments, -(-n_required // n_segments), only_repeats
    ).collect():
        bitmap[segment] = np.frombuffer(bits, np.uint8)
    broadcast_bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @arrow_udf("boolean")
    def might_contain(digests: pa.Array) -> pa.Array:
        bits = _bit_positions(digests, n_segments, _SEGMENT_BITS)
        return pa.array(
            (broadcast_bitmap.value[bits >> 3] >> (bits & 7) & 1).all(axis=1)
        )

    return might_contain


def _build_segment_bits(
    hashes: DataFrame, n_segments: int, layers: int, only_repeats: bool
) -> DataFrame:
    """Compute the ``bits`` of each ``segment``, spreading its rows over ``layers`` bitmaps to avoid saturation.

    A partial summary encodes each distinct bit as ``2 * position``, plus 1 if the task already knows that the bit
    belongs in the final filter.
    """
    width = _SEGMENT_BITS * min(layers, _MAX_WIDENING_FACTOR)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_positions = (
            _bit_positions(batch[0], n_segments * layers, width) for batch in batches
        )
        while positions := list(islice(batch_positions, _BATCHES_PER_SUMMARY)):
            bits, counts = np.unique(np.concatenate(positions), return_counts=True)
            layer_ids, starts = np.unique(bits // width, return_index=True)
            encoded = (bits % width * 2 + (counts > 1 if only_repeats else 1)).astype(
                np.uint32
            )
            yield pa.record_batch(
                {
                    "layer": layer_ids,
                    "marks": to_binary_array(encoded, np.append(starts, len(encoded))),
                }
            )

    def merge(
        key: tuple[pa.Scalar, ...], summaries: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, width), bool)
        for batch in summaries:
            for summary in batch["marks"]:
                encoded = np.frombuffer(summary.as_buffer(), np.uint32)
                bits = encoded >> 1
                repeated[bits] |= seen[bits] | (encoded & 1 == 1)
                seen[bits] = True
        bitmap = np.packbits(
            repeated.reshape(-1, _SEGMENT_BITS).any(axis=0), bitorder="little"
        )
        yield pa.record_batch(
            {"segment": [key[0].as_py() % n_segments], "bits": [bitmap.tobytes()]}
        )

    merged = (
        hashes.mapInArrow(summarize, "layer bigint, marks binary")
        .groupBy("layer")
        .applyInArrow(merge, _SEGMENT_SCHEMA)
    )
    return (
        merged.groupBy("segment").applyInArrow(_merge_layers, _SEGMENT_SCHEMA)
        if layers > 1
        else merged
    )


def _bit_positions(digests: pa.Array, n_segments: int, width: int) -> np.ndarray:
    words = (
        np.frombuffer(binary_to_numpy(digests)[0], "<u4")
        .reshape(-1, 8)
        .astype(np.int64)
    )
    return words[:, :1] % n_segments * width + words[:, 1 : 1 + _NUM_HASHES] % width


def _merge_layers(
    key: tuple[pa.Scalar, ...], layers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bitmaps = (
        np.frombuffer(bits.as_buffer(), np.uint8)
        for batch in layers
        for bits in batch["bits"]
    )
    yield pa.record_batch(
        {
            "segment": [key[0].as_py()],
            "bits": [reduce(np.bitwise_or, bitmaps).tobytes()],
        }
    )
