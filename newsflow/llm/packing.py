"""Pack documents into training sequences using shortest-pack-first histogram packing.

The algorithm is from Krell, Kosec, Perez and Fitzgibbon, arXiv:2107.02027. It operates on counts of lengths and
packing patterns rather than individual documents, so the plan's size depends only on the sequence length.

The original algorithm relies on short documents to fill gaps. This variant opens only as many sequences as the token
count requires and splits any piece that fits in none: its head fills the shortest sequence, and its tail is added
back to the histogram.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from newsflow.llm.batches import (
    sizes_to_bounds,
    to_binary_array,
    expand_runs,
    slice_batches,
)
from newsflow.llm.rows import prepare_for_udfs, unwrap_row, text_or_empty, wrap_row
from newsflow.llm.sparse_join import sparse_join
from newsflow.llm.tokenization import Tokenizer
from newsflow.runtime import broadcast_if_small, materialize, materialize_with_metrics

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Pieces are not split to fill gaps smaller than this fraction of a sequence, so it also bounds the padding.
_MIN_GAP = 1 / 64
_PIECES_PER_BUCKET = 100_000
_MIN_BUCKETS = 4096


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens, with ``times`` pieces per ``(length, times)`` part.

    If ``cut`` is nonzero, the rest of each sequence is filled with the head of a piece of that length.
    """

    used: int
    parts: tuple[tuple[int, int], ...]
    count: int
    cut: int = 0

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences with one more piece, which must be no longer than earlier pieces."""
        if self.parts and self.parts[-1][0] == length:
            return PackingPattern(
                self.used + length,
                (*self.parts[:-1], (length, self.parts[-1][1] + 1)),
                count,
            )
        return PackingPattern(self.used + length, (*self.parts, (length, 1)), count)


class _Slot(NamedTuple):
    """An assignment of the pieces with a given ``length`` and rank range to positions in a pattern.

    Each piece contributes ``size`` tokens, starting at offset ``skipped``. The pieces occupy positions from
    ``first_place`` onward, with ``times`` consecutive positions per sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    skipped: int
    size: int
    first_place: int
    times: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` and split those that exceed ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (binary, NumPy dtype ``"<u4"``). Every row is
    tokenized, including duplicates and rows with null ids; a null or empty text yields only ``eos_id``. Other columns
    are dropped, and empty input gives empty output.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, bounds = broadcast_tokenizer.value.encode_texts(batch["text"], eos_id)
            token_counts = np.diff(bounds)
            doc_index, piece_index = expand_runs(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[doc_index] - piece_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_index],
                    "ids": to_binary_array(ids, sizes_to_bounds(lengths)),
                }
            )

    return prepare_for_udfs(
        documents.select(col("doc_id").cast("bigint"), text_or_empty()), "doc_id"
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to ``pieces(doc_id, start, length, ...)``.

    Pieces are ranked within each length, and each rank maps to a slot in the plan. A piece that the plan splits becomes
    several rows, each with its own ``start``, ``length`` and, if the column is present, binary ``ids``. Excluding one
    sequence's worth, padding stays under 1.6% for any length distribution.

    Every row gets its own slots, including duplicates. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and empty input gives empty output. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    token_cols = [name for name in pieces.columns if name == "ids"]
    wrapped = wrap_row(pieces, "doc_id", "start", "length", *token_cols)
    wrapped = materialize(wrapped.withColumn("row", col("row").dropFields("ids")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}."
        )
    slots = _allocate_slots(
        shortest_pack_first(histogram, capacity), histogram, capacity
    )
    fragment = (
        col("row")
        .withField("start", expr("start + skipped"))
        .withField("length", col("size"))
    )
    if token_cols:
        fragment = fragment.withField(
            "ids", expr("substring(ids, 4 * skipped + 1, 4 * size)")
        )
    packed = (
        _join_candidate_slots(_assign_buckets(wrapped, histogram), slots)
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumns(
            {"row": fragment, "place": expr("first_place + rank - first_rank")}
        )
        .selectExpr(
            "row",
            "first_sequence + place DIV times AS sequence_id",
            "first_offset + place % times * size AS offset",
        )
    )
    return unwrap_row(packed, "sequence_id", "offset")


def plan_sequences(
    documents: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`pack_pieces`, returning the checksum ``ids_crc32`` instead of ``ids``.

    Token ids are not materialized or shuffled, except for documents that the plan splits, which are tokenized again.
    """

    def split_with_checksums(df: DataFrame) -> DataFrame:
        pieces = split_into_pieces(df, tokenizer, eos_id, capacity)
        return pieces.selectExpr(
            "*", "struct(doc_id, start, length, crc32(ids) AS checksum) AS whole"
        )

    packed = pack_pieces(split_with_checksums(documents).drop("ids"), capacity)
    packed, [fragment_count] = materialize_with_metrics(
        packed, "count_if(length < whole.length)"
    )
    plan = packed.filter("length = whole.length").selectExpr(
        "*", "whole.checksum AS ids_crc32"
    )
    if fragment_count:
        fragments = packed.filter("length < whole.length")
        join_key = "struct(bigint(doc_id) AS doc_id) AS owner"
        texts = documents.selectExpr("doc_id", "text", join_key)
        encoded = split_with_checksums(
            sparse_join(
                texts, fragments.selectExpr(join_key).distinct(), "owner", "inner"
            )
        )
        with_ids = fragments.join(
            encoded.select("whole", "ids").dropDuplicates(["whole"]), "whole"
        )
        fragment_ids = "substring(ids, 4 * (start - whole.start) + 1, 4 * length)"
        plan = plan.unionByName(
            with_ids.selectExpr("* EXCEPT (ids)", f"crc32({fragment_ids}) AS ids_crc32")
        )
    return plan.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``.

    Token ids are padded to ``capacity`` unless their count is a power of two. ``packed`` is the output of
    :func:`pack_pieces`. Null document ids are kept in the list, other columns are dropped, and empty input gives empty
    output.
    """
    pieces = expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    pad_length = f"int(if(bit_count(used) = 1, 0, {capacity:d} - used))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, expr("sum(length) AS used"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"concat(aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)), {padding}) AS ids",
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest sequences, and return the patterns fullest first.

    Each step exhausts a length or a pattern, and each length splits at most one pattern, so the number of patterns
    is at most a small multiple of ``capacity``.
    """
    pending = Counter(histogram)
    remaining_tokens = sum(length * count for length, count in histogram.items())
    open_patterns = []
    closed_patterns = []
    unopened = 0
    for length in range(max(pending, default=0), 0, -1):
        while pending[length]:
            gap = capacity - open_patterns[0].used if open_patterns else 0
            if gap < length and (unopened or gap < _MIN_GAP * capacity):
                unopened = unopened or -(-remaining_tokens // capacity)
                # Open only as many sequences as this length needs, since equal-length pieces can share a sequence.
                opened = min(unopened, -(-pending[length] // (capacity // length)))
                heapq.heappush(open_patterns, PackingPattern(0, (), opened))
                unopened -= opened
            shortest = heapq.heappop(open_patterns)
            assigned = min(shortest.count, pending[length])
            size = min(length, capacity - shortest.used)
            if assigned < shortest.count:
                heapq.heappush(
                    open_patterns, shortest._replace(count=shortest.count - assigned)
                )
            if size == length:
                heapq.heappush(open_patterns, shortest.extended(length, assigned))
            else:
                closed_patterns.append(shortest._replace(count=assigned, cut=length))
                pending[length - size] += assigned
            pending[length] -= assigned
            remaining_tokens -= assigned * size
    return sorted(closed_patterns, reverse=True) + sorted(open_patterns, reverse=True)


def _allocate_slots(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> pa.Table:
    """Assign each length's rank ranges, including split tails of that length, to its positions in the patterns."""
    demand, sequence = defaultdict(list), 0
    for pattern in patterns:
        offset = 0
        for length, times in (*pattern.parts, *[(pattern.cut, 1)] * bool(pattern.cut)):
            demand[length].append(
                (
                    pattern.count * times,
                    min(length, capacity - offset),
                    (times, sequence, offset),
                )
            )
            offset += length * times
        sequence += pattern.count

    slots = []
    supply = defaultdict(
        list, {length: [(length, 0, count, 0)] for length, count in histogram.items()}
    )
    for length in sorted(demand, reverse=True):
        for required, size, placement in demand[length]:
            filled = 0
            while filled < required:
                original_length, first_rank, end_rank, skipped = supply[length].pop()
                split_rank = min(end_rank, first_rank + required - filled)
                slots.append(
                    _Slot(
                        original_length,
                        first_rank,
                        split_rank,
                        skipped,
                        size,
                        filled,
                        *placement,
                    )
                )
                filled += split_rank - first_rank
                if split_rank < end_rank:
                    supply[length].append(
                        (original_length, split_rank, end_rank, skipped)
                    )
                if size < length:
                    supply[length - size].append(
                        (original_length, first_rank, split_rank, skipped + size)
                    )
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_Slot._fields)).T), _Slot._fields
    )


def _assign_buckets(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a hash ``bucket``, scaling the bucket count with each length's frequency to avoid task skew."""
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_size = np.clip(counts.sum() // _MIN_BUCKETS, 1, _PIECES_PER_BUCKET)
    lookup = pieces.sparkSession.createDataFrame(
        pa.table({"length": lengths, "buckets": -(-counts // bucket_size)})
    )
    with_bucket_counts = pieces.join(broadcast_if_small(lookup, len(lengths)), "length")
    return with_bucket_counts.selectExpr(
        "* EXCEPT (buckets)", "pmod(xxhash64(doc_id, start), buckets) AS bucket"
    )


def _join_candidate_slots(pieces: DataFrame, slots: pa.Table) -> DataFrame:
    """Add each piece's 0-based ``rank`` within its length, and join the slots that overlap its bucket's rank range.

    A short length can have slots in thousands of patterns, but a bucket's rank range overlaps only a few.
    """
    plan = broadcast_if_small(
        pieces.sparkSession.createDataFrame(slots), slots.num_rows
    )
    candidates = (
        pieces.groupBy("length", "bucket")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS earlier",
        )
        .join(plan, "length")
        .filter("first_rank < earlier + count AND end_rank > earlier")
    )
    pos = "row_number() OVER (PARTITION BY length, bucket ORDER BY doc_id, start) - 1 AS place"
    return (
        pieces.selectExpr("*", pos)
        .join(candidates, ["length", "bucket"])
        .selectExpr("*", "earlier + place AS rank")
    )
