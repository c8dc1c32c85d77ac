"""Detect benchmark contamination in training documents using a broadcast hash set of the benchmark's word n-grams.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A window (n-gram) is a
fixed number of consecutive words from one benchmark item. A shorter item forms one window, unless it has no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from newsflow.arrays import to_list_array
from newsflow.llm.batches import expand_runs, slice_by_bytes, slice_texts
from newsflow.llm.rows import (
    document_key,
    prepare_for_udfs,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from newsflow.llm.sparse_join import sparse_join
from newsflow.llm.words import ALPHANUMERIC, Words
from newsflow.runtime import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN_FIELDS = ("first_word", "n_words", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_PREFILTER_BITS = 22
_BYTES_PER_ENTRY = 24


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings: ``window_words`` is the n-gram size, and ``set_bytes`` the approximate limit per broadcast."""

    window_words: int = 10
    set_bytes: int = 64 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to ``documents(doc_id, text, ...)``.

    A word is a hit if it is part of a match with a window of ``benchmark(item_id, text)``. Every hash match is
    verified against the actual words. ``spans`` holds the contiguous ranges of hits, as zero-based word and UTF-8
    byte offsets. ``item_ids`` holds the distinct non-null ids of the matched items, sorted as strings.

    A benchmark too large for one broadcast set needs one scan of the documents per set, with the same result. Texts
    are scanned in full, and a null text has no words. Every row is checked, including duplicates. Existing columns
    with the four output names are replaced. An empty benchmark matches nothing, and empty input gives empty output.
    """
    return unwrap_row(
        _match_benchmark(documents, benchmark, config),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns regardless of their names."""
    return unwrap_row(
        _match_benchmark(documents, benchmark, config).filter("n_hit = 0")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return all documents with the matched spans removed from ``text``. Null texts and other columns are unchanged."""
    clean_segments = (
        "zip_with(array_prepend(spans.end_byte, 0L), array_append(spans.first_byte, bigint(octet_length(row.text))),"
        " (first, end) -> string(substring(binary(row.text), int(first + 1), int(end - first))))"
    )
    clean_text = f"if(n_hit = 0, row.text, array_join({clean_segments}, '')) AS text"
    return unwrap_row(
        _match_benchmark(documents, benchmark, config).selectExpr("row", clean_text),
        "text",
    )


class WindowSet:
    """An index of benchmark windows sorted by hash, with the ids of the items that contain each window."""

    def __init__(self, entries: pa.Table):
        hashes, self.sizes = [], set()
        for batch in slice_texts(entries["window"].combine_chunks()):
            words = Words.of(batch, ALPHANUMERIC)
            word_counts = np.diff(words.bounds)
            batch_hashes = np.empty(len(batch), np.uint64)
            self.sizes |= set(np.unique(word_counts).tolist())
            for size, window_hashes in words.windows(self.sizes):
                batch_hashes[word_counts == size] = window_hashes[
                    words.bounds[:-1][word_counts == size]
                ]
            hashes.append(batch_hashes)
        order = np.argsort(hashes := np.concatenate(hashes))
        self.hashes = hashes[order]
        self.windows = entries["window"].take(order).combine_chunks().cast(pa.binary())
        self.item_ids = entries["item_ids"].take(order).combine_chunks()
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def occurrences(self, words: Words) -> np.ndarray:
        """Return the verified matches as a ``(3, n)`` array of start word index, word count and window index."""
        matches = [np.empty((3, 0), np.int64)]
        for size, hashes in words.windows(self.sizes):
            starts = np.flatnonzero(
                self.sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            starts = starts[
                starts + size
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            candidate_idx, offsets = expand_runs(high - low)
            starts, window_idx = starts[candidate_idx], low[candidate_idx] + offsets
            phrases = pa.array(
                [words.phrase(start, size) for start in starts.tolist()], pa.binary()
            )
            is_match = pc.equal(phrases, self.windows.take(window_idx)).to_numpy(
                zero_copy_only=False
            )
            matches.append(
                np.array([starts, np.full(len(starts), size), window_idx])[:, is_match]
            )
        return np.concatenate(matches, axis=1)


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    rows = wrap_row(
        prepare_for_udfs(documents, "doc_id"), text_or_empty(), document_key()
    )
    window_sets = _iter_window_sets(benchmark, config)
    scanned = _scan_window_set(
        rows.selectExpr(
            "*", f"cast(NULL AS {_SPANS_TYPE}) AS spans", "NULL AS item_ids"
        ),
        next(window_sets),
    )
    for window_set in window_sets:
        prior_hits = (
            scanned.filter("n_hit > 0")
            .select("document", "spans", "item_ids")
            .distinct()
        )
        scanned = _scan_window_set(
            sparse_join(rows, prior_hits, "document", "left"), window_set
        )
    return scanned


def _iter_window_sets(benchmark: DataFrame, config: MatchConfig) -> Iterator[WindowSet]:
    size = config.window_words
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    starts_expr = f"sequence(1, greatest(size(words) - {size:d} + 1, 1))"
    windows_expr = f"transform({starts_expr}, start -> array_join(slice(words, start, {size:d}), ' '))"
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        "size(words) > 0"
    )
    entries = materialize(
        items.selectExpr("item_id", f"explode({windows_expr}) AS window").distinct()
    )
    total_bytes = entries.selectExpr(
        f"sum(octet_length(concat_ws('', window, item_id)) + {_BYTES_PER_ENTRY})"
    ).first()[0]
    num_shards = -(-(total_bytes or 1) // config.set_bytes)
    for shard_id in range(num_shards):
        shard = entries.filter(
            f"pmod(xxhash64(window, item_id), {num_shards}) = {shard_id}"
        )
        yield WindowSet(
            shard.groupBy("window")
            .agg(expr("collect_list(item_id) AS item_ids"))
            .toArrow()
        )


def _scan_window_set(rows: DataFrame, window_set: WindowSet) -> DataFrame:
    """Merge the hits from one window set into the ``spans`` and ``item_ids`` found by previous sets."""
    broadcast_set = rows.sparkSession.sparkContext.broadcast(window_set)

    @arrow_udf(
        f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
    )
    def scan_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = slice_by_bytes(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays(
            [
                _find_hits(texts[batch], spans[batch], broadcast_set.value)
                for batch in batches
            ]
        )

    return rows.withColumn("hits", scan_texts("text", "spans")).selectExpr(
        "row",
        "document",
        "hits.n_words",
        "hits.n_hit",
        "sort_array(array_union(coalesce(item_ids, array()), hits.item_ids)) AS item_ids",
        "hits.spans",
    )


def _find_hits(
    texts: pa.Array, prior_spans: pa.Array, window_set: WindowSet
) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    starts, sizes, window_idx = window_set.occurrences(words)
    text_window_keys = np.unique(
        (np.searchsorted(words.bounds, starts, "right") - 1) << 32 | window_idx
    )
    item_ids = window_set.item_ids.take(text_window_keys & 0xFFFFFFFF)
    item_counts = np.bincount(
        text_window_keys >> 32, np.diff(item_ids.offsets), len(texts)
    ).astype(np.int64)

    prior_flat = pc.list_flatten(prior_spans)
    prior_counts = pc.list_value_length(prior_spans).fill_null(0).to_numpy()
    starts = np.append(
        starts,
        prior_flat.field("first_word").to_numpy()
        + np.repeat(words.bounds[:-1], prior_counts),
    )
    ends = starts + np.append(sizes, prior_flat.field("n_words").to_numpy())
    text_idx, starts, ends = _merge_spans(starts, ends, words.bounds)
    base = words.text_starts[text_idx]
    spans = [
        starts - words.bounds[text_idx],
        ends - starts,
        words.starts[starts] - base,
        words.ends[ends - 1] - base,
    ]
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "item_ids": to_list_array(item_counts, pc.list_flatten(item_ids)),
        "spans": to_list_array(
            np.bincount(text_idx, minlength=len(texts)),
            pa.StructArray.from_arrays(spans, _SPAN_FIELDS),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text, and return ``(text_idx, starts, ends)``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        text_idx[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )
