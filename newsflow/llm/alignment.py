"""Align two tokenizations of the same text for cross-tokenizer model distillation.

Both tokenizations partition the same bytes, so two tokens overlap if and only if one covers the other's start
offset. For each batch, an as-of join keyed by document finds the token that covers each start offset of the other
tokenization. The union of both join directions gives the links (overlapping token pairs), and a link whose tokens
end at the same byte ends a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsflow.llm.batches import (
    sizes_to_bounds,
    binary_to_numpy,
    to_binary_array,
    slice_batches,
)
from newsflow.llm.rows import prepare_for_udfs, text_or_empty
from newsflow.llm.tokenization import Tokenizer

DETAILS = ("a_ids", "b_ids", "links", "groups", "id_pairs")

_SIZES = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
# Alignment uses about 100 bytes of memory per byte of text.
_TEXT_BATCH_BYTES = 256 << 10
# A token ID pair and its document's index in the batch are packed into one 64-bit sort key.
_ID_BITS = 21
# Delimiter after each ID in formatted groups: within a side, after side A, after a group, and at the document's end.
_DELIMITERS = (b",", b"|", b";", b"")


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ``ids``, document ``bounds``, and batch-wide byte offsets ``edges``."""

    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray

    def starts(self) -> pd.DataFrame:
        doc_idx = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return pd.DataFrame({"document": doc_idx, "start": self.edges[:-1]}, copy=False)


def align_tokens(
    documents: DataFrame, a: Tokenizer, b: Tokenizer, details: Sequence[str] = DETAILS
) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` with ``a`` and ``b``, adding a leading space, and align the tokens.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and the requested ``details``.
    All detail columns except ``groups`` are packed as NumPy ``"<u4"``:

    - ``a_ids`` and ``b_ids``: the token IDs from each tokenizer;
    - ``links``: the positions of each pair of A and B tokens whose bytes overlap, in order;
    - ``groups``: the IDs in each minimal byte span whose boundaries both tokenizations share, formatted as
      ``a1,a2|b1;a3|b2,b3``;
    - ``id_pairs``: the distinct linked (A ID, B ID) pairs, sorted, with their link counts.

    A text has no tokens if it is null, empty, or fails to round-trip exactly through one of the tokenizers. Texts are
    never truncated. Duplicate rows and rows with null IDs are preserved, other columns are dropped, and empty input
    produces empty output.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast((a, b))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
            columns = _align_batch(
                *_encode_texts(batch["text"], *broadcast_tokenizers.value), details
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    schema = ", ".join(
        [
            _SIZES,
            *(
                f"{name} {'string' if name == 'groups' else 'binary'}"
                for name in details
            ),
        ]
    )
    return prepare_for_udfs(texts, "doc_id").mapInArrow(align_partition, schema)


def _encode_texts(texts: pa.Array, *tokenizers: Tokenizer) -> list[_Tokens]:
    """Encode ``texts`` with each tokenizer, keeping tokens only for texts that round-trip through all of them."""
    prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    is_lossless, encodings = pc.binary_length(texts).to_numpy() > 0, []
    for tokenizer in tokenizers:
        if len(tokenizer.token_bytes) > 1 << _ID_BITS:
            raise ValueError(
                f"Only vocabularies of up to {1 << _ID_BITS} tokens can be aligned."
            )
        ids, bounds = tokenizer.encode_texts(
            texts if tokenizer.adds_space else prefixed
        )
        decoded, edges = binary_to_numpy(tokenizer.token_bytes.take(ids))
        is_lossless &= pc.equal(
            to_binary_array(decoded, edges[bounds]), prefixed
        ).to_numpy(zero_copy_only=False)
        encodings.append(_Tokens(ids, bounds, edges))
    if is_lossless.all():
        return encodings

    def keep_lossless(tokens: _Tokens) -> _Tokens:
        mask = np.repeat(is_lossless, sizes := np.diff(tokens.bounds))
        return _Tokens(
            tokens.ids[mask],
            sizes_to_bounds(sizes * is_lossless),
            sizes_to_bounds(np.diff(tokens.edges)[mask]),
        )

    return list(map(keep_lossless, encodings))


def _covering_token_indices(
    starts: pd.DataFrame, other_starts: pd.DataFrame
) -> np.ndarray:
    """For each start offset, return the index of the same document's last token in ``other_starts`` at or before it."""
    indexed_starts = other_starts.assign(token=np.arange(len(other_starts)))
    return pd.merge_asof(starts, indexed_starts, on="start", by="document")[
        "token"
    ].to_numpy(np.int64)


def _align_batch(
    a: _Tokens, b: _Tokens, details: Sequence[str]
) -> dict[str, pa.Array | np.ndarray]:
    a_starts, b_starts = a.starts(), b.starts()
    a_to_b = _covering_token_indices(a_starts, b_starts)
    b_to_a = _covering_token_indices(b_starts, a_starts)
    # Tokens with the same start offset match in both directions, so count those links only once.
    b_inside_a = np.flatnonzero(a.edges[b_to_a] != b.edges[:-1])
    a_idx, b_idx = np.append(np.arange(len(a.ids)), b_to_a[b_inside_a]), np.append(
        a_to_b, b_inside_a
    )
    order = np.argsort(a_idx + b_idx, kind="stable")
    a_idx, b_idx = a_idx[order], b_idx[order]

    doc_idx = a_starts["document"].to_numpy()[a_idx]
    link_bounds = np.searchsorted(a_idx, a.bounds)
    group_ends = np.flatnonzero(a.edges[1:][a_idx] == b.edges[1:][b_idx])
    n_groups = np.diff(np.searchsorted(group_ends, link_bounds))
    sizes = {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": n_groups,
        "n_links": np.diff(link_bounds),
    }
    builders = {
        "a_ids": lambda: _pack_columns(a.bounds, a.ids),
        "b_ids": lambda: _pack_columns(b.bounds, b.ids),
        "links": lambda: _pack_columns(
            link_bounds, a_idx - a.bounds[doc_idx], b_idx - b.bounds[doc_idx]
        ),
        "groups": lambda: _format_groups(
            a, b, np.stack([a_idx[group_ends], b_idx[group_ends]], axis=1), n_groups > 0
        ),
        "id_pairs": lambda: _pack_id_pairs(
            doc_idx, a.ids[a_idx], b.ids[b_idx], len(a.bounds)
        ),
    }
    return {name: size.astype(np.int64) for name, size in sizes.items()} | {
        name: builders[name]() for name in details
    }


def _pack_columns(bounds: np.ndarray, *columns: np.ndarray) -> pa.Array:
    return to_binary_array(
        np.stack(columns, axis=1, dtype="<u4", casting="unsafe").ravel(),
        len(columns) * bounds,
    )


def _pack_id_pairs(
    doc_idx: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, n_bounds: int
) -> pa.Array:
    keys, counts = np.unique(
        (doc_idx << _ID_BITS | a_ids) << _ID_BITS | b_ids, return_counts=True
    )
    bounds = np.searchsorted(keys, np.arange(n_bounds) << 2 * _ID_BITS)
    mask = (1 << _ID_BITS) - 1
    return _pack_columns(bounds, keys >> _ID_BITS & mask, keys & mask, counts)


def _format_groups(
    a: _Tokens, b: _Tokens, last_tokens: np.ndarray, has_tokens: np.ndarray
) -> pa.Array:
    """Format each document's groups as a string. ``last_tokens`` holds each group's last A and B token indices."""
    side_sizes = np.diff(last_tokens, axis=0, prepend=-1).ravel()
    is_b = np.tile([False, True], len(last_tokens)).repeat(side_sizes)
    ids = np.empty(len(is_b), np.int32)
    bounds = a.bounds + b.bounds
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a.ids, b.ids

    lookup_idx = ids * len(_DELIMITERS)
    side_ends = side_sizes.cumsum() - 1
    lookup_idx[side_ends[0::2]] += _DELIMITERS.index(b"|")
    lookup_idx[side_ends[1::2]] += _DELIMITERS.index(b";")
    lookup_idx[bounds[1:][has_tokens] - 1] += _DELIMITERS.index(
        b""
    ) - _DELIMITERS.index(b";")
    data, edges = binary_to_numpy(
        _delimited_number_table(int(ids.max(initial=0)).bit_length()).take(lookup_idx)
    )
    return to_binary_array(data, edges[bounds]).view(pa.string())


@cache
def _delimited_number_table(bits: int) -> pa.Array:
    """Build a lookup table of every integer below ``2**bits`` in decimal, suffixed with each delimiter."""
    return pa.array(
        (b"%d%b" % (number, sep) for number in range(1 << bits) for sep in _DELIMITERS),
        pa.large_binary(),
    )
