"""Task-local operations on word shingle sets: MinHash signatures and exact intersection sizes within a bucket.

Texts are lowercased and split on whitespace. A shingle is a fixed number of consecutive words; a shorter text
yields one shingle, and a blank text yields none. Each shingle is identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsflow.llm.batches import (
    binary_to_numpy,
    to_binary_array,
    expand_runs,
    slice_texts,
)
from newsflow.llm.words import NON_BLANK, Words, mix64

MINHASH_TOKENS = 128
TOKEN_BYTES = 4
SKETCH_BITS = 2
SIGNATURE_SCHEMA = "fingerprint binary, size bigint, tokens binary, sketch binary"

_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, MINHASH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text. Nulls are treated as blank."""
    for chunk in slice_texts(texts):
        words = Words.of(pc.utf8_lower(chunk), NON_BLANK)
        window_sizes = set(
            np.unique(np.clip(np.diff(words.bounds), 1, shingle_size)).tolist()
        )
        hashes_by_size = {
            window_size: mix64(hashes)
            for window_size, hashes in words.windows(window_sizes)
        }
        for start, end in pairwise(words.bounds.tolist()):
            window_size = min(max(end - start, 1), shingle_size)
            sorted_hashes = np.sort(
                hashes_by_size[window_size][start : end - window_size + 1]
            )
            yield np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )


def compute_signatures(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Compute the signature of each text's shingle set for the similarity join.

    ``fingerprint`` is a 128-bit hash of the whole set. ``tokens`` holds the MinHash values for 128 random
    permutations, so two sets match on a token with probability equal to their Jaccard similarity. ``sketch`` keeps
    two bits of each token (b-bit MinHash).
    """
    fingerprints = []
    sizes = []
    tokens = np.zeros((len(texts), MINHASH_TOKENS), np.uint32)
    for minhashes, shingles in zip(tokens, shingle_sets(texts, shingle_size)):
        fingerprints.append(xxhash.xxh3_128_digest(shingles))
        sizes.append(len(shingles))
        if len(shingles):
            # The low 32 bits of a hash determine its rank in a permutation; the high 32 bits identify the shingle.
            low_bits = shingles.astype(np.uint32)
            step = max(_MATRIX_CELLS // len(shingles), 1)
            for start in range(0, MINHASH_TOKENS, step):
                minhashes[start : start + step] = (
                    shingles[
                        (
                            _PERMUTATION_MULTIPLIERS[start : start + step] * low_bits
                        ).argmin(axis=1)
                    ]
                    >> 32
                )
    bit_planes = np.packbits(
        tokens[:, None, :] >> np.arange(SKETCH_BITS, dtype=np.uint32)[:, None] & 1,
        axis=2,
    )
    row_bounds = np.arange(len(texts) + 1)
    columns = [
        pa.array(fingerprints, pa.binary()),
        pa.array(sizes, pa.int64()),
        to_binary_array(tokens.ravel(), row_bounds * MINHASH_TOKENS),
        to_binary_array(
            bit_planes.ravel(), row_bounds * (SKETCH_BITS * MINHASH_TOKENS // 8)
        ),
    ]
    return pa.StructArray.from_arrays(
        columns, ["fingerprint", "size", "tokens", "sketch"]
    )


def unpack_sketches(sketches: pa.Array) -> np.ndarray:
    """Unpack binary sketches into an array of 64-bit words, indexed by (set, bit plane, word)."""
    return np.frombuffer(binary_to_numpy(sketches)[0], np.uint64).reshape(
        -1, SKETCH_BITS, MINHASH_TOKENS // 64
    )


def sketch_differences(sketches: np.ndarray) -> np.ndarray:
    """Count the token positions at which each pair of sketches differs."""
    differences = np.zeros((len(sketches), len(sketches)), np.uint8)
    for low_bits, high_bits in sketches.T:
        differences += np.bitwise_count(
            low_bits[:, None] ^ low_bits | high_bits[:, None] ^ high_bits
        )
    return differences


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact number of shingles shared by each pair of sets. Only off-diagonal entries are valid."""
    set_indices, _ = expand_runs(np.fromiter(map(len, sets), np.int64))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.append(False, shingles[order[1:]] == shingles[order[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[order[is_shared]]
    col_indices = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, col_indices.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(col_indices, [start, start + block_width]))
        incidence = np.zeros(
            (len(sets), col_indices[block][-1] - start + 1), np.float32
        )
        incidence[set_indices[block], col_indices[block] - start] = 1
        counts += incidence @ incidence.T
    return counts


def min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each id with the smallest id in its connected component.

    ``left`` and ``right`` hold the edge endpoints as indices into ``ids``.
    """
    labels = ids.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels
