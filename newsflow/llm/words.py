"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsflow.llm.batches import (
    sizes_to_bounds,
    binary_to_numpy,
    to_binary_array,
    expand_runs,
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Byte translation tables that lowercase ASCII letters and map word separators to spaces.
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
NON_BLANK = _build_translation_table(rb"[\x09-\x0D]")

# Constants from the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Text ``t`` covers the word indices ``bounds[t]:bounds[t + 1]`` and begins at ``content[text_starts[t]]``.
    Word ``w`` is ``content[starts[w]:ends[w]]``.
    """

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenise non-null ``texts`` using one of this module's translation tables."""
        raw_bytes, text_starts = binary_to_numpy(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        content = raw_bytes.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(content, np.uint8) != ord(" "), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            content, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        return to_binary_array(np.frombuffer(self.content, np.uint8), offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` words beginning at word index ``start``, joined by single spaces."""
        return b" ".join(
            filter(
                None,
                self.content[self.starts[start] : self.ends[start + count - 1]].split(
                    b" "
                ),
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.content), "<u8", self.content + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_ids] - 1) // 8
        run_ids, chunk_indices = expand_runs(extra_chunk_counts)
        word_ids = long_word_ids[run_ids]
        offsets = 8 * (chunk_indices + 1)
        chunks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_word_ids] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * _STEP),
            sizes_to_bounds(extra_chunk_counts)[:-1],
        )
        return hashes

    def windows(self, sizes: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram size in ``sizes`` with its hashes, indexed by first word. N-grams may cross text boundaries."""
        word_hashes = self.hashes()
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for size in range(1, max(sizes, default=0) + 1):
            ngram_hashes = ngram_hashes[:-1] + word_hashes[size - 1 :]
            ngram_hashes *= _STEP
            if size in sizes:
                yield size, ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    return values ^ (values >> 31)
