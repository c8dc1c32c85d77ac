"""Pretrained tokenizers, applied once per distinct pre-token instead of once per occurrence.

Texts are split into pre-tokens before each space that follows a visible character and, where possible, also before
a newline that follows one and before a period or comma that follows a word. In typical vocabularies no piece spans
these boundaries, so a text's ids are the concatenated ids of its pre-tokens. This is validated against the
vocabulary and a probe text when a tokenizer is loaded, and split rules that fail the check are disabled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from newsflow.arrays import to_list_array
from newsflow.llm.batches import MemoizedFunction, binary_to_numpy, to_binary_array

_WHOLE_TEXTS, _AT_SPACES, _AT_STOPS = range(3)
# Pieces that make each split mode unsafe. Byte-level vocabularies encode bytes 0x00 to 0x20 as Ā to Ġ.
_CROSS_BOUNDARY_PATTERNS = {
    _AT_SPACES: re.compile("[^ ▁Ā-Ġ][ ▁Ġ]"),
    _AT_STOPS: re.compile("[^ ▁Ā-Ġ][\nĊ]|[a-z][.,]"),
}
_PROBE_TEXT = "Two  words,\n then\tmore … x \n y ▁ z\u00a0 é \u0301 12 34's in the end.\nNext,'s a.b\n\nc...d,  e\n f "
_BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
# Byte-level vocabularies map non-printable Latin-1 bytes to consecutive code points starting at Ā.
_BYTE_LEVEL = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=ord("Ā")))
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64


class Tokenizer:
    """Wraps a ``tokenizers`` JSON file or a SentencePiece ``.model``, without special tokens, truncation or padding.

    A bare file name is resolved against ``$TOKENIZER_DIR``. The file is read on construction and serialized to the
    executors with this object. With ``plain_specials``, special token strings in the input are encoded as ordinary
    text, as they always are for SentencePiece.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        self._content = Path(folder, path).read_bytes()
        self._is_sentencepiece = path.endswith(".model")
        self._plain_specials = plain_specials

    def __getstate__(self) -> dict:
        return {
            name: getattr(self, name)
            for name in ("_content", "_is_sentencepiece", "_plain_specials")
        }

    @property
    def adds_space(self) -> bool:
        """Whether the tokenizer adds a leading space to each text."""
        return self._is_sentencepiece

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token id in a SentencePiece or byte-level vocabulary."""
        if self._is_sentencepiece:
            pieces = map(self._model.id_to_piece, range(len(self._model)))
            decoded = (
                (
                    bytes.fromhex(piece[3:5])
                    if _BYTE_PIECE.fullmatch(piece)
                    else piece.replace("▁", " ").encode()
                )
                for piece in pieces
            )
        else:
            tokens = (
                self._model.id_to_token(token_id) or ""
                for token_id in range(self._model.get_vocab_size())
            )
            decoded = (
                token.translate(_BYTE_LEVEL).encode("latin-1", "replace")
                for token in tokens
            )
        return pa.array(decoded, pa.large_binary())

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts into a flat binary array of pre-tokens, and return it with each text's bounds."""
        return self._split(texts, self._finest_cuts)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of token ids for each pre-token."""
        return pa.array(np.fromiter(map(len, self._encode(pre_tokens)), np.int32))

    def encode_texts(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds, appending ``end_id`` to each text if given."""
        pre_tokens, bounds = self.pre_tokens(texts)
        encoded = self._remembered(pre_tokens)
        bounds = encoded.offsets.to_numpy()[bounds]
        if end_id is None:
            return encoded.values.to_numpy(), bounds
        return np.insert(
            encoded.values.to_numpy(), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    @cached_property
    def _model(self):
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = self._plain_specials
        return model

    @cached_property
    def _finest_cuts(self) -> int:
        def encode_probe(split_mode: int) -> list[int]:
            return list(
                chain(
                    *self._encode(self._split(pa.array([_PROBE_TEXT]), split_mode)[0])
                )
            )

        model = self._model
        vocabulary = (
            map(model.id_to_piece, range(len(model)))
            if self._is_sentencepiece
            else model.get_vocab()
        )
        # Byte-level vocabularies encode a no-break space as these two characters.
        pieces = [piece.replace("Âł", " ") for piece in vocabulary]
        for split_mode, pattern in _CROSS_BOUNDARY_PATTERNS.items():
            if any(map(pattern.search, pieces)) or encode_probe(
                split_mode
            ) != encode_probe(_WHOLE_TEXTS):
                return split_mode - 1
        return _AT_STOPS

    @cached_property
    def _remembered(self) -> MemoizedFunction:
        return MemoizedFunction(self._id_lists)

    @cached_property
    def _word_ends(self) -> np.ndarray | None:
        """The end-of-word token ids, if the vocabulary marks them and the tokenizer ignores whitespace."""
        suffix = not self._is_sentencepiece and getattr(
            self._model.model, "end_of_word_suffix", None
        )
        if (
            not suffix
            or self._finest_cuts == _WHOLE_TEXTS
            or any(self._encode(pa.array([b" ", b"\n"])))
        ):
            return None
        return np.array(
            [
                token_id
                for piece, token_id in self._model.get_vocab().items()
                if piece.endswith(suffix)
            ]
        )

    def _id_lists(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of ids, batching plain words where safe to amortize per-call overhead."""
        if self._word_ends is not None:
            is_word = pc.match_substring_regex(
                pre_tokens.view(pa.string()), r"\A[ \n]*\pL+\z"
            )
            words = pre_tokens.filter(is_word)
            batch_bounds = np.append(
                np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
            ).astype(np.int32)
            ids = self._each(
                pc.binary_join(pa.ListArray.from_arrays(batch_bounds, words), b" ")
            ).values.to_numpy()
            ends = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
            if len(ends) == len(words):
                id_lists = [
                    self._each(pre_tokens.filter(pc.invert(is_word))),
                    to_list_array(np.diff(ends, prepend=0), ids),
                ]
                return pa.concat_arrays(id_lists).take(
                    np.argsort(pc.sort_indices(is_word))
                )
        return self._each(pre_tokens)

    def _each(self, pre_tokens: pa.Array) -> pa.Array:
        sizes, ids = [], []
        for encoded in self._encode(pre_tokens):
            sizes.append(len(encoded))
            ids += encoded
        return to_list_array(np.array(sizes, np.int32), np.array(ids, "<u4"))

    def _split(self, texts: pa.Array, split_mode: int) -> tuple[pa.Array, np.ndarray]:
        # SentencePiece prepends a space to its input, so every pre-token gets one here and _encode strips it.
        prefix = b" " if self._is_sentencepiece else b""
        content, text_bounds = binary_to_numpy(
            pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), b"")
        )
        if split_mode == _WHOLE_TEXTS:
            return to_binary_array(content, text_bounds), np.arange(len(text_bounds))
        is_boundary = np.zeros(len(content) + 1, bool)
        before, after = content[:-1], content[1:]
        is_boundary[1:-1] = (before > ord(" ")) & (after == ord(" "))
        if split_mode == _AT_STOPS:
            is_boundary[1:-1] |= (before > ord(" ")) & (after == ord("\n"))
            is_boundary[1:-1] |= (
                (before >= ord("a"))
                & (before <= ord("z"))
                & ((after == ord(".")) | (after == ord(",")))
            )
        # Never split after a character in the ranges that contain non-ASCII spaces, or before a text's last byte.
        is_boundary[2:] &= content[:-1] != 0xC2
        is_boundary[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(content, split_offsets), np.searchsorted(
            split_offsets, text_bounds
        )

    def _encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(pre_tokens), _TEXTS_PER_CALL):
            texts = [
                pre_token.decode(errors="replace")
                for pre_token in pre_tokens.slice(start, _TEXTS_PER_CALL).to_pylist()
            ]
            if self._is_sentencepiece:
                yield from self._model.encode(
                    [text[1:] for text in texts], num_threads=1
                )
            else:
                yield from (
                    encoding.ids
                    for encoding in self._model.encode_batch_fast(
                        texts, add_special_tokens=False
                    )
                )
