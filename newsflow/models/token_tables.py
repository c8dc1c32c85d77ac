"""Models stored as tables keyed by token: linear sentiment classifiers and a mean-pooling encoder.

A table within the broadcast limit is broadcast to the executors and applied to Arrow batches, avoiding a
shuffle. A larger table is joined to the exploded tokens instead, with frequent tokens salted to reduce skew.
"""

from __future__ import annotations

import hashlib
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from newsflow.arrays import to_matrix, to_list_vectors, normalize_rows
from newsflow.functions.predictions import PREDICTION_TYPE
from newsflow.functions.text import tokens
from newsflow.functions.vectors import ENCODING_TYPE, mean_pool, norm, unit_vector
from newsflow.operators.joins import lookup_join, salted_join
from newsflow.runtime import collect_if_small, content_digest, ship_package

# Added once to every text, so its weight is the label's bias term.
BIAS_TOKEN = "[CLS]"
# The encoder's placeholder for out-of-vocabulary tokens.
UNKNOWN_TOKEN = "[UNK]"

_LOWER_OR_SPACE = bytes(
    ord(chr(code).lower() if chr(code) in string.ascii_letters + string.digits else " ")
    for code in range(256)
)


class TokenClassifier:
    """Linear classifier loaded by ``name`` from a table of ``model``, ``label``, ``token`` and ``weight``.

    A label's logit is the sum of its weights over all token occurrences in the full text. The prediction is the
    label with the highest logit, with ties broken by code point order, and the score is its softmax probability.
    """

    def __init__(self, weights: DataFrame, name: str) -> None:
        self.name = name
        self._weights = weights.filter(col("model") == name).select(
            "label", "token", "weight"
        )
        self._batch_scorer = None
        self._table = table = collect_if_small(self._weights)
        if table is not None:
            if table.num_rows == 0:
                raise ValueError(
                    f"There is no model named {name!r} in the classifier weights."
                )
            ship_package(weights.sparkSession)
            weights_bc = weights.sparkSession.sparkContext.broadcast(
                _Weights.from_table(table)
            )
            self._batch_scorer = arrow_udf(
                lambda texts: weights_bc.value.predict(texts), PREDICTION_TYPE
            )

    def classify(self, rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, a struct of ``label`` and ``score`` that is null where ``text_col`` is null."""
        if self._batch_scorer is not None:
            return rows.withColumn(output_col, self._batch_scorer(text_col))

        # Add a zero bias per label so that every label is included in every softmax.
        biases = (
            self._weights.select("label")
            .distinct()
            .select("label", lit(BIAS_TOKEN), lit(0.0))
        )
        ranked = rank_labels(
            _distinct_texts(rows, text_col), ["_digest"], self._weights.union(biases)
        )
        score = "1 / aggregate(labels, 0D, (total, other) -> total + exp(labels[0].cost - other.cost))"
        results = ranked.selectExpr(
            "_digest",
            f"struct(labels[0].label AS label, {score} AS score) AS `{output_col}`",
        )
        return _join_by_text(rows, text_col, results)

    def fingerprint(self) -> str:
        """Return a content hash of the weights."""
        return _digest(self._weights, self._table)


class TokenEncoder:
    """Encodes a text as the normalised mean of its token vectors, from a table of ``token`` and ``vector``.

    As with a transformer, input is truncated to a context window of ``max_tokens`` tokens.
    """

    def __init__(self, vocabulary: DataFrame, max_tokens: int = 512) -> None:
        self._vocabulary = vocabulary.select("token", "vector")
        self._max_tokens = max_tokens
        self._batch_encoder = None
        unknown_row = self._vocabulary.filter(col("token") == UNKNOWN_TOKEN).first()
        if unknown_row is None:
            raise ValueError(
                f"The encoder's vocabulary lacks the token {UNKNOWN_TOKEN}."
            )
        self._unknown = np.array(unknown_row["vector"], np.float32)
        self._table = table = collect_if_small(
            self._vocabulary, row_weight=1 + len(self._unknown) // 100
        )
        if table is not None:
            ship_package(vocabulary.sparkSession)
            vocab_bc = vocabulary.sparkSession.sparkContext.broadcast(
                _Vocabulary.from_table(table)
            )
            self._batch_encoder = arrow_udf(
                lambda texts: vocab_bc.value.encode(texts, max_tokens), ENCODING_TYPE
            )

    def embed(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add ``n_tokens`` and ``embedding`` for the non-null texts in ``text_col``."""
        if self._batch_encoder is not None:
            encoded = rows.withColumn("encoding", self._batch_encoder(text_col))
            return encoded.selectExpr("* EXCEPT (encoding)", "encoding.*")

        vector = when(isnotnull("token"), coalesce("vector", lit(self._unknown)))
        token = explode_outer(F.slice(tokens("text"), 1, self._max_tokens)).alias(
            "token"
        )
        results = (
            salted_join(
                _distinct_texts(rows, text_col).select("_digest", token),
                self._vocabulary,
                "token",
                "_digest",
            )
            .groupBy("_digest")
            .agg(sort_array(collect_list(vector)).alias("vectors"))
            .withColumn(
                "mean",
                mean_pool(
                    "vectors", "array_repeat(1, size(vectors))", len(self._unknown)
                ),
            )
            .withColumn("length", norm("mean"))
            .select(
                "_digest",
                size("vectors").alias("n_tokens"),
                unit_vector("mean", "length").cast("array<float>").alias("embedding"),
            )
        )
        return _join_by_text(rows, text_col, results)

    def fingerprint(self) -> str:
        """Return a string that changes whenever the vectors or the context length change."""
        return f"{_digest(self._vocabulary, self._table)}:{self._max_tokens}"


def rank_labels(texts: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """Score each ``text`` via a join, returning its ``keys`` and ``labels`` sorted by ``cost`` (the negated logit)."""
    exploded = texts.select(
        *keys, explode(array_append(tokens("text"), BIAS_TOKEN)).alias("token")
    )
    return (
        lookup_join(exploded, weights, "token", keys[0], "inner")
        .groupBy(*keys, "label")
        .agg(expr("-sum(weight) AS cost"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(cost, label))) AS labels"))
    )


def _digest(model: DataFrame, collected: pa.Table | None) -> str:
    """Return an order-independent hash of a model's rows, using ``collected`` if given to avoid a second scan."""
    if collected is None:
        return content_digest(model)
    *key_cols, value_col = collected.column_names
    table = collected.sort_by([(name, "ascending") for name in key_cols])
    values = (
        pc.list_flatten(table[value_col])
        if pa.types.is_nested(table[value_col].type)
        else table[value_col]
    )
    return hashlib.sha256(
        repr(table.select(key_cols).to_pydict()).encode() + values.to_numpy().tobytes()
    ).hexdigest()


class _Weights(NamedTuple):
    labels: pa.Array
    tokens: pa.Array
    matrix: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> _Weights:
        labels = pc.unique(table["label"]).sort()
        vocabulary = pc.unique(
            pa.array([BIAS_TOKEN, *table["token"].to_pylist()])
        ).sort()
        matrix = np.zeros((len(labels), len(vocabulary)))
        matrix[
            pc.index_in(table["label"], labels), pc.index_in(table["token"], vocabulary)
        ] = table["weight"]
        return cls(labels, vocabulary, matrix)

    def predict(self, texts: pa.Array) -> pa.Array:
        rows, flat_tokens = _split(texts)
        ids = pc.index_in(flat_tokens, self.tokens).fill_null(-1).to_numpy()
        rows, ids, counts = _count_token_ids(
            rows[ids >= 0], ids[ids >= 0], len(self.tokens)
        )
        sums = [
            np.bincount(rows, weights[ids] * counts, len(texts))
            for weights in self.matrix
        ]
        logits = (
            np.stack(sums, axis=1)
            + self.matrix[:, self.tokens.index(BIAS_TOKEN).as_py()]
        )
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        labels = self.labels.take(logits.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["label", "score"], mask=texts.is_null()
        )


class _Vocabulary(NamedTuple):
    tokens: pa.Array
    vectors: np.ndarray
    unknown: int

    @classmethod
    def from_table(cls, table: pa.Table) -> _Vocabulary:
        table = table.sort_by("token")
        unknown_id = pc.index(table["token"], UNKNOWN_TOKEN).as_py()
        return cls(
            table["token"].combine_chunks(),
            to_matrix(table["vector"]).astype(np.float64),
            unknown_id,
        )

    def encode(self, texts: pa.Array, max_tokens: int) -> pa.Array:
        rows, flat_tokens = _split(texts)
        seq_lengths = np.bincount(rows, minlength=len(texts))
        in_context = (
            np.arange(len(rows)) - (np.cumsum(seq_lengths) - seq_lengths)[rows]
            < max_tokens
        )
        ids = (
            pc.index_in(flat_tokens.filter(in_context), self.tokens)
            .fill_null(self.unknown)
            .to_numpy()
        )
        rows, ids, counts = _count_token_ids(rows[in_context], ids, len(self.tokens))

        sums = np.zeros((len(texts), self.vectors.shape[1]))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        for row_sum, start, end in zip(sums, offsets, offsets[1:]):
            np.dot(
                counts[start:end],
                self.vectors.take(ids[start:end], axis=0),
                out=row_sum,
            )

        n_tokens = np.minimum(seq_lengths, max_tokens).astype(np.int32)
        embeddings = normalize_rows(sums / np.maximum(n_tokens, 1)[:, None]).astype(
            np.float32
        )
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens), to_list_vectors(embeddings)], ["n_tokens", "embedding"]
        )


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize a batch like :func:`newsflow.functions.text.tokens`, returning ``(row indices, tokens)``."""
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(
        data.to_pybytes().translate(_LOWER_OR_SPACE) if data else b""
    )
    normalized = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, offsets, normalized_data],
        offset=texts.offset,
    )
    token_lists = pc.ascii_split_whitespace(normalized)
    flat_tokens = pc.list_flatten(token_lists)
    non_empty = pc.greater(pc.binary_length(flat_tokens), 0)
    return pc.list_parent_indices(token_lists).filter(
        non_empty
    ).to_numpy(), flat_tokens.filter(non_empty)


def _count_token_ids(
    rows: np.ndarray, ids: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count token ids per row. The output is sorted so that floating-point sums do not depend on token order."""
    pairs, counts = np.unique(rows * vocabulary_size + ids, return_counts=True)
    return *np.divmod(pairs, vocabulary_size), counts.astype(np.float64)


def _distinct_texts(rows: DataFrame, text_col: str) -> DataFrame:
    texts = (
        rows.select(col(text_col).alias("text")).filter("text IS NOT NULL").distinct()
    )
    return texts.withColumn("_digest", sha2("text", 256))


def _join_by_text(rows: DataFrame, text_col: str, results: DataFrame) -> DataFrame:
    with_digest = rows.withColumn("_digest", sha2(text_col, 256))
    row_hash = xxhash64(to_json(struct("*")))
    return salted_join(
        with_digest.withColumn("_row", row_hash), results, "_digest", "_row"
    ).drop("_digest", "_row")
