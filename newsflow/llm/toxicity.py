"""Compression-based toxicity classification using toxic and non-toxic zstandard dictionaries.

Each sliding window of a text is compressed with both dictionaries. A window's saving is the number of bytes saved
by the toxic dictionary, and a text's evidence is the sum of its two largest savings. Windows are kept short
because a toxic document usually differs from a non-toxic one by only a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    octet_length,
    struct,
    when,
)

from newsflow.llm.batches import (
    MemoizedFunction,
    sizes_to_bounds,
    expand_runs,
    slice_texts,
)
from newsflow.llm.rows import prepare_for_udfs, text_or_empty
from newsflow.llm.words import ALPHANUMERIC, Words
from newsflow.runtime import materialize, ship_package

# Padding around each window, so that even short windows benefit from a dictionary match and full matches compress best.
_MARGIN = bytes(range(1, 9))
_COMPRESSION_LEVEL = 9
_DICTIONARY_BYTES = 1 << 16
_MIN_TRAINING_WINDOWS = 4_000
_WINDOWS_PER_SAMPLE = 64
_FOLDS = 4
_TOP_K_WINDOWS = 2
_MODEL_SCHEMA = "toxic binary, ordinary binary, window_words bigint, ceiling bigint, threshold double, slope double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` documents and ``max_bytes`` of text per class."""

    max_rows: int = 4_000
    max_bytes: int = 16 << 20
    window_words: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic (``ordinary``) compression dictionaries and their calibration parameters.

    Compressed sizes under the non-toxic dictionary are capped at ``ceiling`` bytes, since a larger size only means
    the window is rare. The score is 0.5 when the evidence equals ``threshold``, and its logit increases by ``slope``
    per byte of evidence.
    """

    toxic: bytes = b""
    ordinary: bytes = b""
    window_words: int = 1
    ceiling: int = 0
    threshold: float = 1.0
    slope: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text. Texts must be non-null."""
        windows, offsets = _sliding_windows(texts, self.window_words)
        evidence = _sum_top_savings(self._savings(windows).to_numpy(), offsets)
        return 0.5 + 0.5 * np.tanh(self.slope * (evidence - self.threshold) / 2)

    def lengths(self, windows: pa.Array) -> list[np.ndarray]:
        """Return the compressed sizes of ``windows`` under the toxic and non-toxic dictionaries, in that order."""
        padded_windows = [_MARGIN + window + _MARGIN for window in windows.to_pylist()]
        sizes = []
        for dict_bytes in (self.toxic, self.ordinary):
            dictionary = (
                zstandard.ZstdCompressionDict(dict_bytes) if dict_bytes else None
            )
            compressor = zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                dictionary,
                write_content_size=False,
                write_dict_id=False,
            )
            sizes.append(
                np.fromiter(
                    map(len, map(compressor.compress, padded_windows)), np.int32
                )
            )
        return sizes

    @cached_property
    def _savings(self) -> MemoizedFunction:
        return MemoizedFunction(
            lambda windows: pa.array(_savings(*self.lengths(windows), self.ceiling))
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train and calibrate a model on the ``documents(doc_id, text)`` labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Thresholds are calibrated by cross-validation, on texts held out from each fold's dictionaries.

    Null labels are ignored, an id with conflicting labels is treated as toxic, and identical texts are deduplicated.
    If there are no toxic examples, or no window distinguishes them, the model returns a constant score below 0.5.
    """
    labels_df = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    labels_df = materialize(
        labels_df.agg(
            expr("max(int(toxic)) = 1 AS toxic"), expr("xxhash64(doc_id) AS draw")
        )
    )
    totals = dict(labels_df.groupBy("toxic").count().collect())
    toxic_df, non_toxic_df = (
        labels_df.filter(predicate).orderBy("draw").limit(config.max_rows)
        for predicate in ("toxic", "NOT toxic")
    )
    candidates_df = materialize(
        documents.select("doc_id", text_or_empty())
        .join(broadcast(toxic_df.union(non_toxic_df)), "doc_id")
        .groupBy("draw", "toxic")
        .agg(expr("max(text) AS text"))
    )
    hash_cutoffs = {}
    remaining_bytes = dict.fromkeys(totals, config.max_bytes)
    for id_hash, is_toxic, size in sorted(
        candidates_df.selectExpr("draw", "toxic", "octet_length(text)").collect()
    ):
        remaining_bytes[is_toxic] -= size if size <= config.max_bytes else 0
        if remaining_bytes[is_toxic] >= 0:
            hash_cutoffs[is_toxic] = id_hash
    within_budget = col("draw") <= when(col("toxic"), hash_cutoffs.get(True)).otherwise(
        hash_cutoffs.get(False)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row["draw"], row["text"], row["toxic"])
            for batch in batches
            for row in batch.to_pylist()
        )
        if examples := dict.fromkeys(row[1:] for row in rows):
            texts, is_toxic = zip(*examples)
            model = _fit_model(
                pa.array(texts), np.array(is_toxic), totals, config.window_words
            )
            yield pa.RecordBatch.from_pylist([asdict(model)])

    ship_package(documents.sparkSession)
    sample_df = candidates_df.filter(
        within_budget & (octet_length("text") <= config.max_bytes)
    )
    model_rows = (
        sample_df.coalesce(1)
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    return ToxicityModel(**model_rows[0]) if model_rows else ToxicityModel()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column computed solely from ``text``, using all its windows. Scores of 0.5 or more mean toxic.

    Null or empty text has no evidence and gets the minimum score. All rows are scored, including duplicates. An
    existing ``score`` column is overwritten, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(replace(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(chunk) for chunk in slice_texts(texts)]
            )
        )

    return prepare_for_udfs(documents, "doc_id").withColumn(
        "score", score(text_or_empty())
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, preserving all input columns regardless of their names."""
    wrapped_df = documents.select("doc_id", "text", struct("*").alias("row"))
    return score_toxicity(wrapped_df, model).filter("score < 0.5").select("row.*")


def _sliding_windows(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased window starting at each word, and the offsets of each text's windows."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    windows = tokens = words.spelled()
    for shift in range(1, size):
        next_indices = np.arange(len(tokens)) + shift
        out_of_bounds = next_indices >= np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        )
        next_tokens = tokens.take(pa.array(next_indices, mask=out_of_bounds))
        windows = pc.binary_join_element_wise(
            windows, next_tokens, b" ", null_handling="skip"
        )
    return windows, words.bounds


def _savings(
    toxic_lengths: np.ndarray, non_toxic_lengths: np.ndarray, ceiling: int
) -> np.ndarray:
    return np.clip(
        np.minimum(non_toxic_lengths, ceiling) - toxic_lengths, 0, 255
    ).astype(np.uint8)


def _sum_top_savings(savings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the top k savings per text by counting, at each byte level, up to k windows that exceed it."""
    evidence = np.zeros(len(offsets) - 1)
    active_indices = np.flatnonzero(savings)
    for level in range(int(savings.max(initial=0))):
        active_indices = active_indices[savings[active_indices] > level]
        evidence += np.minimum(
            np.diff(np.searchsorted(active_indices, offsets)), _TOP_K_WINDOWS
        )
    return evidence


def _fit_model(
    texts: pa.Array, is_toxic: np.ndarray, totals: dict[bool, int], window_words: int
) -> ToxicityModel:
    vocabulary, codes, window_counts = _factorize_windows(texts, window_words)
    codes_by_text = [
        np.unique(text_codes)
        for text_codes in np.split(codes, sizes_to_bounds(window_counts)[1:-1])
    ]

    def train_on_subset(train_mask: np.ndarray) -> tuple[ToxicityModel, np.ndarray]:
        toxic, non_toxic = (
            list(compress(codes_by_text, train_mask & class_mask))
            for class_mask in (is_toxic, ~is_toxic)
        )
        if toxic and non_toxic:
            non_toxic_counts = np.bincount(
                np.concatenate(non_toxic), minlength=len(vocabulary)
            )
            if (is_predictive := _fit_noisy_or(toxic, non_toxic_counts) > 0).any():
                repeats = (
                    is_predictive.astype(int),
                    np.sqrt(non_toxic_counts * ~is_predictive).astype(int),
                )
                return (
                    ToxicityModel(
                        *(
                            _train_dictionary(vocabulary, class_repeats)
                            for class_repeats in repeats
                        ),
                        window_words,
                    ),
                    is_predictive,
                )
        return ToxicityModel(), np.zeros(len(vocabulary), bool)

    model, is_predictive = train_on_subset(np.ones(len(texts), bool))
    if not is_predictive.any():
        return model
    folds = np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % _FOLDS
    held_out_lengths = np.empty((2, len(codes)), np.int32)
    for fold in np.unique(folds):
        in_fold = np.repeat(folds == fold, window_counts)
        fold_codes, inverse = np.unique(codes[in_fold], return_inverse=True)
        held_out_lengths[:, in_fold] = np.array(
            train_on_subset(folds != fold)[0].lengths(vocabulary.take(fold_codes))
        )[:, inverse]

    toxic_lengths, non_toxic_lengths = model.lengths(vocabulary.filter(is_predictive))
    weights = np.where(
        is_toxic, totals[True] / is_toxic.sum(), totals[False] / (~is_toxic).sum()
    )
    ceilings = np.linspace(toxic_lengths.min() + 1, np.median(non_toxic_lengths), 8)
    trials = []
    for ceiling in np.unique(ceilings.astype(int)).tolist():
        evidence = _sum_top_savings(
            _savings(*held_out_lengths, ceiling), sizes_to_bounds(window_counts)
        )
        trials.append((*_calibrate(evidence, is_toxic, weights), ceiling))
    *_, threshold, slope, ceiling = min(trials)
    return replace(model, ceiling=ceiling, threshold=threshold, slope=slope)


def _factorize_windows(
    texts: pa.Array, size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode all windows, returning the distinct windows, the flat codes and the window count per text."""
    windows, offsets = zip(
        *(_sliding_windows(chunk, size) for chunk in slice_texts(texts))
    )
    encoded = pc.dictionary_encode(pa.chunked_array(windows)).combine_chunks()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate(list(map(np.diff, offsets))),
    )


def _fit_noisy_or(
    toxic_texts: list[np.ndarray], non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the expected number of toxic texts attributable to each window, or 0 for non-predictive windows.

    Labels apply to whole texts, so this fits a noisy-OR model in which each window has its own probability of making
    a text toxic. Windows that only co-occur with predictive ones are explained away. Fitting stops after a few
    iterations, as more would overfit rare windows to the remaining unexplained texts. Finally, a statistically
    insignificant window is pruned if every text containing it has enough evidence without it.
    """
    text_ids, _ = expand_runs(np.fromiter(map(len, toxic_texts), np.int64))
    codes = np.concatenate(toxic_texts)
    toxic_counts = np.bincount(codes, minlength=len(non_toxic_counts))
    window_probs = np.where(toxic_counts > np.maximum(non_toxic_counts, 1), 0.01, 0)
    for _ in range(12):
        text_probs = 1 - 0.98 * np.exp(
            np.bincount(text_ids, np.log1p(-window_probs[codes]))
        )
        inverse_prob_sums = np.bincount(
            codes, 1 / text_probs[text_ids], len(window_probs)
        )
        window_probs = (
            window_probs * inverse_prob_sums / (toxic_counts + 2 * non_toxic_counts + 1)
        )

    attribution = np.where(
        window_probs * toxic_counts > 1, window_probs * toxic_counts, 0
    )
    text_ids = text_ids[attribution[codes] > 0]
    codes = codes[attribution[codes] > 0]
    predictive_counts = np.bincount(text_ids)
    prune_candidates = np.flatnonzero(
        (attribution > 0) & _is_insignificant(toxic_counts, non_toxic_counts)
    )
    for candidate in sorted(prune_candidates, key=attribution.__getitem__):
        if (
            predictive_counts[affected_texts := text_ids[codes == candidate]]
            > _TOP_K_WINDOWS
        ).all():
            predictive_counts[affected_texts] -= 1
            attribution[candidate] = 0
    return attribution


def _is_insignificant(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag windows with no significant class association, by a likelihood-ratio test corrected for multiple comparisons."""
    observed = np.array([toxic_counts, non_toxic_counts], np.float64)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return (observed * np.log(ratios)).sum(axis=0) < np.log1p(len(toxic_counts))


def _train_dictionary(windows: pa.Array, repeats: np.ndarray) -> bytes:
    """Train a dictionary on ``windows`` weighted by ``repeats``. Small training sets are repeated and reshuffled."""
    indices = np.repeat(np.arange(len(windows)), repeats)
    if not len(indices):
        return b""
    rng = np.random.default_rng(0)
    order = np.concatenate(
        [
            rng.permutation(indices)
            for _ in range(-(-_MIN_TRAINING_WINDOWS // len(indices)))
        ]
    )
    shuffled_windows = windows.take(order).to_pylist()
    samples = [
        _MARGIN.join([b"", *shuffled_windows[start : start + _WINDOWS_PER_SAMPLE], b""])
        for start in range(0, len(shuffled_windows), _WINDOWS_PER_SAMPLE)
    ]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=1024, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float, float]:
    """Return ``(errors, log loss, threshold, slope)`` for the highest threshold that minimises the weighted error."""
    toxic_hist, non_toxic_hist = (
        np.bincount(evidence.astype(int), weights * class_mask)
        for class_mask in (is_toxic, ~is_toxic)
    )
    errors = np.round(
        toxic_hist.cumsum() + non_toxic_hist.sum() - non_toxic_hist.cumsum(), 6
    )
    threshold = np.flatnonzero(errors == errors.min())[-1] + 0.5
    slopes = np.geomspace(0.1, 6, 15)
    logits = np.outer(slopes, np.arange(len(errors)) - threshold)
    losses = (
        np.logaddexp(0, -logits) @ toxic_hist + np.logaddexp(0, logits) @ non_toxic_hist
    )
    return (
        float(errors.min()),
        float(losses.min()),
        float(threshold),
        float(slopes[losses.argmin()]),
    )
