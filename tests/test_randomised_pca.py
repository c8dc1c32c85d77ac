"""Compare randomised PCA with a full SVD on high-dimensional dense vectors and sparse TF-IDF vectors."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from newsflow.operators import pca
from newsflow.operators.groups import Groups, materialize_packed
from newsflow.operators.word_space import tfidf_pca_scores
from tests.support import as_pandas, matrix, collect_sorted_rows, compute_svd_scores


def vectorise_texts(texts) -> np.ndarray:
    term_counts = pd.DataFrame(
        [Counter(map(str.lower, re.findall("[A-Za-z0-9]+", text))) for text in texts]
    ).fillna(0)
    tfidf = (term_counts * np.log(len(term_counts) / (term_counts > 0).sum())).to_numpy(
        float
    )
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)


def test_high_dimensional_pca_matches_svd_within_tolerance(spark):
    rng = np.random.default_rng(0)
    low_rank_signal = (rng.normal(size=(400, 40)) * 0.8 ** np.arange(40)) @ rng.normal(
        size=(40, 4096)
    )
    vectors = (100 + low_rank_signal + rng.normal(size=(400, 4096))).astype(np.float32)
    df = materialize_packed(
        spark.createDataFrame(
            pd.DataFrame(
                {"family": 0, "news_id": range(400), "embedding": list(vectors)}
            )
        )
    )
    scores, models = pca.principal_scores(
        df, Groups.of(df, ["family"]), 3, pca.RangeFinder(tolerance=5e-4)
    )
    actual = matrix(as_pandas(scores).sort_values("news_id")["pc"])
    expected = compute_svd_scores(vectors.astype(float), 3)
    assert (
        np.linalg.norm(actual - expected, axis=0)
        < 1e-3 * np.linalg.norm(expected, axis=0)
    ).all()
    variances, total_variance = models.select("variances", "total_variance").first()
    np.testing.assert_allclose(variances, expected.var(axis=0, ddof=1), rtol=1e-6)
    assert total_variance == pytest.approx(
        vectors.astype(float).var(axis=0, ddof=1).sum()
    )


def test_tfidf_pca_with_empty_vocabulary_zero_variance_and_dominant_component(
    spark, no_broadcasts
):
    corpora = {
        "blank": ["", "…", "汉字"],
        "same": ["a b", "B A"],
        "line": ["x", "x", "x", "y"],
        "uneven": ["a"] * 900 + ["b"] * 600 + ["a b c", ""],
    }
    rows = [
        (name, n, text)
        for name, texts in corpora.items()
        for n, text in enumerate(texts)
    ]
    scores = tfidf_pca_scores(
        spark.createDataFrame(rows, "name string, news_id bigint, text string"),
        ["name"],
    )
    scores_by_corpus = pd.DataFrame(
        collect_sorted_rows(scores), columns=scores.columns
    ).groupby("name")
    for name, texts in corpora.items():
        vectors = vectorise_texts(texts)
        actual = scores_by_corpus.get_group(name)
        expected = compute_svd_scores(
            np.column_stack([vectors, np.zeros((len(texts), 2))])
        )
        assert actual["dimensions"].tolist() == [vectors.shape[1]] * len(texts)
        np.testing.assert_allclose(matrix(actual["pc"]), expected, atol=5e-3)
