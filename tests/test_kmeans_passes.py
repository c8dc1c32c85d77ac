"""Tests for the cost of a single k-means pass over many batches."""

from __future__ import annotations

from functools import reduce

import numpy as np

from newsflow.arrays import distinct_rows
from newsflow.operators import kmeans


def test_pass_computes_exact_centroids_with_bounded_sorting(monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_000, 2))
    sort_sizes = []
    monkeypatch.setattr(
        kmeans,
        "distinct_rows",
        lambda rows: sort_sizes.append(len(rows)) or distinct_rows(rows),
    )
    initial_state = kmeans._FitState(np.array([[-3.0, 0], [3, 0]]))
    summaries = (
        kmeans._SketchSummary(batch, np.ones(100), 1000, initial_state).condensed()
        for batch in np.split(points, 200)
    )
    centroids = reduce(kmeans._SketchSummary.merge, summaries).result()["centres"]
    np.testing.assert_allclose(
        centroids, [points[sign * points[:, 0] > 0].mean(axis=0) for sign in (-1, 1)]
    )
    assert sum(sort_sizes) < 3 * len(points)
