"""Tests comparing NN-descent with brute-force nearest-neighbour search."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from newsflow import runtime
from newsflow.arrays import argsort_within_groups, squared_distances
from newsflow.operators.block_search import close_pairs
from newsflow.operators.cells import CellIndex, CellSizes
from newsflow.operators.descent import (
    NNDescentConfig,
    _select_candidate_patches,
    _FlatNeighbourLists,
    run_nn_descent,
    distinct_points,
)
from newsflow.operators.groups import Groups, materialize_packed
from newsflow.session import BLOCK_ROWS_KEY, BROADCAST_ROWS_KEY
from newsflow.sources import files
from tests.support import (
    compute_pairwise_distances,
    as_pandas,
    collect_sorted_rows,
    session_settings,
)

K = 10


def searched(
    spark, vectors: np.ndarray, config: NNDescentConfig = NNDescentConfig()
) -> pd.DataFrame:
    data = {
        "family": 0,
        "id": range(len(vectors)),
        "copies": 1,
        "embedding": list(vectors.astype(np.float32)),
    }
    points_df = materialize_packed(spark.createDataFrame(pd.DataFrame(data)))
    neighbours_df = run_nn_descent(
        points_df, Groups.of(points_df, ["family"], "id"), K, config
    )
    return as_pandas(
        neighbours_df.select(
            "id", "patch", "near.neighbour", "near.distance", "near.found_in"
        )
    ).sort_values("id")


def recall(vectors: np.ndarray, neighbours: pd.DataFrame) -> float:
    """Return recall@K after asserting that the neighbour lists are complete, sorted and have correct distances."""
    vectors = vectors.astype(np.float32).astype(float)
    true_distances = np.sqrt(squared_distances(vectors, vectors))
    neighbour_ids = np.stack(neighbours["neighbour"])
    distances = np.stack(neighbours["distance"])
    assert (
        all(
            len({point_id, *ids}) == K + 1 for point_id, ids in enumerate(neighbour_ids)
        )
        and (np.diff(distances) >= 0).all()
    )
    np.testing.assert_allclose(
        distances, np.take_along_axis(true_distances, neighbour_ids, axis=1), atol=1e-6
    )
    return (distances <= np.sort(true_distances)[:, [K]] + 1e-9).mean()


def test_later_rounds_find_neighbours_missed_by_nearest_patches(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 12))
    with session_settings(spark, {BLOCK_ROWS_KEY: 600}):
        neighbours = searched(spark, vectors, NNDescentConfig(visits=2))
    assert (np.stack(neighbours["found_in"]) == 1).mean() < 0.9 and recall(
        vectors, neighbours
    ) >= 0.95
    assert neighbours["patch"].value_counts().max() <= 600


def test_small_group_is_split_into_patches_with_deterministic_results(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 6))
    neighbours = searched(spark, vectors)
    assert neighbours["patch"].nunique() == 8 and recall(vectors, neighbours) >= 0.99
    with session_settings(spark, {"spark.sql.shuffle.partitions": 11}):
        assert (
            np.stack(searched(spark, vectors)["neighbour"])
            == np.stack(neighbours["neighbour"])
        ).all()


def test_finds_hub_vector_as_nearest_neighbour(spark, small_blocks, no_broadcasts):
    vectors = np.random.default_rng(2).normal(size=(250, 300))
    vectors[0] = 0
    neighbours = searched(spark, vectors)
    assert (
        recall(vectors, neighbours) >= 0.9
        and (np.stack(neighbours["neighbour"])[1:, 0] == 0).mean() >= 0.99
    )


def test_outliers_near_tiny_patches_get_k_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 3))
    vectors[:4] = 1000 + 100 * np.eye(4, 3)
    assert recall(vectors, searched(spark, vectors, NNDescentConfig(visits=2))) >= 0.9


def test_config_rejects_zero_visits():
    with pytest.raises(ValueError, match="at least one"):
        NNDescentConfig(visits=0)


def test_batched_rounds_match_unbatched_and_clean_up_scratch_files(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(300, 4))
    release_calls = []
    unbatched = searched(spark, vectors)
    monkeypatch.setattr(runtime, "_WAVE_BLOCKS", 0)
    monkeypatch.setattr(runtime, "release_shuffles", release_calls.append)
    assert (
        np.stack(searched(spark, vectors)["neighbour"])
        == np.stack(unbatched["neighbour"])
    ).all()
    assert len(release_calls) > 4
    assert not any(
        name.startswith("scratch-")
        for name in files.list_names(spark, runtime.shared_folder(spark))
    )


def test_many_distinct_points_join_without_shuffling_vectors(spark, small_blocks):
    df = spark.range(400).selectExpr(
        "0 AS family", "id", "id % 150 AS story", "array(float(id % 150)) AS embedding"
    )
    points_df, groups = distinct_points(
        df.union(df.where("id = 0")), Groups.of(df, ["family"], "id")
    )
    assert collect_sorted_rows(points_df, "id", "copies") == [
        (n, 2 + (n < 100) + (n == 0)) for n in range(150)
    ]
    joined_df = points_df.join(
        df.select("family", "id").distinct().checkpoint().hint("shuffle_hash"),
        ["family", "id"],
    )
    assert (
        groups.rows == 150
        and joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        <= 1
    )


def test_multilevel_index_ranks_cells_without_shuffle(spark, small_blocks):
    vectors = np.random.default_rng(5).normal(size=(400, 5)).astype(np.float32)
    points_df = materialize_packed(
        spark.createDataFrame(
            pd.DataFrame({"family": 0, "id": range(400), "embedding": list(vectors)})
        )
    )
    index = CellIndex.build(
        points_df, Groups.of(points_df, ["family"], "id"), CellSizes(3, 2)
    )
    ranked_df = index.ranked_cells(points_df, 4)
    assert not all(level.parents.few for level in index.levels)
    assert "Exchange" not in ranked_df._jdf.queryExecution().executedPlan().toString()
    with session_settings(spark, {BROADCAST_ROWS_KEY: 5}):
        assert collect_sorted_rows(
            index.ranked_cells(points_df, 4), "id", "cells"
        ) == collect_sorted_rows(ranked_df, "id", "cells")


@pytest.mark.parametrize("offset", [0, 50_000])
def test_close_pairs_finds_nearest_neighbours_in_both_directions(offset):
    left, right = np.split(
        (np.random.default_rng(6).normal(size=(900, 8)) * 4 + offset).astype(
            np.float32
        ),
        [500],
    )
    rows, columns, distances = close_pairs(
        left, right, np.full(500, np.inf), np.full(400, np.inf), K
    )
    true_distances = compute_pairwise_distances(left.astype(float), right.astype(float))
    found_distances = np.full((500, 400), np.inf)
    found_distances[rows, columns] = distances
    for actual, expected in (
        (found_distances, true_distances),
        (found_distances.T, true_distances.T),
    ):
        np.testing.assert_allclose(np.sort(actual)[:, :K], np.sort(expected)[:, :K])


def test_lazy_index_uses_single_map_in_arrow_for_all_levels(spark, small_blocks):
    vectors = np.random.default_rng(7).normal(size=(150, 5)).astype(np.float32)
    points_df = materialize_packed(
        spark.createDataFrame(
            pd.DataFrame({"family": 0, "id": range(150), "embedding": list(vectors)})
        )
    )
    groups = Groups.of(points_df, ["family"], "id")
    lazy_index, stored_index = (
        CellIndex.build(points_df, groups, CellSizes(24, 12), store=store)
        for store in (False, True)
    )
    assert len(lazy_index.levels) > 1 and collect_sorted_rows(
        lazy_index.members, "id", "cell"
    ) == collect_sorted_rows(stored_index.members, "id", "cell")
    assert (
        lazy_index.members._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("MapInArrow")
        == 1
    )


def test_close_pairs_returns_few_extra_pairs_for_many_query_points(monkeypatch):
    monkeypatch.setattr("newsflow.operators.block_search._PRODUCT_CELLS", 5000)
    left, right = np.split(
        np.random.default_rng(8).normal(size=(4050, 8)).astype(np.float32), [4000]
    )
    rows, columns, _ = close_pairs(left, right, np.zeros(4000), np.full(50, np.inf), K)
    nearest = compute_pairwise_distances(
        left.astype(float), right.astype(float)
    ).argsort(axis=0)[:K]
    assert set(zip(nearest.ravel(), np.tile(np.arange(50), K))) <= set(
        zip(rows, columns)
    )
    assert len(rows) <= 50 * (K + 1)


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_argsort_within_groups_matches_lexsort(size):
    keys = np.random.default_rng(9).integers([[300], [8], [3], [3]], size=(4, size))
    assert (
        keys[:, argsort_within_groups(keys[0], keys[1] / 2, *keys[2:])]
        == keys[:, np.lexsort(keys[::-1])]
    ).all()


def test_vote_counting_for_large_patch_uses_bounded_memory():
    size = 24_000
    k = 14
    rng = np.random.default_rng(10)
    sources = np.arange(size).repeat(k)
    targets = rng.integers(size, size=size * k)
    home_patches = rng.integers(300, size=size)
    queries = pa.table(
        {
            "id": range(size),
            "home": home_patches,
            "patch": [0] * size,
            "visited": home_patches[:, None].tolist(),
        }
    )
    edges = _FlatNeighbourLists(
        sources,
        np.zeros(size * k),
        targets,
        home_patches[targets],
        np.ones_like(targets),
        np.ones_like(targets),
    )
    tracemalloc.start()
    try:
        candidates, (_, peak_bytes) = (
            _select_candidate_patches(queries, edges, k, 4),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20
    for query_id in (0, 1023, 1024, 12_345, size - 1):
        neighbourhood = [
            query_id,
            *targets[sources == query_id],
            *sources[targets == query_id],
        ]
        votes = np.bincount(
            home_patches[
                np.append(targets.reshape(size, k)[neighbourhood], neighbourhood)
            ],
            minlength=300,
        )
        votes[[0, home_patches[query_id]]] = 0
        top_patches = np.argsort(-votes, kind="stable")[:4]
        assert candidates[query_id].as_py() == [
            {"votes": votes[patch], "patch": patch} for patch in top_patches
        ]
