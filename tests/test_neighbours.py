from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from newsflow import runtime
from newsflow.operators import neighbours, sketches
from newsflow.operators.block_search import LagRange, SearchConfig
from newsflow.operators.fuzzy_graph import membership_strengths
from newsflow.operators.groups import Groups
from newsflow.operators.neighbours import (
    build_index,
    find_neighbours,
    find_neighbours_in_each,
)
from tests.support import (
    compute_pairwise_distances,
    matrix,
    collect_sorted_rows,
    read_saved_embeddings,
    utc,
)


def generate_blobs(
    groups: int = 3, size: int = 900, offset: float = 0.0
) -> pd.DataFrame:
    """Generate Gaussian clusters, rounded to create distance ties. Groups are skewed to 0; a third of the vectors are duplicates."""
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(size, 6))
    centroids = 6 * rng.normal(size=(9, 6))
    vectors = np.round(4 * (noise + centroids[rng.integers(9, size=size)]))
    vectors[::3] = vectors[0]
    return pd.DataFrame(
        {
            "family": np.where(
                rng.random(size) < 0.8, 0, rng.integers(groups, size=size)
            ),
            "id": rng.permutation(size) - 100,
            "embedding": list((vectors + offset).astype(np.float32)),
            "stamp": rng.integers(-40, 40, size=size),
            "seeks": rng.random(size) < 0.9,
            "offered": rng.random(size) < 0.9,
        }
    )


def find_neighbours_brute_force(
    points: pd.DataFrame, search: SearchConfig
) -> list[tuple]:
    matches = []
    for _, group in points.groupby("family"):
        ids = group["id"].to_numpy()
        timestamps = group["stamp"].to_numpy()
        for query, distances in zip(
            group.itertuples(), compute_pairwise_distances(matrix(group["embedding"]))
        ):
            is_candidate = query.seeks & group["offered"].to_numpy() & (ids != query.id)
            if search.lag:
                lags = query.stamp - timestamps
                is_candidate &= (lags >= search.lag.least) & (
                    lags <= (search.lag.most or np.inf)
                )
            if search.radius is not None:
                is_candidate &= distances <= search.radius
            nearest = sorted(zip(distances[is_candidate], ids[is_candidate]))[
                : search.k
            ]
            matches += [
                (query.id, distance, neighbour_id) for distance, neighbour_id in nearest
            ]
    return sorted(matches)


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(k=5),
        SearchConfig(k=3, lag=LagRange(least=7)),
        SearchConfig(k=2, lag=LagRange(least=1, most=30)),
        SearchConfig(radius=8.0, lag=LagRange(least=1)),
    ],
    ids=["nearest", "earlier", "recent", "radius"],
)
def test_search_is_exact_with_ties_and_duplicates(spark, any_blocks, search):
    points = generate_blobs()
    result_df = find_neighbours_in_each(
        spark.createDataFrame(points), ["family"], search
    )
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, search)


def test_search_is_exact_when_ids_of_duplicates_increase_with_time(spark, any_blocks):
    points = generate_blobs(groups=1, size=600).assign(stamp=lambda pdf: pdf["id"])
    search = SearchConfig(k=2, lag=LagRange(least=1, most=250))
    result_df = find_neighbours(spark.createDataFrame(points), ["family"], search)
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, search)


def test_search_is_exact_when_float32_precision_is_insufficient(spark, any_blocks):
    points = generate_blobs(size=400, offset=50_000.0)
    result_df = find_neighbours(
        spark.createDataFrame(points), ["family"], SearchConfig(k=4)
    )
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, SearchConfig(k=4))


def test_search_is_exact_for_many_large_groups_without_broadcasts(
    spark, small_blocks, no_broadcasts
):
    points = pd.concat(
        generate_blobs(size=220).assign(family=group_id) for group_id in range(34)
    )
    result_df = find_neighbours(
        spark.createDataFrame(points), ["family"], SearchConfig(k=2)
    )
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, SearchConfig(k=2))


def test_search_is_exact_when_cells_are_probed_in_batches(spark, monkeypatch):
    points = generate_blobs(groups=1, size=400)
    release_calls = []
    points["embedding"] = list(
        np.random.default_rng(0).integers(9, size=(400, 20)).astype(np.float32)
    )
    monkeypatch.setattr(runtime, "_WAVE_BLOCKS", 0)
    monkeypatch.setattr(runtime, "release_shuffles", release_calls.append)
    result_df = find_neighbours(
        spark.createDataFrame(points), ["family"], SearchConfig(k=4)
    )
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, SearchConfig(k=4))
    assert len(release_calls) > 1


def test_exact_search_prunes_most_cells(spark, small_blocks):
    points_df = spark.createDataFrame(generate_blobs(groups=1))
    index = build_index(
        points_df, Groups.of(points_df, ["family"], "id"), SearchConfig(k=3, probes=1)
    )
    probes_df = index.reachable_cells(points_df.selectExpr("*", "5D AS reach"))
    assert index.cells.largest <= 2 * 48
    assert probes_df.count() < 0.25 * points_df.count() * index.cells.count


@pytest.mark.parametrize(("width", "scale"), [(3, 1e-6), (100, 1.0), (384, 1e6)])
def test_sketches_give_distance_lower_bounds(width, scale):
    rng = np.random.default_rng(width)
    vectors = scale * rng.standard_cauchy((150, width)) * (rng.random((150, 1)) < 0.9)
    axes = np.vstack(
        [np.linalg.qr(rng.normal(size=(width, width))).Q, np.zeros((192, width))]
    )
    points, errors = sketches.decode_sketches(sketches.sketch(vectors, axes[:192]))
    lower_bounds = (
        compute_pairwise_distances(points.astype(float)) - errors - errors[:, None]
    )
    assert (lower_bounds <= compute_pairwise_distances(vectors) * (1 + 1e-9)).all()


def test_sketch_filter_prunes_most_probes_without_false_negatives(
    spark, data_dir, monkeypatch
):
    points = read_saved_embeddings(data_dir).rename(
        columns={"news_id": "id", "field": "family"}
    )
    points, row_counts, original_search_cells = (
        points.assign(stamp=points["id"], seeks=True, offered=True),
        [],
        neighbours._search_cells,
    )

    def search_cells_spy(index, probes_df, search):
        row_counts.extend([probes_df.count(), index.members.count()])
        return original_search_cells(index, probes_df, search)

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    search = SearchConfig(radius=0.4, lag=LagRange(least=1))
    actual = collect_sorted_rows(
        find_neighbours(spark.createDataFrame(points), ["family"], search),
        "id",
        "neighbour",
    )
    assert actual == sorted(
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in find_neighbours_brute_force(points, search)
    )
    assert 0 < max(row_counts) < 0.2 * len(points)


def test_approximate_index_uses_larger_cells_for_large_group(spark, small_blocks):
    points_df = spark.createDataFrame(generate_blobs(groups=1, size=2400))
    assert (
        build_index(
            points_df,
            Groups.of(points_df, ["family"], "id"),
            SearchConfig(k=3, recall=0.99),
        ).sizes.target
        == 24
    )


def test_search_config_rejects_both_k_and_radius():
    with pytest.raises(ValueError, match="either"):
        SearchConfig(k=1, radius=1.0)


def test_single_probe_returns_all_candidates_when_k_exceeds_group_size(
    spark, small_blocks
):
    points = generate_blobs(groups=1, size=120)
    result_df = find_neighbours(
        spark.createDataFrame(points), ["family"], SearchConfig(k=200, probes=1)
    )
    assert collect_sorted_rows(
        result_df, "id", "distance", "neighbour"
    ) == find_neighbours_brute_force(points, SearchConfig(k=200))


def compute_reference_strengths(distances: np.ndarray) -> np.ndarray:
    """Compute membership strengths using a fine grid search over scales instead of bisection."""
    excess = np.maximum(distances - min(distances[distances > 0], default=0), 0)
    target = np.log2(len(distances) + 1)
    scale = 0.001 * distances.sum() / (len(distances) + 1)
    if (excess == 0).sum() < target:
        scale_grid = np.geomspace(1e-7, 10, 20_000)
        scale = max(
            scale,
            np.interp(
                target, np.exp(-excess / scale_grid[:, None]).sum(axis=1), scale_grid
            ),
        )
    return np.exp(-excess / max(scale, 1e-300))


@pytest.mark.parametrize(
    "distances",
    [
        [0.3],
        [0, 0],
        [0.1, 0.4],
        [0.2, 0.2, 0.5],
        [0, 0.5, 0.6, 0.9],
        [0.5, 0.5000001, 0.5000002],
    ],
)
def test_membership_strengths_edge_cases(distances):
    distances = np.array(distances, float)
    np.testing.assert_allclose(
        membership_strengths(distances[None])[0],
        compute_reference_strengths(distances),
        atol=1e-6,
    )
