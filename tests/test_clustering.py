from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from newsflow.operators import kmeans
from newsflow.operators.groups import Groups
from tests.support import (
    compute_pairwise_distances,
    as_pandas,
    assert_converged_clusters,
    matrix,
    collect_sorted_rows,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("families", [1, 36])
def test_sketched_kmeans_converges_on_full_dataset(spark, small_blocks, families):
    rng = np.random.default_rng(3)
    group_ids = np.where(rng.random(3000) < 0.5, 0, rng.integers(families, size=3000))
    overlapping_points = rng.normal(size=(3000, 2)) + rng.integers(
        3, size=(3000, 1)
    ) * [2.0, 1.0]
    df = spark.createDataFrame(
        pd.DataFrame(
            {
                "family": group_ids,
                "news_id": range(3000),
                "point": list(overlapping_points),
            }
        )
    )
    result = as_pandas(kmeans.cluster(df, Groups.of(df, ["family"]), "point", 3))
    assert len(result) == 3000
    for _, group in result.groupby("family"):
        centroids = assert_converged_clusters(
            matrix(group["point"]), group["cluster"], 3
        )
        np.testing.assert_allclose(
            matrix(group["centre"]), centroids[group["cluster"]], atol=1e-9
        )


def test_clustering_is_partition_invariant_for_groups_above_sample_size(spark):
    points = np.random.default_rng(5).normal(size=(60_000, 2)) * [2.0, 1.0]
    df = spark.createDataFrame(
        pd.DataFrame({"family": 0, "news_id": range(60_000), "point": list(points)})
    )
    draws = np.array(
        collect_sorted_rows(
            df.select("news_id", kmeans.random_draw_column("news_id", 0))
        )
    )[:, 1]
    expected = kmeans.cluster_block(points, draws, 4, 0)
    for num_partitions in (3, 7):
        repartitioned_df = df.repartition(num_partitions).checkpoint()
        labels = collect_sorted_rows(
            kmeans.cluster(
                repartitioned_df, Groups.of(repartitioned_df, ["family"]), "point", 4
            ),
            "news_id",
            "cluster",
        )
        assert labels == list(enumerate(expected))
    centroids = np.array([points[expected == label].mean(axis=0) for label in range(4)])
    assert (
        compute_pairwise_distances(centroids, points).argmin(axis=0) == expected
    ).mean() > 0.999


def test_tiny_outlier_cluster_gets_centroid_regardless_of_partitioning(spark):
    x, y = (f"xxhash64(id, {axis}) / pow(2, 63)" for axis in range(2))
    point_expr = (
        f"array({x} + 3 * (id % 3) + if(id % 100000 = 77, 5000, 0), {y}) AS point"
    )
    fitted_centroids = []
    for num_partitions in (2, 9):
        df = spark.range(400_000, numPartitions=num_partitions).selectExpr(
            "0 AS family", "id AS news_id", point_expr
        )
        fitted_centroids.append(
            kmeans.fit_kmeans(df, Groups.of(df, ["family"]), "point", 4).first()[
                "centres"
            ]
        )
    np.testing.assert_allclose(fitted_centroids[0], fitted_centroids[1], atol=1e-9)
    np.testing.assert_allclose(
        np.array(fitted_centroids[0])[:, 0], [0, 3, 6, 5003], atol=0.05, rtol=1e-3
    )


def test_rare_points_among_many_duplicates_get_separate_clusters(spark):
    df = spark.range(200_000).selectExpr(
        "0 AS family", "id AS news_id", "array(double(least(id, 3))) AS point"
    )
    clustered_df = kmeans.cluster(df, Groups.of(df, ["family"]), "point", 4)
    assert collect_sorted_rows(clustered_df.groupBy("cluster").count()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 199_997),
    ]


def check_and_assign_clusters(clusters: pd.DataFrame, points: np.ndarray) -> np.ndarray:
    """Assign each point to its nearest reported centroid and assert that each centroid is its cluster's mean."""
    centroids = (
        clusters.drop_duplicates("cluster")
        .sort_values("cluster")[["centre0", "centre1"]]
        .to_numpy()
    )
    labels = compute_pairwise_distances(centroids, points).argmin(axis=0)
    np.testing.assert_allclose(
        assert_converged_clusters(points, labels, len(centroids)), centroids, atol=1e-9
    )
    return labels
