"""Compare connected components and their spectral embeddings with dense-matrix reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from newsflow.operators.components import connected_components
from newsflow.operators.groups import Groups
from newsflow.operators.sparse import SparseMatrix
from newsflow.operators.spectral import spectral_coordinates
from tests.support import as_pandas, matrix, collect_sorted_rows

EDGES_SCHEMA = "family int, id_a bigint, id_b bigint, weight double"


def assert_spectra(points: pd.DataFrame, edges: list[tuple]) -> None:
    """Assert that ``points(id, component, points, spectral, eigenvalues)`` matches the components and Laplacian eigenpairs of ``edges``."""
    points = points.sort_values("id")
    ids = points["id"].to_numpy()
    weights = np.zeros((len(points), len(points)))
    for src, dst, weight in edges:
        weights[tuple(np.searchsorted(ids, [[src, dst], [dst, src]]))] = weight
    reachable = (weights + np.eye(len(ids))) > 0
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    assert points["component"].tolist() == ids[reachable.argmax(axis=1)].tolist()
    assert points["points"].tolist() == reachable.sum(axis=1).tolist()

    for mask in np.unique(reachable, axis=0):
        component = points[mask]
        adjacency = weights[np.ix_(mask, mask)]
        if len(component) < 4:
            assert component[["spectral", "eigenvalues"]].isna().all(axis=None)
            continue
        sqrt_degrees = np.sqrt(adjacency.sum(axis=1))
        laplacian = np.eye(len(component)) - adjacency / np.outer(
            sqrt_degrees, sqrt_degrees
        )
        eigenvectors = matrix(component["spectral"])
        eigenvalues = np.linalg.eigvalsh(laplacian)[1:3]
        basis = np.column_stack(
            [sqrt_degrees / np.linalg.norm(sqrt_degrees), eigenvectors]
        )
        assert np.abs(matrix(component["eigenvalues"]) - eigenvalues).max() < 1e-4
        assert (
            np.linalg.norm(
                laplacian @ eigenvectors - eigenvalues * eigenvectors, axis=0
            ).max()
            < 5e-4
        )
        np.testing.assert_allclose(basis.T @ basis, np.eye(3), atol=1e-5)


def test_rings_stars_and_weak_bridges_in_one_disconnected_graph(spark, any_blocks):
    ring = [(n, (n + step) % 60, 1.0) for n in range(60) for step in (1, 2, 3)]
    star = [(100, n, 0.5) for n in range(101, 400)]
    two_stars = [(500, 501, 0.002), *((500 + n % 2, n, 1.0) for n in range(502, 560))]
    clique = [(a, b, 1.0) for a in range(600, 618) for b in range(600, a)]
    paths = [(-1, -2, 1.0), (-3, -2, 0.1), *((n, n + 1, 1.0) for n in (700, 701, 702))]
    edges = [*ring, *star, *two_stars, *clique, *paths]
    rows = [*((0, *edge) for edge in edges), (1, 0, 100, 1.0)]
    points = as_pandas(
        spectral_coordinates(spark.createDataFrame(rows, EDGES_SCHEMA), ["family"])
    )
    assert_spectra(points[points["family"] == 0], edges)
    assert_spectra(points[points["family"] == 1], [(0, 100, 1.0)])


def test_tiled_matrix_product_shuffles_only_vectors_and_partial_sums(
    spark, small_blocks
):
    rng = np.random.default_rng(0)
    dense = rng.random((900, 900)) * (rng.random((900, 900)) < 0.01)
    block = rng.normal(size=(900, 3))
    dense[:, 7] = dense[np.diag_indices(900)] = 0.5
    rows, columns = np.nonzero(dense)
    entries = pd.DataFrame(
        {"family": 0, "row": rows, "column": columns, "value": dense[rows, columns]}
    )
    vectors_df = spark.createDataFrame(
        pd.DataFrame({"family": 0, "id": range(900), "block": list(block)})
    )
    product_df = SparseMatrix(
        spark.createDataFrame(entries), Groups.of(vectors_df, ["family"], "id")
    ).times(vectors_df, "2D")
    assert (
        product_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    np.testing.assert_allclose(
        matrix(as_pandas(product_df).sort_values("id")["block"]),
        dense @ block + 2 * block,
    )


def test_connected_components_spanning_many_partitions(spark, small_blocks):
    node_ids = np.random.default_rng(0).permutation(3200).tolist()
    edges = [(0, node_ids[n], node_ids[n + 2], 1.0) for n in range(3198)] + [
        (0, node_ids[0], n, 1.0) for n in node_ids[4::4]
    ]
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, EDGES_SCHEMA), ["family"]),
        "id",
        "component",
    )
    assert actual == sorted(
        (n, min(component))
        for component in (node_ids[::2], node_ids[1::2])
        for n in component
        if n != min(component)
    )
