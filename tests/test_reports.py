from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from newsflow.operators import density
from tests.support import (
    as_pandas,
    matrix,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_exact_density(points: np.ndarray, eval_points: np.ndarray) -> np.ndarray:
    covariance = np.atleast_2d(np.cov(points.T)) * len(points) ** (
        -2 / (points.shape[1] + 4)
    )
    whitening_matrix = np.linalg.cholesky(np.linalg.inv(covariance))
    kernel_sums = sum(
        np.exp(-(((eval_points - point) @ whitening_matrix) ** 2).sum(axis=1) / 2)
        for point in points
    )
    return kernel_sums / len(points) / np.sqrt(np.linalg.det(2 * np.pi * covariance))


def assert_density_grid(
    grid: pd.DataFrame, points: np.ndarray, group_weight: float
) -> None:
    margins = 3 * points.std(axis=0, ddof=1) * len(points) ** (-1 / 6)
    axes = np.linspace(points.min(axis=0) - margins, points.max(axis=0) + margins, 200)
    assert len(grid) == len(grid[["x_index", "y_index"]].drop_duplicates()) == 200 * 200
    np.testing.assert_allclose(
        grid[["x", "y"]],
        np.c_[axes[grid["x_index"], 0], axes[grid["y_index"], 1]],
        atol=1e-9,
    )
    expected = group_weight * compute_exact_density(points, grid[["x", "y"]].to_numpy())
    np.testing.assert_allclose(
        grid["density"], expected, rtol=0, atol=0.004 * expected.max()
    )


def test_kde_of_concentrated_correlated_and_degenerate_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "outliers": np.r_[rng.normal(0, 0.02, (400, 2)), [[5, 5], [-3, 4]]],
        "slanted": rng.normal(size=(300, 2)) @ [[1, -2], [0, 0.03]] + 1000,
        "three": np.array([[0, 0], [1, 0], [0, 1.0]]),
        "line": np.array([[0.1, 0.3], [0.2, 0.6], [0.7, 2.1]]),
        "spot": np.full((5, 2), 0.1),
    }
    rows = [
        ("all", name, *map(float, point))
        for name, points in groups.items()
        for point in points
    ]
    df = spark.createDataFrame(rows, "picture string, name string, x double, y double")

    joint = as_pandas(density.joint_density(df, ["picture", "name"]))
    assert set(joint["name"]) == {"outliers", "slanted", "three"}
    for name, grid in joint.groupby("name"):
        assert_density_grid(grid, groups[name], len(groups[name]) / len(rows))

    marginals = as_pandas(density.marginal_densities(df, ["picture", "name"])).groupby(
        ["name", "axis"]
    )
    assert marginals.size().tolist() == [200] * 8
    for (name, axis), marginal in marginals:
        values = groups[name][:, ["xy".index(axis)]]
        expected = (
            len(values)
            / len(rows)
            * compute_exact_density(values, marginal[["value"]].to_numpy())
        )
        np.testing.assert_allclose(
            marginal["density"], expected, rtol=0, atol=0.004 * expected.max()
        )
