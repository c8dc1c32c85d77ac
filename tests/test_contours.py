"""Tests comparing contour lines with the threshold crossings between adjacent grid points."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from newsflow.operators.contours import contour_lines
from tests.support import as_pandas, matrix, collect_sorted_rows


def make_density_grid(
    plot_name: str, group: int, densities: np.ndarray
) -> pd.DataFrame:
    x_index, y_index = np.indices(densities.shape).reshape(2, -1)
    coordinates = {
        "x_index": x_index,
        "y_index": y_index,
        "x": 1.0 * x_index,
        "y": 1.0 * y_index,
    }
    return pd.DataFrame(
        {
            "picture": plot_name,
            "sign": group,
            **coordinates,
            "density": densities.ravel(),
        }
    )


def assert_valid_contours(contours: pd.DataFrame, grids: pd.DataFrame) -> None:
    """Assert that each level encloses its share of the total density and that its lines are well formed.

    Lines must visit every crossing once, advance one cell at a time, and either close or end on the grid boundary.
    """
    densities_desc = np.sort(grids["density"])[::-1]
    assert len(contours) == 9 * grids["sign"].nunique()
    for row in contours.itertuples():
        assert row.share == pytest.approx(0.95 * (1 - row.level / 9))
        cutoff_index = np.searchsorted(
            densities_desc.cumsum(), row.share * densities_desc.sum()
        )
        assert row.threshold == pytest.approx(densities_desc[cutoff_index], rel=1e-3)
        grid = grids[grids["sign"] == row.sign].pivot(
            index="x", columns="y", values="density"
        )
        points = np.stack(np.meshgrid(grid.index, grid.columns, indexing="ij"), axis=2)
        densities = grid.to_numpy()
        threshold, crossings = (
            densities_desc[np.abs(densities_desc - row.threshold).argmin()],
            [],
        )
        for low, high in ((np.s_[:-1], np.s_[1:]), (np.s_[:, :-1], np.s_[:, 1:])):
            crossed = (densities[low] > threshold) != (densities[high] > threshold)
            fraction = (threshold - densities[low][crossed]) / (
                densities[high] - densities[low]
            )[crossed]
            crossings.extend(
                points[low][crossed]
                + fraction[:, None] * (points[high] - points[low])[crossed]
            )

        vertices, step = [], points[1, 1] - points[0, 0]
        for line in map(matrix, row.lines):
            is_open = (line[0] != line[-1]).any() or len(line) < 5
            assert (np.abs(np.diff(line, axis=0)) <= step * (1 + 1e-9)).all()
            for endpoint in line[[0, -1]] if is_open else ():
                assert np.isclose(endpoint, [points[0, 0], points[-1, -1]]).any()
            vertices.extend(line if is_open else line[1:])
        actual, expected = (
            np.sort(np.reshape(coords, (-1, 2)) / step, axis=0)
            for coords in (vertices, crossings)
        )
        np.testing.assert_allclose(actual, expected, atol=0.02)


def test_contours_handle_saddles_boundaries_and_flat_group(spark):
    grids = pd.concat(
        [
            make_density_grid("a", 0, np.random.default_rng(0).random((14, 9))),
            make_density_grid("a", 1, np.zeros((3, 3))),
        ]
    )
    contours = as_pandas(
        contour_lines(spark.createDataFrame(grids), ["picture", "sign"])
    )
    assert_valid_contours(contours, grids)
    assert (contours["lines"].map(len) > 0).equals(contours["sign"] == 0)


def test_gaussian_contours_are_circles_enclosing_expected_mass(spark):
    squared_radii = ((np.indices((101, 101)) - 50.2) ** 2).sum(axis=0)
    grids = pd.concat(
        [
            make_density_grid("low", 0, np.exp(-squared_radii / 200)),
            make_density_grid("high", 0, 7 * np.exp(-squared_radii / 200)),
        ]
    )
    for share, (line,) in collect_sorted_rows(
        contour_lines(spark.createDataFrame(grids), ["picture", "sign"]),
        "share",
        "lines",
    ):
        assert line[0] == line[-1]
        np.testing.assert_allclose(
            1 - np.exp(-((matrix(line) - 50.2) ** 2).sum(axis=1) / 200),
            share,
            atol=0.01,
        )
