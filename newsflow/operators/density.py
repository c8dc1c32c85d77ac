"""Per-group Gaussian kernel density estimation (KDE) of 2D points, using Scott's rule for the bandwidth.

Points are first binned into cells an eighth of a bandwidth wide, each represented by its centroid. This takes one
aggregation with a map-side combine, and the error is under 0.4% of the peak density. Each bin then contributes only
to nearby grid points, so the remaining work scales with the cube root of the number of points.

In both functions, the last of ``keys`` identifies a group within a plot, and the others identify the plot. Each
density is scaled by its group's fraction of the plot's points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsflow.runtime import lookup_side, ship_package, task_count

GRID_POINTS = 200

# In kernel standard deviations: the grid padding around the points, the bin size, and the distance beyond which
# a kernel is truncated to 0 (it is under 4e-6 of its peak there).
_GRID_PADDING_BANDWIDTHS = 3
_BIN_SIZE_BANDWIDTHS = 1 / 8
_KERNEL_CUTOFF_BANDWIDTHS = 5
_STRIPS_PER_TASK = 32
# Clamp exponents to avoid slow subnormal arithmetic. Terms this small do not affect the sums.
_MIN_EXPONENT = -60
# Points are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def joint_density(
    points: DataFrame, keys: Sequence[str], grid: int = GRID_POINTS
) -> DataFrame:
    """Estimate the ``density`` of (``x``, ``y``) at ``grid`` by ``grid`` points, indexed by ``x_index``, ``y_index``.

    Groups with fewer than three points, or whose points are all collinear, produce no rows.
    """
    kde_params = lookup_side(
        _compute_kde_params(
            points, keys, ["x", "y"], -1 / 6, grid, "covar_samp(x, y) AS covariance"
        )
        .selectExpr("*", "try_divide(covariance, x_spread * y_spread) AS tilt")
        .where(f"n >= 3 AND 1 - tilt * tilt > {_COLLINEARITY_TOLERANCE}")
        .selectExpr(
            "*",
            "sqrt(1 - tilt * tilt) AS girth",
            "monotonically_increasing_id() AS kernel",
        )
    )
    # In the whitened coordinates (u, v), measured from the grid origin, the kernel is isotropic with unit variance.
    bins = (
        points.join(kde_params, list(keys))
        .selectExpr("*", "(x - x_start) / x_width AS u")
        .selectExpr("kernel", "u", "((y - y_start) / y_width - tilt * u) / girth AS v")
        .groupBy(
            "kernel",
            expr(f"floor(u / {_BIN_SIZE_BANDWIDTHS}D) AS strip"),
            expr(f"floor(v / {_BIN_SIZE_BANDWIDTHS}D)"),
        )
        .agg(expr("count(*) AS mass"), expr("avg(u) AS u"), expr("avg(v) AS v"))
    )
    partitioned_bins = bins.repartition(
        task_count(points.sparkSession), "kernel", expr(f"strip DIV {_STRIPS_PER_TASK}")
    )
    ship_package(points.sparkSession)
    partial_sums = (
        partitioned_bins.join(kde_params, "kernel")
        .selectExpr(
            "kernel",
            "mass",
            "u",
            "v",
            "x_step / x_width AS u_step",
            "y_step / y_width / girth AS v_step",
            "tilt / girth AS shear",
        )
        .mapInPandas(
            partial(_sum_kernels, grid=grid),
            "kernel bigint, x_index int, heights array<float>",
        )
    )
    zeros = kde_params.selectExpr(
        "kernel", f"explode(sequence(0, {grid - 1}))", f"array_repeat(0F, {grid})"
    )
    sums = (
        partial_sums.union(zeros)
        .selectExpr("kernel", "x_index", "posexplode(heights) AS (y_index, height)")
        .groupBy("kernel", "x_index", "y_index")
        .agg(expr("sum(height) AS height"))
    )
    return sums.join(kde_params, "kernel").selectExpr(
        *keys,
        "x_index",
        "y_index",
        "x_start + x_index * x_step AS x",
        "y_start + y_index * y_step AS y",
        "height / (picture_points * 2 * pi() * x_width * y_width * girth) AS density",
    )


def marginal_densities(
    points: DataFrame, keys: Sequence[str], grid: int = GRID_POINTS
) -> DataFrame:
    """Estimate the ``density`` per ``axis`` (``x`` or ``y``) at ``grid`` points, each with an ``index`` and ``value``.

    A group with fewer than two distinct values on an axis produces no rows for that axis.
    """
    keys = ["axis", *keys]
    values = points.selectExpr(*keys[1:], "stack(2, 'x', x, 'y', y) AS (axis, x)")
    kde_params = lookup_side(
        _compute_kde_params(values, keys, ["x"], -1 / 5, grid).where("x_width > 0")
    )
    bins = (
        values.join(kde_params, keys)
        .groupBy(
            *keys, expr(f"floor((x - x_start) / x_width / {_BIN_SIZE_BANDWIDTHS}D)")
        )
        .agg(expr("count(*) AS mass"), expr("avg(x) AS x"))
    )
    contribution_sql = "mass * exp(-pow((value - x) / x_width, 2) / 2) / (picture_points * sqrt(2 * pi()) * x_width)"
    return (
        bins.join(kde_params, keys)
        .selectExpr("*", f"explode(sequence(0, {grid - 1})) AS index")
        .selectExpr("*", "x_start + index * x_step AS value")
        .groupBy(*keys[1:], "axis", "index", "value")
        .agg(expr(f"sum({contribution_sql}) AS density"))
    )


def _compute_kde_params(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    exponent: float,
    grid: int,
    *extra_aggs: str,
) -> DataFrame:
    """Compute the standard deviation, bandwidth (``width``), and grid start and step for each group and axis."""
    agg_exprs = ["count(*) AS n", *extra_aggs]
    for axis in axes:
        bandwidth = f"stddev_samp({axis}) * pow(count(*), {exponent}D)"
        agg_exprs += [
            f"stddev_samp({axis}) AS {axis}_spread",
            f"{bandwidth} AS {axis}_width",
            f"min({axis}) - {_GRID_PADDING_BANDWIDTHS} * {bandwidth} AS {axis}_start",
            f"(max({axis}) - min({axis}) + {2 * _GRID_PADDING_BANDWIDTHS} * {bandwidth}) / {grid - 1} AS {axis}_step",
        ]
    group_stats = points.groupBy(*keys).agg(*map(expr, agg_exprs))
    return group_stats.withColumn(
        "picture_points", F.sum("n").over(Window.partitionBy(*keys[:-1]))
    )


def _sum_kernels(batches: Iterator[pd.DataFrame], grid: int) -> Iterator[pd.DataFrame]:
    """Sum the kernel contributions of each batch of bins to nearby grid columns."""
    for batch in batches:
        for kernel_id, bins in batch.sort_values("u").groupby("kernel"):
            u, v, mass = (bins[name].to_numpy() for name in ("u", "v", "mass"))
            u_step, v_step, shear = bins[["u_step", "v_step", "shear"]].iloc[0]
            partial_sums = {}
            for x_index, grid_u in enumerate(np.arange(grid) * u_step):
                in_range = slice(
                    *np.searchsorted(
                        u,
                        [
                            grid_u - _KERNEL_CUTOFF_BANDWIDTHS,
                            grid_u + _KERNEL_CUTOFF_BANDWIDTHS,
                        ],
                    )
                )
                if in_range.start < in_range.stop:
                    v_offsets = (
                        np.arange(grid) * v_step - shear * grid_u - v[in_range, None]
                    ).astype(np.float32)
                    weights = mass[in_range] * np.exp(
                        -((u[in_range] - grid_u) ** 2) / 2
                    )
                    kernel_values = np.exp(
                        np.maximum(v_offsets * v_offsets / -2, _MIN_EXPONENT)
                    )
                    partial_sums[x_index] = weights.astype(np.float32) @ kernel_values
            if partial_sums:
                yield pd.DataFrame(
                    {
                        "kernel": kernel_id,
                        "x_index": list(partial_sums),
                        "heights": list(partial_sums.values()),
                    }
                )
