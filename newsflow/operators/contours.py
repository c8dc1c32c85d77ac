"""Contour lines of gridded densities, at levels that each enclose a fixed fraction of the mass.

As in :mod:`newsflow.operators.density`, the last of the ``keys`` identifies a group within a plot, and the others
identify the plot. Groups in the same plot share their levels so that their contours are comparable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, desc, expr

from newsflow.runtime import lookup_side, ship_package

LEVELS = 9

_MAX_ENCLOSED_FRACTION = 0.95
_LINES_TYPE = pa.list_(pa.list_(pa.list_(pa.float64())))
# Cell edges as (start corner, end corner, axis), counterclockwise from the bottom.
_CELL_EDGES = (
    ("low.here", "high.here", 0),
    ("high.here", "high.up", 1),
    ("low.up", "high.up", 0),
    ("low.here", "low.up", 1),
)


def contour_levels(
    grids: DataFrame, plot_keys: Sequence[str], num_levels: int = LEVELS
) -> DataFrame:
    """Compute the density ``threshold`` per plot and ``level`` that encloses a ``share`` of the mass, from 95% down."""
    plot_window = Window.partitionBy(*plot_keys)
    cumulative_window = plot_window.orderBy(desc("density")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grids.withColumns(
            {
                "enclosed": F.sum("density").over(cumulative_window),
                "total": F.sum("density").over(plot_window),
            }
        )
        .selectExpr("*", f"explode(sequence(0, {num_levels - 1:d})) AS level")
        .selectExpr(
            "*", f"{_MAX_ENCLOSED_FRACTION}D * (1 - level / {num_levels:d}) AS share"
        )
        .filter("enclosed >= share * total")
        .groupBy(*plot_keys, "level", "share")
        .agg(expr("max(density) AS threshold"))
    )


def contour_lines(
    grids: DataFrame, keys: Sequence[str], num_levels: int = LEVELS
) -> DataFrame:
    """Trace the ``lines`` (possibly empty) for each group of the materialized ``grids`` at its :func:`contour_levels`.

    A line is a list of ``[x, y]`` vertices, one per cell edge that crosses the threshold. It is closed by repeating
    its first vertex, unless both ends lie on the grid boundary. Lines never intersect.
    """
    keys, plot_keys = list(keys), list(keys[:-1])
    thresholds = lookup_side(contour_levels(grids, plot_keys, num_levels))
    ship_package(grids.sparkSession)

    @arrow_udf("array<array<array<double>>>")
    def trace_contours(segments: pa.Array) -> pa.Array:
        # Convert one level at a time: segments use far more memory as Python objects than in Arrow.
        chunks = (
            pa.array([_stitch_segments(level_segments.as_py() or [])], _LINES_TYPE)
            for level_segments in segments
        )
        return pa.chunked_array(chunks, _LINES_TYPE).combine_chunks()

    segments_by_level = _marching_squares_segments(
        _build_grid_cells(grids, keys).join(thresholds, plot_keys)
    ).groupBy(*keys, "level")
    group_levels = grids.select(*keys).distinct().join(thresholds, plot_keys)
    joined = group_levels.join(
        segments_by_level.agg(collect_list("segment").alias("segments")),
        [*keys, "level"],
        "left",
    )
    return joined.select(
        *keys, "level", "share", "threshold", trace_contours("segments").alias("lines")
    )


def _build_grid_cells(grids: DataFrame, keys: list[str]) -> DataFrame:
    """Return each cell's corners: ``here`` (bottom) and ``up`` (top) on its ``low`` and ``high`` x sides."""
    keys_sql = ", ".join(keys)
    corner_sql = "struct(x_index, y_index, x, y, density)"
    upper_corner_sql = (
        f"lead({corner_sql}) OVER (PARTITION BY {keys_sql}, x_index ORDER BY y_index)"
    )
    return (
        grids.selectExpr(
            *keys,
            "x_index",
            "y_index",
            f"struct({corner_sql} AS here, {upper_corner_sql} AS up) AS low",
        )
        .selectExpr(
            "*",
            f"lead(low) OVER (PARTITION BY {keys_sql}, y_index ORDER BY x_index) AS high",
        )
        .filter("high.up IS NOT NULL")
    )


def _marching_squares_segments(cells: DataFrame) -> DataFrame:
    """Pair each cell's edge crossings into ``segment`` rows, resolving saddles by the cell's mean density."""

    def build_crossing_sql(start: str, end: str, axis: int) -> str:
        fraction = f"(threshold - {start}.density) / ({end}.density - {start}.density)"
        coords = ", ".join(
            f"{start}.{name} + {fraction} * ({end}.{name} - {start}.{name})"
            for name in "xy"
        )
        edge_id = (
            f"shiftleft(bigint({start}.x_index), 32) + 2 * {start}.y_index + {axis}"
        )
        crosses_threshold = (
            f"({start}.density > threshold) != ({end}.density > threshold)"
        )
        return f"if({crosses_threshold}, struct({edge_id} AS side, array({coords}) AS place), NULL)"

    corners = [
        f"{side}.{corner}.density"
        for side in ("low", "high")
        for corner in ("here", "up")
    ]
    connects_first_pair = (
        f"(({' + '.join(corners)}) / 4 > threshold) = (low.here.density > threshold)"
    )
    return (
        cells.filter(
            f"least({', '.join(corners)}) <= threshold AND greatest({', '.join(corners)}) > threshold"
        )
        .selectExpr(
            "*",
            f"array_compact(array({', '.join(build_crossing_sql(*edge) for edge in _CELL_EDGES)})) AS at",
        )
        .selectExpr(
            "*",
            f"""explode(CASE WHEN size(at) = 2 THEN array(at)
                             WHEN {connects_first_pair} THEN array(slice(at, 1, 2), slice(at, 3, 2))
                             ELSE array(slice(at, 2, 2), array(at[3], at[0])) END) AS segment""",
        )
    )


def _stitch_segments(segments: list[list[dict]]) -> list[list[list[float]]]:
    """Join segments that share a cell edge into polylines, tracing open lines first and then closed loops."""
    coords, adjacency = {}, defaultdict(set)
    for segment in segments:
        for endpoint, other in (segment, segment[::-1]):
            coords[endpoint["side"]] = endpoint["place"]
            adjacency[endpoint["side"]].add(other["side"])
    lines = []
    for start_edge in sorted(
        adjacency, key=lambda edge_id: (len(adjacency[edge_id]), edge_id)
    ):
        path = [start_edge]
        while adjacency[path[-1]]:
            path.append(min(adjacency[path[-1]]))
            adjacency[path[-2]].remove(path[-1])
            adjacency[path[-1]].remove(path[-2])
        if len(path) > 1:
            lines.append([coords[edge_id] for edge_id in path])
    return lines
