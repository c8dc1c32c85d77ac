"""Hierarchical partitioning of large groups into cells of similar vectors, so a search can prune most cells.

An oversized cell gets up to 256 pivots, and each of its vectors is assigned to the child cell of the nearest
pivot. Two levels scale to a hundred million vectors and three levels to tens of billions. Sampling is used
only to fit the pivots; every vector is assigned to a cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first, lit

from newsflow.arrays import (
    distinct_rows,
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
    to_list_vectors,
)
from newsflow.operators.block_search import LagRange
from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    map_small_groups,
    output_schema,
)
from newsflow.operators.kmeans import fit_block_centres
from newsflow.runtime import Store, materialize
from newsflow.session import get_block_rows, get_broadcast_rows

_MAX_BRANCHES = 256
_MIN_BRANCHES = 8
_SAMPLE_PER_PIVOT = 32
_PIVOT_ITERATIONS = 8
# Each pivot counts as this many rows towards the broadcast limit.
_PIVOT_WEIGHT = 16
# Approximate search increases the cell size once a group would exceed this many cells.
_SMALL_CELLS = 100
_EXTENTS_SCHEMA = (
    "child array<bigint>, leads array<array<double>>, radius array<double>, "
    "earliest array<bigint>, latest array<bigint>"
)


class CellSizes(NamedTuple):
    """Cells of more than ``split_above`` rows are split into cells of about ``target`` rows.

    If ``always_above`` is set, small groups are also split into a few cells, at most one per ``always_above`` rows.
    """

    split_above: int
    target: int
    always_above: int | None = None


def probed_cell_rows(groups: Groups, block: int) -> int:
    """Return the cell size for approximate search: up to half a ``block``, since larger cells need fewer probes."""
    return max(block // 8, min(groups.largest // _SMALL_CELLS, block // 2))


class SplitLevel(NamedTuple):
    """One index level: the ``members`` before the split, the ``parents`` being split, and their ``pivots``."""

    members: DataFrame
    parents: Groups
    pivots: DataFrame

    def is_small(self) -> bool:
        """Return whether the pivots can be broadcast, which avoids shuffling the rows."""
        return (
            self.parents.few
            or _PIVOT_WEIGHT * self.pivots.count()
            <= get_broadcast_rows(self.pivots.sparkSession)
        )

    def apply(
        self, rows: DataFrame, kernel: Callable, extra_schema: str = ""
    ) -> DataFrame:
        is_small = self.is_small()
        groups = self.parents if is_small else Groups.of(rows, self.parents.keys, "id")

        def run_kernel(block: pa.Table, pivots: pa.Table | None) -> Columns:
            return kernel(block, pivots and pivots.sort_by("child"))

        return groups.map(
            rows,
            self.pivots,
            run_kernel,
            output_schema(rows, rows.columns, extra_schema),
            is_small,
        )

    def with_extents(self) -> SplitLevel:
        """Add each child's :class:`_Extents` to its pivot, in one pass over the members."""
        split_members = self.parents.attach(self.members, self.parents.sizes, "semi")
        extents = self.parents.aggregate(
            split_members, _Extents.of, _EXTENTS_SCHEMA, self.pivots
        )
        per_child = extents.selectExpr(
            *self.parents.keys, f"inline(arrays_zip({', '.join(_Extents._fields)}))"
        )
        return self._replace(
            pivots=materialize(
                self.pivots.join(per_child, [*self.parents.keys, "child"])
            )
        )


class _Extents(NamedTuple):
    """Bounds on each child cell's members: radius around its pivot, time range, and margin to every other pivot.

    ``leads`` holds, per pivot, the minimum over members of the squared distance to it minus that to their own pivot.
    """

    child: np.ndarray
    leads: np.ndarray
    radius: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, pivots: pa.Table) -> _Extents:
        pivots = pivots.sort_by("child")
        sq_dists = _squared_pivot_distances(block, pivots)
        timestamps = block["stamp"].to_numpy()
        tolerance = _rounding_tolerance(sq_dists, pivots)
        dtype_info = np.iinfo(timestamps.dtype)
        # A vector equidistant from two pivots may have been assigned to either, so include it in both.
        membership = sq_dists <= sq_dists.min(axis=1, keepdims=True) + tolerance
        extents = [
            (
                (sq_dists[is_member] - sq_dists[is_member, child, None]).min(
                    axis=0, initial=np.inf
                ),
                np.sqrt(sq_dists[is_member, child].max(initial=0) + tolerance),
                timestamps[is_member].min(initial=dtype_info.max),
                timestamps[is_member].max(initial=dtype_info.min),
            )
            for child, is_member in enumerate(membership.T)
        ]
        return cls(pivots["child"].to_numpy(), *map(np.array, zip(*extents)))

    def merge(self, other: _Extents) -> _Extents:
        reducers = (np.minimum, np.maximum, np.minimum, np.maximum)
        return _Extents(
            self.child,
            *(
                func(left, right)
                for func, left, right in zip(reducers, self[1:], other[1:])
            ),
        )

    def result(self) -> Columns:
        return {name: values.tolist() for name, values in self._asdict().items()}


@dataclass(frozen=True)
class CellIndex:
    """Vectors (``id``, ``embedding``) with their assigned ``cell``, and the pivots that route queries to each cell."""

    members: DataFrame
    groups: Groups
    cells: Groups
    levels: list[SplitLevel]
    sizes: CellSizes

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        groups: Groups,
        sizes: CellSizes,
        prune: Callable[[pa.Table], pa.Table] | None = None,
        store: bool | Store = True,
    ) -> CellIndex:
        """Split the groups until the cells have the given ``sizes``.

        Identical vectors always share a cell, so a cell can remain oversized and callers must still process
        it in blocks. ``prune`` can drop rows that the caller does not need from the blocks of such cells.
        If only pivots and counts are needed, disable ``store`` to skip materializing levels that need no shuffle.
        """
        keys = [*groups.keys, "cell"]
        members = vectors.selectExpr("*", "0L AS cell")
        cells = replace(
            groups,
            keys=keys,
            row_id="id",
            sizes=groups.sizes.selectExpr("*", "0L AS cell"),
        )
        max_branches = min(
            _MAX_BRANCHES,
            max(get_block_rows(vectors.sparkSession) // _SAMPLE_PER_PIVOT, 4),
        )

        def assign_child_cells(block: pa.Table, pivots: pa.Table | None) -> Columns:
            if pivots is None:
                return build_output_columns(block)
            block = prune(block) if prune else block
            return build_output_columns(
                block,
                cell=pivots["child"].take(
                    _squared_pivot_distances(block, pivots).argmin(axis=1)
                ),
            )

        levels = []
        for _ in range(
            math.ceil(math.log(max(cells.largest / sizes.target, 1), max_branches)) + 1
        ):
            threshold = sizes.split_above
            n_pivots_expr = f"ceil(group_rows / {sizes.target})"
            if sizes.always_above and not levels:
                threshold = sizes.always_above
                n_pivots_expr = f"greatest({n_pivots_expr}, least(ceil(group_rows / {threshold}), {_MIN_BRANCHES}))"
            if cells.largest <= threshold:
                break
            parents = cells.larger_than(threshold)
            pivots = _choose_pivots(
                members,
                parents,
                f"least({n_pivots_expr}, {max_branches})",
                sizes.target,
            )
            levels.append(SplitLevel(members, parents, pivots))
            if store or prune or not all(level.is_small() for level in levels):
                members = levels[-1].apply(members, assign_child_cells)
            else:
                # Traversing all levels at once uses one Python worker per task; chaining would use one per level.
                ranked = cls(vectors, groups, cells, levels, sizes).ranked_cells(
                    vectors, 1
                )
                members = ranked.selectExpr("* EXCEPT (cells)", "cells[0] AS cell")
            if levels[-1].is_small():
                members, cells = Groups.in_passing(members, keys, "id", store)
            else:
                members = store(members) if callable(store) else materialize(members)
                cells = Groups.of(members, keys, "id")
        return cls(members, groups, cells, levels, sizes)

    @property
    def keys(self) -> list[str]:
        """The key columns of the indexed groups."""
        return self.groups.keys

    def nearest_cells(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query and cell whose probe cost, ``detour``, is at most ``probes``.

        The cost is 1 for the query's own cell, 2 for the next nearest and so on. Costs are multiplied across
        levels.
        """
        return _explode_steps(self._routes(queries, partial(_detours, probes=probes)))

    def ranked_cells(self, queries: DataFrame, probes: int) -> DataFrame:
        """Add ``cells``: each query's :meth:`nearest_cells`, its own cell first. The result is not materialized."""
        if self.levels and all(level.is_small() for level in self.levels):
            level_pivots = (
                level.pivots.withColumn("depth", lit(depth))
                for depth, level in enumerate(self.levels)
            )
            schema = output_schema(queries, queries.columns, "cells array<bigint>")
            traverse = partial(_traverse_tree, probes=probes)
            return self.groups.map(
                queries,
                reduce(DataFrame.union, level_pivots),
                traverse,
                schema,
                small_models=True,
            )
        routes = self._routes(queries, partial(_detours, probes=probes), store=False)
        if len(self.levels) > 1:
            query_cols = (
                first(name).alias(name)
                for name in queries.drop(*self.keys, "id").columns
            )
            routes = routes.groupBy(*self.keys, "id").agg(
                *query_cols, expr("flatten(collect_list(steps)) AS steps")
            )
        sorted_cells = "sort_array(transform(steps, step -> struct(step.detour AS detour, step.cell AS cell))).cell"
        return routes.selectExpr(*queries.columns, f"{sorted_cells} AS cells")

    @property
    def longest_detour(self) -> int:
        """A probe count large enough for :meth:`nearest_cells` to return every cell."""
        return _MAX_BRANCHES ** len(self.levels)

    def reachable_cells(
        self, queries: DataFrame, lag: LagRange | None = None
    ) -> DataFrame:
        """Return one row per query and cell that could contain a vector within the query's ``reach`` and ``lag``.

        Cells are pruned using two lower bounds on distance: the gap between the query and the cell's vectors when
        projected onto the line joining their pivots, and the distance to the cell's bounding sphere.
        """

        def select_children(block: pa.Table, pivots: pa.Table) -> np.ndarray:
            sq_dists = _squared_pivot_distances(block, pivots)
            pivot_vectors = to_matrix(pivots["pivot"])
            nearest = sq_dists.argmin(axis=1)
            tolerance = _rounding_tolerance(sq_dists, pivots)
            margins = (
                to_matrix(pivots["leads"]).T[nearest]
                + sq_dists
                - sq_dists.min(axis=1, keepdims=True)
                - tolerance
            )
            pivot_distances = np.sqrt(
                squared_distances(pivot_vectors, pivot_vectors) + tolerance
            )[nearest]
            projection_bounds = np.divide(
                margins,
                2 * pivot_distances,
                out=np.zeros_like(margins),
                where=margins > 0,
            )
            sphere_bounds = (
                np.sqrt(np.maximum(sq_dists - tolerance, 0))
                - pivots["radius"].to_numpy()
            )
            reachable = (
                np.maximum(projection_bounds, sphere_bounds)
                <= block["reach"].to_numpy()[:, None]
            )
            if lag:
                timestamps = block["stamp"].to_numpy()[:, None]
                reachable &= pivots["earliest"].to_numpy() < timestamps - (
                    lag.least - 1
                )
                if lag.most is not None:
                    reachable &= pivots["latest"].to_numpy() >= timestamps - lag.most
            return reachable

        index_with_extents = replace(
            self, levels=[level.with_extents() for level in self.levels]
        )
        return _explode_steps(index_with_extents._routes(queries, select_children))

    def _routes(
        self, queries: DataFrame, select_children: Callable, store: bool = True
    ) -> DataFrame:
        """Add each query's leaf cells as ``steps``. ``select_children`` returns a cost per pivot, or 0 to skip it."""

        def expand_routes(block: pa.Table, pivots: pa.Table | None) -> Columns:
            if pivots is None:
                rows = np.arange(len(block))
                cells = block["cell"].to_numpy()
                costs = block["detour"].to_numpy()
            else:
                child_costs = select_children(block, pivots)
                rows, pivot_idx = np.nonzero(child_costs)
                cells = pivots["child"].to_numpy()[pivot_idx]
                costs = child_costs[rows, pivot_idx]
            steps = pa.StructArray.from_arrays(
                [cells, costs.astype(np.int64)], ["cell", "detour"]
            )
            return build_output_columns(
                block,
                steps=to_list_array(np.bincount(rows, minlength=len(block)), steps),
            )

        routes = queries.drop("cell").selectExpr(
            "*", "array(struct(0L AS cell, 1L AS detour)) AS steps"
        )
        for level in self.levels:
            expanded = level.apply(
                _explode_steps(routes),
                expand_routes,
                "steps array<struct<cell: bigint, detour: bigint>>",
            )
            routes = expanded.drop("cell", "detour")
            routes = materialize(routes) if store or not level.is_small() else routes
        return routes


def _explode_steps(routes: DataFrame) -> DataFrame:
    return routes.selectExpr("* EXCEPT (steps)", "inline(steps)")


def _traverse_tree(block: pa.Table, tree: pa.Table | None, probes: int) -> Columns:
    """Compute :meth:`CellIndex.ranked_cells` in a single task, given the group's pivots for all levels."""
    rows = np.arange(len(block))
    cells = np.zeros(len(block), np.int64)
    costs = np.ones(len(block), np.int64)
    depths, parents = (
        tree[name].to_numpy() if tree else () for name in ("depth", "cell")
    )
    for depth, parent in sorted(set(zip(depths, parents))):
        if not (in_parent := cells == parent).any():
            continue
        pivots = tree.filter((depths == depth) & (parents == parent)).sort_by("child")
        parent_queries = pa.table(
            {
                "embedding": block["embedding"].take(rows[in_parent]),
                "detour": costs[in_parent],
            }
        )
        child_costs = _detours(parent_queries, pivots, probes)
        query_idx, pivot_idx = np.nonzero(child_costs)
        rows = np.append(rows[~in_parent], rows[in_parent][query_idx])
        cells = np.append(cells[~in_parent], pivots["child"].to_numpy()[pivot_idx])
        costs = np.append(costs[~in_parent], child_costs[query_idx, pivot_idx])
    sorted_cells = cells[np.lexsort((cells, costs, rows))]
    return build_output_columns(
        block,
        cells=to_list_array(np.bincount(rows, minlength=len(block)), sorted_cells),
    )


def _detours(block: pa.Table, pivots: pa.Table, probes: int) -> np.ndarray:
    sq_dists = _squared_pivot_distances(block, pivots)
    nearest = sq_dists.argsort(axis=1, kind="stable")[:, :probes]
    path_costs = block["detour"].to_numpy()[:, None] * np.arange(
        1, nearest.shape[1] + 1
    )
    child_costs = np.zeros(sq_dists.shape, np.int64)
    np.put_along_axis(child_costs, nearest, path_costs * (path_costs <= probes), axis=1)
    return child_costs


def _choose_pivots(
    members: DataFrame, parents: Groups, n_pivots_expr: str, target_rows: int
) -> DataFrame:
    """Fit approximate k-means centroids to a bounded sample of each parent cell, as ``child`` and ``pivot``."""
    keys = parents.keys
    pivot_counts = parents.sizes.selectExpr("*", f"{n_pivots_expr} AS wanted")
    sample = parents.attach(
        members.select(*keys, "id", "embedding"), pivot_counts
    ).filter(f"pmod(xxhash64(id, cell), group_rows) < wanted * {_SAMPLE_PER_PIVOT}")

    def fit_pivots(table: pa.Table, group_slices: list[slice]):
        for group_slice in group_slices:
            block = table[group_slice]
            vectors = to_matrix(block["embedding"])
            vectors = vectors[distinct_rows(vectors)[0]].astype(np.float64)
            pivots, _ = fit_block_centres(
                vectors,
                np.ones(len(vectors)),
                block["wanted"][0].as_py(),
                0,
                starts=1,
                iterations=_PIVOT_ITERATIONS,
            )
            child_ids = (
                block["cell"][0].as_py() * _MAX_BRANCHES + 1 + np.arange(len(pivots))
            )
            yield build_output_columns(
                block[: len(pivots)], child=child_ids, pivot=to_list_vectors(pivots)
            )

    schema = output_schema(members, keys, "child bigint, pivot array<double>")
    return parents.keep(
        map_small_groups(
            sample,
            keys,
            fit_pivots,
            schema,
            parents.rows * _SAMPLE_PER_PIVOT // target_rows,
        )
    )


def _squared_pivot_distances(block: pa.Table, pivots: pa.Table) -> np.ndarray:
    return squared_distances(
        to_matrix(block["embedding"]).astype(np.float64), to_matrix(pivots["pivot"])
    )


def _rounding_tolerance(sq_dists: np.ndarray, pivots: pa.Table) -> float:
    """Return a conservative bound on the rounding error in ``sq_dists`` from :func:`_squared_pivot_distances`."""
    return 1e-9 * (squared_norms(to_matrix(pivots["pivot"])).max() + sq_dists.max())
