"""Per-group sparse matrices stored as tables, and their leading eigenvectors computed by block power iteration.

Each matrix is bucketed once into tiles with a bounded number of columns and is never shuffled again. To multiply, each
tile receives its slice of the vectors and sends partial sums to the tiles that own the output rows, so neither a matrix
nor a vector has to fit in memory on one machine.

The eigensolver repeatedly multiplies a small block of random vectors, which converges to the leading eigenspace.
Between iterations, a Rayleigh-Ritz step uses the block's inner products (a few hundred numbers per group) to compute
the Ritz vectors and their exact residuals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from newsflow.arrays import to_matrix, to_list_vectors
from newsflow.operators.groups import (
    Columns,
    Groups,
    map_cogroups,
    build_output_columns,
    grouped,
    output_schema,
)
from newsflow.runtime import (
    as_files,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release_shuffles,
    task_count,
)
from newsflow.session import get_block_rows, get_broadcast_rows
from newsflow.sources.stages import save_bucketed

_MAX_ITERATIONS = 200
# A linear combination of unit columns with a squared norm below this is treated as rounding error.
_RANK_TOLERANCE = 1e-10
_RITZ_SCHEMA = "mixing array<array<double>>, values array<double>, settled boolean"
# Matrix columns per tile, as a multiple of the configured block size.
_TILE_BLOCKS = 8
_SUBMATRIX_SCHEMA = "rows binary, places binary, columns binary, values binary"


class SparseMatrix:
    """One square matrix per group, built from ``entries(keys, row, column, value)`` with integer ids.

    To limit skew, a column with more entries than the tile width is distributed across all tiles.
    """

    def __init__(self, entries: DataFrame, groups: Groups):
        tile_width = _TILE_BLOCKS * get_block_rows(entries.sparkSession)
        keys = groups.keys
        self._groups = groups
        self._tiles = groups.block_counts("tiles", tile_width)
        self._buckets = max(
            task_count(entries.sparkSession), 2 * groups.rows // tile_width
        )
        column_lengths = entries.groupBy(*keys, col("column").alias("id")).agg(
            expr("count(*) AS length")
        )
        self._long, [self._long_count] = materialize_with_metrics(
            column_lengths.filter(f"length > {tile_width}"), "count(*)"
        )

        tiled = self._placed(entries.withColumnRenamed("column", "id")).selectExpr(
            "*",
            "pmod(xxhash64(if(length IS NULL, id, row)), tiles) AS tile",
            "pmod(xxhash64(row), tiles) AS target",
        )
        submatrix_keys = [*keys, "tile", "target"]
        submatrices = grouped(
            tiled,
            submatrix_keys,
            _pack_submatrix,
            output_schema(tiled, submatrix_keys, _SUBMATRIX_SCHEMA),
            _TILE_BLOCKS * groups.rows // tile_width,
        )
        self._pieces = save_bucketed(submatrices, [*keys, "tile"], self._buckets)

    def times(self, vectors: DataFrame, diagonal_shift: str = "0D") -> DataFrame:
        """Multiply by ``vectors(keys, id, block)``. Extra columns must be constant per group and are passed through.

        ``diagonal_shift`` is a SQL expression over those columns that is added to every stored diagonal entry.
        """
        tile_keys = [*self._groups.keys, "tile"]
        constant_cols = vectors.drop("id", "block").columns
        tile_ids_sql = "if(length IS NULL, array(pmod(xxhash64(id), tiles)), sequence(0L, tiles - 1))"
        tiled = self._placed(vectors).selectExpr(
            *vectors.columns,
            f"{diagonal_shift} AS shift",
            f"explode({tile_ids_sql}) AS tile",
        )
        partial_sums = map_cogroups(
            tiled.repartition(self._buckets, *tile_keys).groupBy(*tile_keys),
            self._pieces.toDF(*self._pieces.columns).groupBy(*tile_keys),
            _partial_sums,
            output_schema(tiled, [*constant_cols, "tile"], "rows binary, sums binary"),
        )
        return grouped(
            partial_sums,
            tile_keys,
            _merge_partial_sums,
            output_schema(vectors, [*constant_cols, "id", "block"]),
            2 * self._buckets,
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the group's number of ``tiles`` and the ``length`` of matrix column ``id`` (null unless it is skewed)."""
        rows = self._groups.attach(rows, self._tiles)
        if not self._long_count:
            return rows.selectExpr("*", "bigint(NULL) AS length")
        skewed_columns = broadcast_if_small(
            self._long.toDF(*self._long.columns), self._long_count
        )
        return rows.join(skewed_columns, [*self._groups.keys, "id"], "left")


@dataclass(frozen=True)
class EigensolverConfig:
    """Settings for computing ``count`` eigenvectors with residuals of at most ``absolute + relative * eigenvalue``.

    The first ``known`` columns of the block are known eigenvectors, which are excluded from the result. If
    ``negligible`` is set, eigenvalues up to ``negligible`` times the row count indicate rank deficiency, and they and
    their eigenvectors are returned as zeros.
    """

    count: int
    absolute: float = 0.0
    relative: float = 0.0
    known: int = 0
    negligible: float | None = None


def random_block_sql(row_id: str, width: int, seed: int) -> str:
    """Return SQL for ``width`` pseudorandom values in [-1, 1] that depend only on the row id and ``seed``."""
    return f"transform(sequence(1, {width:d}), place -> xxhash64({row_id}, place, {seed:d}L) / pow(2, 63))"


def chebyshev_roots(degree: int) -> np.ndarray:
    """Return the roots of the Chebyshev polynomial on [0, 1], which is smallest there and grows fastest outside.

    The roots are reordered to separate adjacent ones, so that no partial product grows large.
    """
    order = np.argsort(np.arange(degree) * (np.sqrt(5) - 1) / 2 % 1)
    return (1 + np.cos(np.pi * (order + 0.5) / degree)) / 2


def leading_eigenvectors(
    initial_block: DataFrame,
    groups: Groups,
    multiply: Callable[[DataFrame], DataFrame],
    apply_filter: Callable[[DataFrame], DataFrame],
    config: EigensolverConfig,
) -> DataFrame:
    """Compute each group's leading unit eigenvectors, starting from ``initial_block(keys, id, block)``.

    Returns each row's eigenvector entries as ``vectors`` and the eigenvalues as ``values``.

    ``multiply`` applies each group's symmetric matrix, and ``apply_filter`` applies a polynomial of it that amplifies
    the largest eigenvalues. After the first iteration, the filter also receives the matrix-block product ``image`` and
    the estimated ``values`` in descending order. A group stops iterating once it has converged.
    """
    keys, converged_dfs = groups.keys, []
    null_cols = (
        f"CAST(NULL AS array<double>) AS {name}" for name in ("image", "values")
    )
    state = initial_block.selectExpr(*keys, "id", "block", *null_cols)
    schema = output_schema(
        state, [*keys, "id", "image", "values"], "block array<double>, settled boolean"
    )
    for iteration in range(_MAX_ITERATIONS):

        def compute_inner_products(
            rows: pa.Table, _: None, is_first: bool = not iteration
        ) -> _InnerProducts:
            stacked = np.hstack([to_matrix(rows["block"]), to_matrix(rows["image"])])
            return _InnerProducts(stacked.T @ stacked, len(stacked), config, is_first)

        block = as_files(apply_filter(state).select(*keys, "id", "block"))
        block_with_image = materialize(
            block.join(multiply(block).toDF(*keys, "id", "image"), [*keys, "id"])
        )
        ritz = groups.aggregate(block_with_image, compute_inner_products, _RITZ_SCHEMA)
        ritz, [num_converged, num_unconverged] = materialize_with_metrics(
            ritz, "count_if(settled)", "count_if(NOT settled)"
        )
        state = groups.map(block_with_image, ritz, _apply_ritz_rotation, schema)
        if num_converged or not num_unconverged:
            converged_dfs.append(state.filter("settled"))
        if groups.rows > get_broadcast_rows(initial_block.sparkSession):
            release_shuffles(initial_block.sparkSession)
        if not num_unconverged:
            values_sql = f"slice(concat(values, array_repeat(0D, {config.count})), 1, {config.count}) AS values"
            vectors_sql = f"slice(block, {config.known + 1}, {config.count}) AS vectors"
            return reduce(DataFrame.union, converged_dfs).selectExpr(
                *keys, "id", vectors_sql, values_sql
            )
        state = state.filter("NOT settled").drop("settled")
    raise ArithmeticError(
        f"The eigenvectors of {num_unconverged} groups did not settle in {_MAX_ITERATIONS} iterations."
    )


@dataclass(frozen=True)
class _InnerProducts:
    """Mergeable Gram matrix of the columns of a block and its image, used for the Rayleigh-Ritz step."""

    inner: np.ndarray
    rows: int
    wanted: EigensolverConfig
    is_first: bool

    def merge(self, other: _InnerProducts) -> _InnerProducts:
        return replace(
            self, inner=self.inner + other.inner, rows=self.rows + other.rows
        )

    def result(self) -> Columns:
        config = self.wanted
        (block_gram, cross_gram), (_, image_gram) = (
            np.hsplit(half, 2) for half in np.vsplit(self.inner, 2)
        )
        basis = np.diag(
            1
            / np.sqrt(
                np.where(block_gram.diagonal() > 0, block_gram.diagonal(), np.inf)
            )
        )
        locked, active = np.hsplit(basis, [config.known])
        active = active - locked @ (locked.T @ block_gram @ active)
        sq_norms, rotation = np.linalg.eigh(active.T @ block_gram @ active)
        active = active @ rotation / np.sqrt(np.maximum(sq_norms, _RANK_TOLERANCE))

        independent = active[:, sq_norms > _RANK_TOLERANCE]
        degenerate = active[:, sq_norms <= _RANK_TOLERANCE]
        values, rotation = np.linalg.eigh(
            independent.T @ (cross_gram + cross_gram.T) @ independent / 2
        )
        values = values[::-1]
        independent = independent @ rotation[:, ::-1]
        found_all = len(values) >= config.count
        if config.negligible is not None:
            is_significant = values > config.negligible * self.rows
            # With random initialisation, a dominant direction can mask a weak one until the next iteration.
            values = values * is_significant
            independent = independent * is_significant
            found_all = found_all or not self.is_first
        sq_residuals = (
            np.einsum("ij,ik,kj->j", independent, image_gram, independent) - values**2
        )
        is_converged = sq_residuals <= (config.absolute + config.relative * values) ** 2
        return {
            "mixing": np.hstack([locked, independent, degenerate]).tolist(),
            "values": values,
            "settled": bool(found_all and is_converged[: config.count].all()),
        }


def _pack_submatrix(entries: pa.Table) -> Columns:
    """Serialise one (tile, target) submatrix: its distinct ``rows``, and each entry's row index, column and value."""
    entries = entries.sort_by([("id", "ascending"), ("row", "ascending")])
    rows, row_indices = np.unique(
        entries["row"].to_numpy().astype(np.int64), return_inverse=True
    )
    columns = entries["id"].to_numpy().astype(np.int64)
    values = entries["value"].to_numpy()
    arrays = {
        "rows": rows,
        "places": row_indices.astype(np.int32),
        "columns": columns,
        "values": values,
    }
    return build_output_columns(
        entries[:1], **{name: [array.tobytes()] for name, array in arrays.items()}
    )


def _partial_sums(vectors: pa.Table, pieces: pa.Table) -> Columns:
    vectors, sums = vectors.sort_by("id"), []
    ids = vectors["id"].to_numpy()
    block_vectors = np.ascontiguousarray(to_matrix(vectors["block"]).T)
    for submatrix in pieces.to_pylist():
        rows, columns = (
            np.frombuffer(submatrix[name], np.int64) for name in ("rows", "columns")
        )
        row_indices, column_indices = np.frombuffer(
            submatrix["places"], np.int32
        ).astype(np.intp), np.searchsorted(ids, columns)
        values = np.frombuffer(submatrix["values"]) + vectors["shift"][0].as_py() * (
            rows[row_indices] == columns
        )
        sums.append(
            np.stack(
                [
                    np.bincount(row_indices, values * vector.take(column_indices))
                    for vector in block_vectors
                ]
            ).tobytes()
        )
    group_columns = vectors.take(np.zeros(len(pieces), np.intp))
    return build_output_columns(
        group_columns, tile=pieces["target"], rows=pieces["rows"], sums=sums
    )


def _merge_partial_sums(parts: pa.Table) -> Columns:
    parts = parts.sort_by("sums")
    rows = [np.frombuffer(buffer, np.int64) for buffer in parts["rows"].to_pylist()]
    sums = np.hstack(
        [
            np.frombuffer(buffer.as_py()).reshape(-1, len(row_ids))
            for buffer, row_ids in zip(parts["sums"], rows)
        ]
    )
    ids, row_indices = np.unique(np.hstack(rows), return_inverse=True)
    group_columns = parts.drop_columns(["rows", "sums"]).take(
        np.zeros(len(ids), np.intp)
    )
    return build_output_columns(
        group_columns,
        id=ids,
        block=to_list_vectors(
            np.column_stack([np.bincount(row_indices, vector) for vector in sums])
        ),
    )


def _apply_ritz_rotation(rows: pa.Table, ritz: pa.Table) -> Columns:
    # Unlike a BLAS product, einsum sums every row in the same order, so identical rows give identical results.
    rotation = to_matrix(ritz["mixing"][0].values)
    rotated = {
        name: to_list_vectors(np.einsum("ij,jk->ik", to_matrix(rows[name]), rotation))
        for name in ("block", "image")
    }
    ritz_per_row = ritz.select(["values", "settled"]).take(np.zeros(len(rows), np.intp))
    return build_output_columns(rows, **rotated, **build_output_columns(ritz_per_row))
