"""Spectral embedding of weighted graphs: the lowest eigenvectors of each connected component's normalised Laplacian.

These are the leading eigenvectors of ``M = D^(-1/2) W D^(-1/2)``, excluding the trivial first one. Small components
are solved directly, many per task. The rest share one block power iteration, in which a Chebyshev polynomial of ``M``
damps all eigenvalues below the block's current estimates. This needs roughly the square root of the number of matrix
products that plain power iteration would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from newsflow.arrays import to_list_vectors
from newsflow.operators.components import connected_components
from newsflow.operators.groups import (
    Columns,
    Groups,
    dispatch_by_group_size,
    build_output_columns,
    map_small_groups,
    output_schema,
)
from newsflow.operators.joins import lookup_join
from newsflow.operators.sparse import (
    SparseMatrix,
    EigensolverConfig,
    chebyshev_roots,
    leading_eigenvectors,
    random_block_sql,
)
from newsflow.runtime import as_files, materialize
from newsflow.session import get_block_rows

# Edges below this weight are never sampled in a 500-epoch layout.
MIN_WEIGHT = 0.002

_RESIDUAL_TOLERANCE = 4e-4
_OVERSAMPLING_COLUMNS = 5
_CHEBYSHEV_DEGREE = 12
# Spark replans a query after every stage, so truncate the lineage after this many matrix products.
_PRODUCTS_PER_PLAN = 3
# The filter damps eigenvalues from -1 up to a cutoff. These are the cutoff's initial value, its minimum gap below the
# requested eigenvalues, and its lower bound.
_FIRST_CUT = 0.5
_LEAST_GAP = 0.005
_LOWEST_CUT = -0.2


def spectral_coordinates(
    edges: DataFrame, keys: Sequence[str], count: int = 2, seed: int = 0
) -> DataFrame:
    """Compute spectral coordinates for every node in ``edges(keys, id_a, id_b, weight)``, which lists each pair once.

    Returns one row per ``id``. ``component`` is the smallest id in its connected component and ``points`` is the
    component's size. ``spectral`` holds the node's entries in ``count`` orthonormal eigenvectors, and ``eigenvalues``
    holds their eigenvalues, starting from the second smallest. Both are null for components with fewer than
    ``count + 2`` nodes. Residuals are at most 0.0004.
    """
    keys_sql = ", ".join(keys)
    component_keys = [*keys, "component"]
    edges = as_files(edges.select(*keys, "id_a", "id_b", "weight"))
    adjacency = edges.selectExpr(
        *keys, "stack(2, id_a, id_b, id_b, id_a) AS (id, other)", "weight"
    )
    nodes = materialize(
        adjacency.groupBy(*keys, "id")
        .agg(expr("sqrt(sum(weight)) AS root_degree"))
        .join(connected_components(edges, keys), [*keys, "id"], "left")
        .withColumn("component", coalesce("component", "id"))
    )
    for endpoint in ("other", "id"):
        node_lookup = nodes.selectExpr(
            f"struct({keys_sql}, id) AS node", "root_degree", "component"
        )
        adjacency = adjacency.selectExpr(
            *keys,
            "id",
            "other",
            "weight",
            f"struct({keys_sql}, {endpoint} AS id) AS node",
        )
        adjacency = lookup_join(
            adjacency, node_lookup, "node", col("id").bitwiseXOR(col("other"))
        )
        adjacency = adjacency.withColumn("weight", expr("weight / root_degree"))
    entries = as_files(
        adjacency.selectExpr(
            *component_keys, "id AS row", "other AS column", "weight AS value"
        )
    )
    schema = output_schema(
        nodes, [*component_keys, "id"], "vectors array<double>, values array<double>"
    )

    def solve_directly(rows: DataFrame, components: Groups) -> DataFrame:
        return map_small_groups(
            rows,
            component_keys,
            partial(_solve_small_components, count=count),
            schema,
            components.rows,
            ["row"],
        )

    def solve_iteratively(rows: DataFrame, components: Groups) -> DataFrame:
        return _solve_large_components(
            rows,
            components.attach(nodes, components.sizes, "semi"),
            components,
            count,
            seed,
        )

    components = Groups.of(nodes, component_keys, "id")
    size_threshold = max(
        get_block_rows(edges.sparkSession) // 16,
        2 * (count + 1 + _OVERSAMPLING_COLUMNS),
    )
    return components.attach(
        dispatch_by_group_size(
            entries, components, solve_directly, solve_iteratively, size_threshold
        ),
        components.sizes,
    ).selectExpr(
        *keys,
        "id",
        "component",
        "group_rows AS points",
        "vectors AS spectral",
        "transform(values, value -> 1 - value) AS eigenvalues",
    )


def _solve_small_components(
    entries: pa.Table, spans: list[slice], count: int
) -> Iterator[Columns]:
    rows, columns, weights = (
        entries[name].to_numpy() for name in ("row", "column", "value")
    )
    node_offsets, results = [], []
    for span in spans:
        ids, first_indices, row_indices = np.unique(
            rows[span], return_index=True, return_inverse=True
        )
        node_offsets.append(span.start + first_indices)
        results.append(np.full((len(ids), 2 * count), np.nan))
        if len(ids) >= count + 2:
            matrix = np.zeros((len(ids), len(ids)))
            matrix[row_indices, np.searchsorted(ids, columns[span])] = weights[span]
            values, vectors = (
                array[..., -2 : -2 - count : -1] for array in np.linalg.eigh(matrix)
            )
            results[-1][:, :count], results[-1][:, count:] = vectors, values
    vectors, values = np.hsplit(np.vstack(results), 2)
    solved_indices = pa.array(np.arange(len(values)), mask=np.isnan(values[:, 0]))
    nodes = entries.take(np.hstack(node_offsets))
    eigenpairs = {
        "vectors": to_list_vectors(vectors).take(solved_indices),
        "values": to_list_vectors(values).take(solved_indices),
    }
    yield build_output_columns(nodes, id=nodes["row"], **eigenpairs)


def _solve_large_components(
    entries: DataFrame, nodes: DataFrame, components: Groups, count: int, seed: int
) -> DataFrame:
    diagonal = nodes.selectExpr(
        *components.keys, "id AS row", "id AS column", "0D AS value"
    )
    matrix = SparseMatrix(entries.unionByName(diagonal), components)
    estimated_cutoff_sql = (
        f"least(array_min(values), get(values, {count - 1}) - {_LEAST_GAP}D)"
    )
    cutoff_sql = f"greatest(coalesce({estimated_cutoff_sql}, {_FIRST_CUT}D), {_LOWEST_CUT}D) AS cut"

    def apply_chebyshev_filter(state: DataFrame) -> DataFrame:
        state = state.selectExpr(*components.keys, "id", "block", cutoff_sql)
        for step, root in enumerate(chebyshev_roots(_CHEBYSHEV_DEGREE)):
            state = state if step % _PRODUCTS_PER_PLAN else as_files(state)
            state = matrix.times(state, f"1 - (1 + cut) * {root}D")
        return state

    block_sql = f"array_prepend({random_block_sql('id', count + _OVERSAMPLING_COLUMNS, seed)}, root_degree) AS block"
    config = EigensolverConfig(count, absolute=_RESIDUAL_TOLERANCE, known=1)
    return leading_eigenvectors(
        nodes.selectExpr("*", block_sql),
        components,
        matrix.times,
        apply_chebyshev_filter,
        config,
    )
