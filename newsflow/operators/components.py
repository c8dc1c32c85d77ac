"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    grouped,
    output_schema,
)
from newsflow.operators.joins import salted_join
from newsflow.runtime import as_files, materialize
from newsflow.session import get_block_rows

# Converts the per-task block size from a number of vectors to a number of edges.
_EDGES_PER_VECTOR = 32


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``id`` in ``edges(keys, id_a, id_b)`` with ``component``, the smallest id connected to it.

    The smallest id of each component is omitted from the result. Each block of a group's edges is first contracted
    to stars locally, which fully resolves small groups.
    """
    groups = Groups.of(edges, keys, "id_a")
    block_size = _EDGES_PER_VECTOR * get_block_rows(edges.sparkSession)
    blocked_edges = groups.attach(edges, groups.block_counts("blocks", block_size))
    blocked_edges = blocked_edges.selectExpr(
        *keys, "id_a", "id_b", "pmod(xxhash64(id_a, id_b), blocks) AS block"
    )
    schema = output_schema(blocked_edges, [*keys, "id_a", "id_b"])
    stars = grouped(
        blocked_edges,
        [*keys, "block"],
        _contract_to_stars,
        schema,
        groups.rows // block_size,
    )
    links = stars.select(
        *(struct(*keys, col(id_col).alias("id")) for id_col in ("id_a", "id_b"))
    ).toDF("node", "other")
    return find_component_roots(links).selectExpr("node.*", "root.id AS component")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``links(node, other)`` to ``root``, the smallest node in its component.

    The edge count never grows, and the number of iterations is logarithmic in the component size.
    """
    edges = links.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges


def _contract_to_stars(edges: pa.Table) -> Columns:
    ids, endpoints = np.unique(
        np.stack([edges["id_a"], edges["id_b"]]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while np.ptp(endpoint_roots := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return build_output_columns(
        edges.take(np.zeros(len(ids), np.intp)), id_a=ids, id_b=ids[roots]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS down), struct(root AS id, 0 AS down)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("max(down) = 1 AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        expr("min(root) AS lowest")
    )
    joined = salted_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, "via", "node"
    )
    return materialize(joined.selectExpr("node", "coalesce(lowest, via) AS root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, edges.groupBy("node").agg(expr("min(root) AS lowest")), "node", "root"
    )
    return as_files(
        joined.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        ).distinct()
    )
