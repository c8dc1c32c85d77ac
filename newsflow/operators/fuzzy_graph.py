"""UMAP's weighted neighbour graph (McInnes, Healy and Melville, arXiv:1802.03426, section 3.1)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from newsflow.arrays import to_list_array
from newsflow.runtime import ship_package

# UMAP's default of 15 neighbours, minus the point itself.
N_NEIGHBOURS = 14

# Lower bound on a neighbourhood's scale (sigma), as a fraction of its mean distance.
_MIN_SCALE = 1e-3
_BISECTION_STEPS = 48


def build_weighted_adjacency(
    neighbours: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Collect each ``id``'s neighbours into ``neighbour`` and ``strength`` arrays, ordered by rank.

    Columns listed in ``carry`` are collected into arrays in the same order.
    """
    ship_package(neighbours.sparkSession)
    array_cols = ["neighbour", "distance", *carry]
    adjacency = neighbours.groupBy(*keys, "id").agg(
        expr(
            f"sort_array(collect_list(struct(rank, {', '.join(array_cols)}))) AS links"
        )
    )
    strengths_udf = arrow_udf(
        lambda distances: _list_strengths(distances), "array<double>"
    )
    return adjacency.selectExpr(
        *keys, "id", *(f"links.{name}" for name in array_cols)
    ).withColumn("strength", strengths_udf("distance"))


def build_fuzzy_graph(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return undirected edges (``id_a < id_b``) whose ``weight`` is the probability that either directed edge exists."""
    edges = build_weighted_adjacency(neighbours, keys).selectExpr(
        *keys, "id", "inline(arrays_zip(neighbour, strength))"
    )
    pairs = edges.groupBy(
        *keys,
        expr("least(id, neighbour) AS id_a"),
        expr("greatest(id, neighbour) AS id_b"),
    )
    p = "max(strength)"
    q = "if(count(*) = 2, min(strength), 0D)"
    return pairs.agg(expr(f"{p} + {q} * (1 - {p}) AS weight"))


def membership_strengths(distances: np.ndarray) -> np.ndarray:
    """Convert each row of ``k`` neighbour distances to membership strengths that sum to ``log2(k + 1)``.

    Strength is 1 up to the smallest positive distance (rho) and decays exponentially beyond it. The decay scale
    (sigma) is found by bisection, and stays at its lower bound if no scale gives the target sum.
    """
    k = distances.shape[1]
    rho = np.min(distances, axis=1, keepdims=True, where=distances > 0, initial=np.inf)
    excess = np.maximum(distances - rho, 0)
    is_beyond_rho = excess > 0
    target_sum = np.log2(k + 1) - np.count_nonzero(
        ~is_beyond_rho, axis=1, keepdims=True
    )

    sigma = np.maximum(
        _MIN_SCALE * distances.sum(axis=1, keepdims=True) / (k + 1),
        np.finfo(float).tiny,
    )
    step = 2 * excess.max(axis=1, keepdims=True, initial=0)
    exponents = np.where(is_beyond_rho, -excess, -np.inf)
    for _ in range(_BISECTION_STEPS):
        step /= 2
        sigma += step * (
            np.exp(exponents / (sigma + step)).sum(axis=1, keepdims=True) < target_sum
        )
    return np.exp(-excess / sigma)


def strengths_with_duplicates(
    copies: np.ndarray,
    sources: np.ndarray,
    target_copies: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """For each edge between distinct vectors, sum the strengths from one source row to all copies of the target.

    ``sources`` indexes ``copies`` and must be ascending, with each source's edges sorted by distance.
    A row's own duplicates fill its first neighbour slots, and each other vector then takes one slot per copy.
    """
    duplicate_slots = np.minimum(copies - 1, N_NEIGHBOURS)
    copy_offsets = np.cumsum(target_copies) - target_copies
    used_slots = (
        duplicate_slots[sources]
        + copy_offsets
        - copy_offsets[np.searchsorted(sources, sources)]
    )
    edge_indices = np.repeat(
        np.arange(len(sources)), np.clip(N_NEIGHBOURS - used_slots, 0, target_copies)
    )

    sizes = duplicate_slots + np.bincount(sources[edge_indices], minlength=len(copies))
    slot_indices = (
        np.arange(len(edge_indices)) + np.cumsum(duplicate_slots)[sources[edge_indices]]
    )
    slot_distances = np.zeros(sizes.sum())
    slot_distances[slot_indices] = distances[edge_indices]
    return np.bincount(
        edge_indices,
        _ragged_strengths(sizes, slot_distances)[slot_indices],
        len(sources),
    ).astype(np.float64)


def mean_duplicate_weight(copies: np.ndarray) -> np.ndarray:
    """Return the total edge weight between a row and its duplicates, averaged over the copies of its vector."""
    slots = np.minimum(copies - 1, N_NEIGHBOURS)
    return 2 * slots - slots * (slots + 1) / copies


def _list_strengths(distances: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(distances).to_numpy()
    return to_list_array(
        sizes, _ragged_strengths(sizes, pc.list_flatten(distances).to_numpy())
    )


def _ragged_strengths(sizes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    offsets = sizes.cumsum() - sizes
    strengths = np.empty(len(distances))
    for size in np.unique(sizes[sizes > 0]):
        indices = offsets[sizes == size, None] + np.arange(size)
        strengths[indices] = membership_strengths(distances[indices])
    return strengths
