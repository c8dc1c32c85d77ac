"""UMAP layouts (McInnes, Healy and Melville, arXiv:1802.03426, section 3.2) for groups of any size.

Positions are initialised with PCA; neighbours then attract and negative samples repel. The graph is the fuzzy
graph of all rows: duplicates count as each other's neighbours, and every edge attracts both endpoints.
Identical vectors move as one point under the mean of their forces, and exert their combined repulsion.

Each group is partitioned into patches, the cells of its neighbour search, so most edges stay within one
task. Every few epochs, patches exchange the current endpoint positions of the edges between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct, when

from newsflow.arrays import to_list_array, to_matrix, to_list_vectors
from newsflow.operators.block_search import SearchConfig, block_neighbours
from newsflow.operators.cells import CellIndex
from newsflow.operators.descent import NNDescentConfig, run_nn_descent
from newsflow.operators.fuzzy_graph import (
    N_NEIGHBOURS,
    strengths_with_duplicates,
    mean_duplicate_weight,
    build_weighted_adjacency,
)
from newsflow.operators.groups import (
    Columns,
    Groups,
    map_cogroups,
    build_output_columns,
    repartition_and_group,
    output_schema,
)
from newsflow.operators.joins import lookup_join
from newsflow.operators.neighbours import (
    build_index,
    find_in_index,
    index_points,
    search_index,
)
from newsflow.operators.spectral import MIN_WEIGHT, spectral_coordinates
from newsflow.runtime import Store, materialize
from newsflow.session import get_block_rows

# Minimum recall that the neighbour search for new points must reach in a trial run; 1 requests an exact search.
DEFAULT_RECALL = 0.99

# Similarity in the layout is 1 / (1 + a * distance^(2b)); these a and b give a minimum distance of 0.1.
_CURVE_A = np.float32(1.577)
_CURVE_B = np.float32(0.895)

_EPOCHS = 200
_EPOCHS_PER_SYNC = 25
# Standard deviation of the initial positions along each axis.
_INIT_SPREAD = 2.5
# UMAP applies five negative samples to one endpoint each time an edge attracts both endpoints.
_REPULSION_STRENGTH = 5 / 2
_NEGATIVE_SAMPLES_PER_EPOCH = 8
_GRADIENT_CLIP = 4
_PLACEMENT_EPOCHS = 30
# Message roles, relative to the receiving patch: a local point, a remote neighbour, a negative sample, or the
# centroid of the points in one other patch that have edges to a local point.
_OWN, _LINKED, _DRAWN, _PULL = range(4)


class BlockLayoutInput(NamedTuple):
    """A single-block group: its distinct vectors, their row counts, their PCA scores and the score variances."""

    vectors: np.ndarray
    copies: np.ndarray
    scores: np.ndarray
    variances: np.ndarray


class Edges(NamedTuple):
    """Directed kNN edges from ``heads`` to ``tails``, each with the total weight between its endpoints' rows.

    An edge is ``mutual`` if the reverse edge also exists, in which case both directions are listed.
    """

    heads: np.ndarray
    tails: np.ndarray
    weights: np.ndarray
    mutual: np.ndarray


class DistributedGraph(NamedTuple):
    """The ``patch`` assigned to each ``id``, and its :class:`Edges` as rows with ``neighbour`` and ``their_patch``."""

    homes: DataFrame
    links: DataFrame


def build_block_graph(vectors: np.ndarray, copies: np.ndarray) -> Edges:
    """Build the fuzzy graph of a single-block group. Its distinct vectors must be ordered by their smallest id."""
    neighbours, distances = block_neighbours(vectors, N_NEIGHBOURS)
    heads = np.arange(len(vectors)).repeat(neighbours.shape[1])
    tails = neighbours.ravel()
    strengths = strengths_with_duplicates(
        copies, heads, copies[tails], distances.ravel()
    )
    heads = heads[strengths > 0]
    tails = tails[strengths > 0]
    strengths = strengths[strengths > 0]
    _, forward_indices, reverse_indices = np.intersect1d(
        heads * len(copies) + tails, tails * len(copies) + heads, True, True
    )
    reverse_strengths = np.zeros(len(strengths))
    reverse_strengths[forward_indices] = strengths[reverse_indices]
    return Edges(
        heads,
        tails,
        copies[heads] * strengths
        + copies[tails] * reverse_strengths
        - strengths * reverse_strengths,
        reverse_strengths > 0,
    )


def build_distributed_graph(
    points: DataFrame, groups: Groups, descent_config: NNDescentConfig | None = None
) -> DistributedGraph:
    """Build the graph of :func:`build_block_graph` for the ``distinct_points`` of groups of any size.

    Uses NN-descent if ``descent_config`` is given, and an exact search otherwise.
    """

    @arrow_udf("array<double>")
    def compute_strengths(
        copies: pa.Array, neighbour_copies: pa.Array, distances: pa.Array
    ) -> pa.Array:
        flat_copies, flat_distances = (
            pc.list_flatten(column).to_numpy()
            for column in (neighbour_copies, distances)
        )
        strengths = strengths_with_duplicates(
            copies.to_numpy(),
            pc.list_parent_indices(distances).to_numpy(),
            flat_copies,
            flat_distances,
        )
        return to_list_array(pc.list_value_length(distances).to_numpy(), strengths)

    keys = groups.keys
    neighbour_lists = (
        run_nn_descent(points, groups, N_NEIGHBOURS, descent_config)
        if descent_config
        else _exact_neighbour_lists(points, groups)
    )
    pair_window = f"OVER (PARTITION BY {', '.join(keys)}, low, high)"
    edges = (
        neighbour_lists.withColumn(
            "chosen", compute_strengths("copies", "near.their_copies", "near.distance")
        )
        .selectExpr(*keys, "patch", "id", "copies", "inline(arrays_zip(near, chosen))")
        .filter("chosen > 0")
        .select("*", "near.neighbour", "near.their_patch")
        .selectExpr(
            "*", "least(id, neighbour) AS low", "greatest(id, neighbour) AS high"
        )
        .selectExpr(
            "*",
            f"count(*) {pair_window} = 2 AS mutual",
            f"min(chosen) {pair_window} * max(chosen) {pair_window} AS twice",
            f"sum(copies * chosen) {pair_window} AS total",
        )
        .withColumn("weight", expr("total - if(mutual, twice, 0)"))
        .select(*keys, "patch", "id", "neighbour", "their_patch", "weight", "mutual")
    )
    return DistributedGraph(neighbour_lists.drop("near"), edges)


def build_patch_plans(graph: DistributedGraph, groups: Groups) -> DataFrame:
    """Materialize one row per patch with its edges (``links``) and the subscribers to its points (``audience``).

    A patch subscribes to its remote neighbours and to one random (``drawn``) point per local point. The random points
    represent the rest of the layout. They are sampled by shuffling the group into buckets and sending each point to
    the patch of the next point in its bucket.
    """
    keys, (assignments, edges) = groups.keys, graph
    bucket_sql = f"pmod(xxhash64(id, 1), ceil(group_rows / {get_block_rows(assignments.sparkSession)}))"
    next_patch_sql = f"lead(patch) OVER (PARTITION BY {', '.join(keys)}, {bucket_sql} ORDER BY xxhash64(id, 2))"
    negative_samples = groups.attach(assignments, groups.sizes).selectExpr(
        *keys,
        "patch",
        "group_rows",
        f"struct(id, coalesce({next_patch_sql}, patch) AS watcher, true AS drawn) AS sight",
    )
    subscription_sql = "struct(neighbour AS id, patch AS watcher, false AS drawn)"
    endpoint_rows = edges.selectExpr(
        *keys,
        f"""stack(2, patch, struct(id, neighbour, their_patch, weight, mutual), NULL,
                     their_patch, NULL, if(patch != their_patch, {subscription_sql}, NULL)) AS (patch, link, sight)""",
    ).filter("link IS NOT NULL OR sight IS NOT NULL")
    by_patch = endpoint_rows.unionByName(
        negative_samples, allowMissingColumns=True
    ).groupBy(*keys, "patch")
    agg_exprs = (
        "collect_list(link) AS links",
        "collect_set(sight) AS audience",
        "max(group_rows) AS group_rows",
    )
    return materialize(by_patch.agg(*map(expr, agg_exprs)))


def apply_spectral_init(
    initial_points: DataFrame,
    graph: DistributedGraph,
    keys: Sequence[str],
    count: int,
    seed: int,
) -> DataFrame:
    """Replace the ``count`` PCA scores with spectral coordinates and materialize the result for :func:`compute_layout`.

    Each connected component keeps the centre and spread of its PCA scores, so that components start apart.
    Components too small for a spectral embedding keep their PCA scores.
    """
    undirected_edges = graph.links.filter(
        f"weight >= {MIN_WEIGHT} AND (id < neighbour OR NOT mutual)"
    )
    spectral_coords = spectral_coordinates(
        undirected_edges.withColumnsRenamed({"id": "id_a", "neighbour": "id_b"}),
        keys,
        count,
        seed,
    )
    with_spectral = materialize(
        initial_points.join(spectral_coords, [*keys, "id"], "left").withColumn(
            "part", struct(*keys, "component")
        )
    )
    axis_stats_sql = ", ".join(
        f"struct(avg(pc[{axis}]) AS centre, stddev_pop(pc[{axis}]) AS spread)"
        for axis in range(count)
    )
    component_stats = with_spectral.groupBy("part").agg(
        expr(f"array({axis_stats_sql}) AS frame")
    )
    rescale_sql = "zip_with(spectral, frame, (item, axis) -> axis.centre + axis.spread * item * sqrt(points))"
    rescaled = lookup_join(with_spectral, component_stats, "part", "id").withColumn(
        "pc", expr(f"coalesce({rescale_sql}, pc)")
    )
    return materialize(rescaled.select(*initial_points.columns))


def compute_layout(
    plans: DataFrame, initial_points: DataFrame, groups: Groups, seed: int
) -> DataFrame:
    """Compute the ``position`` of every ``id`` in the output of :func:`build_patch_plans`, for groups of any size.

    ``initial_points`` holds each id's ``patch``, number of ``copies``, scores ``pc`` and their ``variances``. Each
    synchronisation is one shuffle of messages, which carry a position and a destination patch.
    """
    patch_keys = [*groups.keys, "patch"]
    num_blocks = groups.rows // get_block_rows(plans.sparkSession)
    position_sql = f"zip_with(pc, variances, (x, variance) -> coalesce(try_divide({_INIT_SPREAD}D * x, sqrt(variance)), 0D))"
    messages = initial_points.selectExpr(
        *patch_keys,
        f"{_OWN} AS role",
        "id",
        "double(copies) AS weight",
        f"{position_sql} AS position",
    )
    schema = output_schema(messages, messages.columns)
    for end_epoch in range(0, _EPOCHS + 1, _EPOCHS_PER_SYNC):
        optimise = partial(
            _optimise_patch,
            epochs=range(max(end_epoch - _EPOCHS_PER_SYNC, 0), end_epoch),
            seed=seed,
        )
        messages = map_cogroups(
            repartition_and_group(plans, patch_keys, num_blocks),
            repartition_and_group(messages, patch_keys, num_blocks),
            optimise,
            schema,
        )
    return messages.filter(f"role = {_OWN}").select(*groups.keys, "id", "position")


def compute_block_layouts(
    blocks: Sequence[BlockLayoutInput], seed: int
) -> list[np.ndarray]:
    """Compute layouts like :func:`compute_layout` for single-block groups with the same number of PCA components.

    The groups are batched into the same array operations for speed, but their results are independent.
    """
    sizes = np.array([len(block.vectors) for block in blocks])
    offsets = sizes.cumsum() - sizes
    initial_positions, phases, graphs = [], [], []
    for offset, block in zip(offsets, blocks):
        rng = np.random.default_rng(seed)
        scale = _INIT_SPREAD / np.sqrt(
            np.where(block.variances > 0, block.variances, np.inf)
        )
        initial_positions.append(_add_jitter(block.scores * scale, rng))
        phases.append(rng.random(len(block.vectors)))
        graph = build_block_graph(block.vectors, block.copies)
        graphs.append(
            graph._replace(heads=offset + graph.heads, tails=offset + graph.tails)
        )

    copies = np.hstack([block.copies for block in blocks])
    pool = np.arange(sizes.sum()).repeat(copies)
    pool_sizes = np.array([block.copies.sum() for block in blocks])
    pool_start = (pool_sizes.cumsum() - pool_sizes).repeat(sizes)
    pool_size = pool_sizes.repeat(sizes)
    phase = np.hstack(phases)
    sampling_rng = np.random.default_rng([seed, 1])

    def sample_negatives() -> np.ndarray:
        draws = phase + sampling_rng.random((_NEGATIVE_SAMPLES_PER_EPOCH, 1))
        return pool.take(
            pool_start + ((draws - np.floor(draws)) * pool_size).astype(np.intp)
        )

    edges = _attractive_edges(Edges(*map(np.hstack, zip(*graphs))), copies)
    return np.split(
        _optimise_layout(
            np.vstack(initial_positions),
            len(phase),
            edges,
            sample_negatives,
            range(_EPOCHS),
        ),
        offsets[1:],
    )


def build_layout_index(
    layout: DataFrame,
    keys: Sequence[str],
    recall: float = DEFAULT_RECALL,
    store: Store = materialize,
) -> CellIndex:
    """Index a layout for :func:`transform_new_points`, using its ``keys``, ``id``, ``embedding`` and ``position``."""
    points = layout.select(*keys, "id", "embedding", "position")
    return index_points(
        points, keys, SearchConfig(k=N_NEIGHBOURS, recall=recall), store
    )


def transform_new_points(
    new_points: DataFrame, index: CellIndex, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Compute the ``position`` of each new ``id`` in its group's existing layout, which stays fixed.

    ``new_points`` must have the keys given to :func:`build_layout_index`, an ``id`` that is not in the layout, and an
    ``embedding``. Each point starts at the weighted mean of its nearest indexed neighbours and is then attracted
    towards them, so that it does not remain in the gap between two clusters. A duplicate of an indexed vector gets
    exactly that vector's position.
    """
    keys = index.keys
    search_config = SearchConfig(k=N_NEIGHBOURS, recall=recall)
    anchors = index.members.selectExpr(*keys, "id AS neighbour", "position AS anchor")
    neighbours = find_in_index(index, new_points, search_config).join(
        anchors, [*keys, "neighbour"]
    )
    optimise_udf = arrow_udf(
        lambda points, strengths: _optimise_new_positions(points, strengths),
        "array<double>",
    )
    position = when(expr("distance[0] = 0"), expr("anchor[0]")).otherwise(
        optimise_udf("anchor", "strength")
    )
    return build_weighted_adjacency(neighbours, keys, carry=["anchor"]).select(
        *keys, "id", position.alias("position")
    )


def _exact_neighbour_lists(points: DataFrame, groups: Groups) -> DataFrame:
    """Return exact neighbour lists in the same format as :func:`newsflow.operators.descent.run_nn_descent`."""
    keys = groups.keys
    search_config = SearchConfig(k=N_NEIGHBOURS)
    index = build_index(
        points.selectExpr("*", "0L AS stamp"), groups, search_config, always_split=True
    )
    # Split any cell that is still too large for one task into several patches.
    assignments = index.cells.attach(index.members, index.cells.block_counts("blocks"))
    assignments = assignments.selectExpr(
        *keys, "id", "copies", "xxhash64(cell, pmod(xxhash64(id), blocks)) AS patch"
    )
    neighbour_lookup = assignments.selectExpr(
        *keys, "id AS neighbour", "copies AS their_copies", "patch AS their_patch"
    )
    neighbour_lists = (
        search_index(index, index.members, groups, search_config)
        .join(neighbour_lookup, [*keys, "neighbour"])
        .groupBy(*keys, "id")
        .agg(
            expr(
                "sort_array(collect_list(struct(distance, neighbour, their_patch, their_copies))) AS near"
            )
        )
    )
    return materialize(
        assignments.join(neighbour_lists, [*keys, "id"], "left").withColumn(
            "near", expr("coalesce(near, array())")
        )
    )


def _attractive_edges(edges: Edges, copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(heads, tails, weight per row)`` for the edges that attract the first ``len(copies)`` points."""
    needs_reverse = ~edges.mutual & (edges.tails < len(copies))
    duplicated = np.flatnonzero(copies > 1)
    heads = np.append(edges.heads, edges.tails[needs_reverse])
    tails = np.append(edges.tails, edges.heads[needs_reverse])
    weights = np.append(edges.weights, edges.weights[needs_reverse]) / copies[heads]
    self_loop_weights = mean_duplicate_weight(copies[duplicated])
    return (
        np.append(heads, duplicated),
        np.append(tails, duplicated),
        np.append(weights, self_loop_weights),
    )


def _optimise_patch(
    plan: pa.Table, messages: pa.Table, epochs: range, seed: int
) -> Columns:
    """Optimise one patch and return the next round's messages. If ``epochs`` is empty, positions are only jittered."""
    positions = to_matrix(messages["position"])
    order = np.lexsort(
        (*positions.T, messages["weight"], messages["id"], messages["role"])
    )
    roles, ids, weights = (
        messages[name].to_numpy()[order] for name in ("role", "id", "weight")
    )
    positions = positions[order]
    num_local = np.count_nonzero(roles == _OWN)
    rng = np.random.default_rng([seed, epochs.stop, abs(plan["patch"][0].as_py())])

    def find_indices(point_ids: pa.Array | np.ndarray) -> np.ndarray:
        return (
            pc.index_in(point_ids, pa.array(ids))
            .fill_null(len(ids))
            .to_numpy()
            .astype(np.intp)
        )

    edge_table = pa.table(plan["links"][0].values).sort_by(
        [("id", "ascending"), ("neighbour", "ascending")]
    )
    patch_edges = Edges(
        *map(find_indices, edge_table.select(["id", "neighbour"])),
        *map(np.array, edge_table.select(["weight", "mutual"])),
    )
    if epochs:
        centroid_indices = np.flatnonzero(roles == _PULL)
        incoming_edges = Edges(
            find_indices(ids[centroid_indices]),
            centroid_indices,
            weights[centroid_indices],
            np.ones(len(centroid_indices), bool),
        )
        edges = _attractive_edges(
            Edges(*map(np.hstack, zip(patch_edges, incoming_edges))),
            weights[:num_local],
        )
        # Reweight the negative samples to represent all rows outside the patch.
        local_mass = weights * (roles == _OWN)
        sampled_mass = weights * (roles == _DRAWN)
        mass = local_mass + sampled_mass * (
            plan["group_rows"][0].as_py() - local_mass.sum()
        ) / max(sampled_mass.sum(), 1)
        pool = np.arange(len(mass)).repeat(
            rng.multinomial(32 * len(mass), mass / mass.sum())
        )
        new_positions = _optimise_layout(
            positions,
            num_local,
            edges,
            lambda: rng.choice(pool, (_NEGATIVE_SAMPLES_PER_EPOCH, num_local)),
            epochs,
        )
    else:
        new_positions = _add_jitter(positions, rng)

    subscriptions = plan["audience"][0].values
    subscribed_indices = find_indices(subscriptions.field("id"))
    is_sampled = subscriptions.field("drawn").to_numpy(zero_copy_only=False)
    output_indices = np.append(np.arange(num_local), subscribed_indices)
    is_outgoing = ~patch_edges.mutual & (patch_edges.tails >= num_local)
    remote_ids, first_indices, inverse = np.unique(
        edge_table["neighbour"].to_numpy()[is_outgoing],
        return_index=True,
        return_inverse=True,
    )
    total_weights = np.bincount(inverse, patch_edges.weights[is_outgoing])
    centroids = np.zeros((len(remote_ids), new_positions.shape[1]))
    np.add.at(
        centroids,
        inverse,
        new_positions[patch_edges.heads[is_outgoing]]
        * (patch_edges.weights[is_outgoing] / total_weights[inverse])[:, None],
    )
    local_patch = plan["patch"].to_numpy().repeat(num_local)
    remote_patches = edge_table["their_patch"].to_numpy()[is_outgoing][first_indices]
    return build_output_columns(
        plan.drop_columns(["links", "audience"]).take(
            np.zeros(len(output_indices) + len(remote_ids), np.intp)
        ),
        patch=np.hstack([local_patch, subscriptions.field("watcher"), remote_patches]),
        role=np.hstack(
            [
                np.full(num_local, _OWN),
                np.where(is_sampled, _DRAWN, _LINKED),
                np.full(len(remote_ids), _PULL),
            ]
        ),
        id=np.append(ids[output_indices], remote_ids),
        weight=np.append(weights[output_indices], total_weights),
        position=to_list_vectors(np.vstack([new_positions[output_indices], centroids])),
    )


def _optimise_layout(
    positions: np.ndarray,
    num_movable: int,
    edges: tuple[np.ndarray, ...],
    sample_negatives: Callable[[], np.ndarray],
    epochs: range,
) -> np.ndarray:
    """Run batch gradient descent on the first ``num_movable`` positions, keeping the rest fixed.

    An edge's weight is the number of times it is applied per epoch. Each step is divided by the point's weighted
    degree, since many attractive updates applied together would otherwise overshoot.
    """
    heads, tails, weights = edges
    coords = np.ascontiguousarray(positions.T, dtype=np.float32)
    degrees = np.bincount(heads, weights, num_movable)
    attraction_scale = (1 / np.maximum(degrees, 1)).astype(np.float32)
    repulsion_scale = (
        attraction_scale * degrees * _REPULSION_STRENGTH / _NEGATIVE_SAMPLES_PER_EPOCH
    ).astype(np.float32)
    weights = weights.astype(np.float32)
    pending_samples = (weights * epochs.start + np.float32(0.5)) % 1

    for epoch in epochs:
        pending_samples += weights
        active_edges = np.flatnonzero(pending_samples >= 1)
        sample_counts = np.floor(pending_samples.take(active_edges))
        pending_samples[active_edges] -= sample_counts
        active_heads = heads.take(active_edges)
        attractive_forces = sample_counts * _attraction(
            coords.take(active_heads, axis=1)
            - coords.take(tails.take(active_edges), axis=1)
        )
        repulsive_forces = _repulsion(
            coords[:, None, :num_movable] - coords.take(sample_negatives(), axis=1)
        )
        step = (
            np.stack(
                [
                    np.bincount(active_heads, force, num_movable)
                    for force in attractive_forces
                ]
            )
            * attraction_scale
        )
        coords[:, :num_movable] += (1 - epoch / _EPOCHS) * (
            step + repulsive_forces.sum(axis=1) * repulsion_scale
        )
    return coords.T[:num_movable].astype(np.float64, order="C")


def _attraction(offsets: np.ndarray) -> np.ndarray:
    """Compute the attractive force on points at ``offsets`` from their neighbours. Axis 0 holds the coordinates."""
    sq_distances = (offsets * offsets).sum(axis=0) + np.float32(1e-12)
    odds = _CURVE_A * sq_distances**_CURVE_B
    return offsets * (-2 * _CURVE_B * odds / (sq_distances * (1 + odds)))


def _repulsion(offsets: np.ndarray) -> np.ndarray:
    """Compute the clipped repulsive force on points at ``offsets`` from their negative samples."""
    sq_distances = (offsets * offsets).sum(axis=0) + np.float32(1e-3)
    forces = offsets * (
        2 * _CURVE_B / (sq_distances * (1 + _CURVE_A * sq_distances**_CURVE_B))
    )
    return forces.clip(-_GRADIENT_CLIP, _GRADIENT_CLIP, out=forces)


def _add_jitter(positions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Add Gaussian noise to break up coincident or collinear points, which the forces alone cannot separate."""
    return positions + rng.normal(0, 1e-3, positions.shape)


def _optimise_new_positions(anchors: pa.Array, strengths: pa.Array) -> pa.Array:
    point_indices, weights = (
        pc.list_parent_indices(strengths).to_numpy(),
        pc.list_flatten(strengths).to_numpy(),
    )
    weights = weights / np.bincount(point_indices, weights)[point_indices]
    anchor_coords = to_matrix(pc.list_flatten(anchors)).T

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(point_indices, axis * weights) for axis in values])

    coords = weighted_mean(anchor_coords)
    for epoch in range(_PLACEMENT_EPOCHS):
        coords += (1 - epoch / _PLACEMENT_EPOCHS) * weighted_mean(
            _attraction(coords[:, point_indices] - anchor_coords)
        )
    return to_list_vectors(coords.T)
