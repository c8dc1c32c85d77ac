"""Approximate nearest neighbours using NN-descent (Dong, Charikar and Li, WWW 2011), at a cost linear in the row count.

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. Each group is partitioned into patches of
similar vectors, and each iteration takes two shuffles:

1. By patch. Each point probes a few patches and is compared with their members, updating the neighbour lists on both
   sides. The lists in a patch are joined on the neighbour, in both directions, and each two-hop neighbour counts as a
   vote for its home patch.
2. By home patch. Each point's probe results are merged into its list, and the unvisited patches with the most votes
   are selected for its next probes.

A probe searches a whole patch because one matrix product is cheaper than shuffling the vector once per candidate.
The initial probes target the patches with the nearest centroids. A point is inactive while its list is unchanged, and
the search converges when few lists change. The same algorithm is used at every input size.

Vectors are stored once, separately from the lists, and joined to each iteration's probes. Large iterations run in
waves, each covering a subset of the patches, so that shuffle files hold only a fraction of the vectors at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from newsflow.arrays import (
    argsort_within_groups,
    positions_within_groups,
    to_list_array,
    to_matrix,
)
from newsflow.functions.vectors import vector_digest
from newsflow.operators.block_search import (
    Matches,
    SearchConfig,
    VectorBlock,
    close_pairs,
    match_blocks,
)
from newsflow.operators.cells import CellIndex, CellSizes, probed_cell_rows
from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    grouped,
    output_schema,
    with_packed_vectors,
)
from newsflow.operators.joins import lookup_join
from newsflow.runtime import (
    Store,
    as_files,
    broadcast_if_small,
    run_in_waves,
    latest_files,
    materialize,
    materialize_with_metrics,
    release_shuffles_if_large,
    scratch_files,
    shared_folder,
    task_count,
    wave_count,
)
from newsflow.session import get_block_rows
from newsflow.sources.files import temporary_folder
from newsflow.sources.stages import save_bucketed

_NEIGHBOUR_LIST_TYPE = "array<struct<distance: double, neighbour: bigint, their_patch: bigint, their_copies: bigint, found_in: int>>"
_CANDIDATE_PATCHES_TYPE = "array<struct<votes: bigint, patch: bigint>>"
# Blocks of query points per task. A patch that receives more is replicated across several tasks.
_QUERY_BLOCKS = 2
# Approximate bucket size of the stored vectors, in blocks.
_BUCKET_BLOCKS = 4
# Number of waves used to shuffle every vector of a large table once.
_WAVES_PER_COPY = 3
# Points per batch when counting votes. A point with k neighbours generates about 2 * k^2 votes.
_MAX_VOTERS = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent search settings.

    Each point probes up to ``visits`` patches per iteration. The search stops when the fraction of neighbours
    replaced in an iteration falls below ``least_gain``.
    """

    visits: int = 4
    least_gain: float = 0.005

    def __post_init__(self) -> None:
        if self.visits < 1:
            raise ValueError("A point must visit at least one patch per round.")


class _FlatNeighbourLists(NamedTuple):
    """Neighbour lists flattened into parallel arrays; ``guest`` is the row index of each entry's query point."""

    guest: np.ndarray
    distance: np.ndarray
    neighbour: np.ndarray
    their_patch: np.ndarray
    their_copies: np.ndarray
    found_in: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> _FlatNeighbourLists:
        columns = [pc.list_parent_indices(lists), *pc.list_flatten(lists).flatten()]
        return cls(*(column.to_numpy() for column in columns))

    def take(self, rows: np.ndarray) -> _FlatNeighbourLists:
        return _FlatNeighbourLists(*(column[rows] for column in self))

    def best(self, k: int) -> _FlatNeighbourLists:
        """Return each point's ``k`` nearest neighbours in order, keeping the earliest found of any duplicates."""
        order = argsort_within_groups(
            self.guest, self.distance, self.neighbour, self.found_in
        )
        query_rows = self.guest[order]
        neighbours = self.neighbour[order]
        order = order[
            (np.diff(query_rows, prepend=-1) > 0)
            | (neighbours != np.roll(neighbours, 1))
        ]
        return self.take(order[positions_within_groups(self.guest[order]) < k])

    def lists(self, size: int) -> pa.Array:
        return _group_by_query(
            self.guest, size, **dict(zip(self._fields[1:], self[1:]))
        )


def distinct_points(
    vectors: DataFrame, groups: Groups, folder: str | None = None
) -> tuple[DataFrame, Groups]:
    """Deduplicate each group's vectors by ``story``, then store and count the result.

    Each row has a ``story``, its ``embedding``, its smallest ``id`` and its number of ``copies``. Large inputs are
    bucketed by id under ``folder`` so that later joins do not shuffle the vectors.
    """
    spark = vectors.sparkSession
    keys = groups.keys
    point_keys = [*groups.keys, "id"]
    rows = vectors.selectExpr(*keys, "story", f"{groups.row_id} AS id", "embedding")
    by_story = rows.groupBy(*keys, "story")
    story_aggs = [expr("min(id) AS id"), expr("count(*) AS copies")]
    num_buckets = groups.rows // (_BUCKET_BLOCKS * get_block_rows(spark))
    if not num_buckets:
        return Groups.in_passing(
            by_story.agg(*story_aggs, expr("first(embedding) AS embedding")), keys, "id"
        )

    num_waves = _num_waves(groups, groups.rows)
    story_stats = (
        materialize(by_story.agg(*story_aggs))
        if num_waves > 1
        else by_story.agg(*story_aggs)
    )
    num_buckets = max(num_buckets, task_count(spark))
    combined = rows.unionByName(story_stats, allowMissingColumns=True)
    merge_aggs = expr("max(copies) AS copies"), expr(
        "first(embedding, true) AS embedding"
    )
    points = (
        combined.repartition(num_buckets, *point_keys)
        .groupBy(*point_keys, "story")
        .agg(*merge_aggs)
        .filter("copies IS NOT NULL")
    )
    bucketed_points = save_bucketed(
        points, point_keys, num_buckets, dealt=True, folder=folder, waves=num_waves
    )
    return bucketed_points, Groups.of(bucketed_points, keys, "id")


def run_nn_descent(
    points: DataFrame,
    groups: Groups,
    k: int,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each of the :func:`distinct_points`.

    Returns ``id``, ``copies``, ``patch`` and the neighbour list ``near``, whose entries hold the exact ``distance``,
    ``neighbour``, ``their_patch`` and ``their_copies``. Lists are sorted by distance and id, and have ``k`` entries
    unless the group has too few points.
    """
    spark, keys = points.sparkSession, groups.keys
    block_rows = max(get_block_rows(spark), 4 * (k + 1))
    target_cell_rows = max(probed_cell_rows(groups, block_rows), 2 * (k + 1))
    cell_sizes = CellSizes(
        split_above=block_rows, target=target_cell_rows, always_above=2 * (k + 1)
    )
    points = points.select(*keys, "id", "copies", "embedding")
    index = CellIndex.build(points, groups, cell_sizes, store=False)
    # For small inputs, saving the final lists is not worth an extra job.
    is_large = groups.rows > block_rows
    with latest_files(spark) if is_large else nullcontext(as_files) as store:
        state, [num_probes] = materialize_with_metrics(
            _init_search_state(index, points, descent), "sum(size(next))", store=store
        )
        schema = output_schema(state, state.columns, "gained bigint")
        for iteration in count(1):
            search_fn, merge_fn = (
                partial(step, k=k, visits=descent.visits, number=iteration)
                for step in (_search_patch, _merge_patch_results)
            )
            with scratch_files(spark) as scratch_store:
                probe_results = _probe_patches(
                    state,
                    points,
                    groups,
                    search_fn,
                    groups.rows + num_probes,
                    block_rows,
                    scratch_store,
                )
                state, [num_updates, num_incomplete, num_probes] = (
                    materialize_with_metrics(
                        _merge_probe_results(
                            probe_results,
                            groups,
                            merge_fn,
                            schema,
                            block_rows,
                            scratch_store,
                        ),
                        *(
                            "sum(gained)",
                            f"count_if(size(near) < {k})",
                            "sum(size(next))",
                        ),
                        store=store,
                    )
                )
            if num_incomplete and iteration == 1:
                state = _with_fallback_patch(state, index, k)
            elif not num_probes or num_updates < descent.least_gain * k * groups.rows:
                neighbour_lists = state.selectExpr(
                    *keys, "id", "copies", "home AS patch", "near"
                )
                return as_files(neighbour_lists) if is_large else neighbour_lists


def find_approximate_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return ``k`` rows of ``neighbour``, ``distance`` and ``rank`` per ``id`` in ``points(keys, id, embedding)``.

    Identical vectors are deduplicated for the search and rank as each other's nearest neighbours.
    """
    spark = points.sparkSession
    vectors = points.select(*keys, "id", "embedding")
    keys_sql = ", ".join(keys)
    vectors = with_packed_vectors(vectors).withColumn(
        "story", vector_digest("embedding")
    )
    with temporary_folder(spark, shared_folder(spark)) as folder:
        with scratch_files(spark) as scratch_store:
            vectors, input_groups = Groups.in_passing(
                vectors, keys, "id", scratch_store
            )
            unique_points, groups = distinct_points(vectors, input_groups, folder)
            rows = as_files(vectors.drop("embedding"))
        neighbour_lists = run_nn_descent(unique_points, groups, k, descent)
        stories = as_files(unique_points.drop("embedding"))

    def build_join_key(id_expr: str) -> str:
        return f"struct({keys_sql}, {id_expr} AS id) AS point"

    # Only the first k + 1 duplicates of a vector are needed, and Spark drops the rest before the shuffle.
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {keys_sql}, story ORDER BY id) AS place"
    )
    duplicate_ids = (
        rows.selectExpr(*keys, "story", "id", row_number_sql)
        .filter(f"place <= {k + 1}")
        .groupBy(*keys, "story")
        .agg(expr("collect_list(id) AS ids"))
        .selectExpr(build_join_key("array_min(ids)"), "ids")
    )
    neighbours_with_self_sql = (
        "arrays_zip(array_append(near.distance, 0D), array_append(near.neighbour, id))"
    )
    links = neighbour_lists.selectExpr(
        *keys, "id", f"inline({neighbours_with_self_sql}) AS (distance, other)"
    )
    candidates = (
        lookup_join(
            links.selectExpr("*", build_join_key("other")),
            duplicate_ids,
            "point",
            "id",
            row_weight="size(ids)",
        )
        .selectExpr(*keys, "id", "distance", "explode(ids) AS neighbour")
        .groupBy(*keys, "id")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(distance, neighbour))), 1, {k + 1}) AS near"
            )
        )
        .join(stories, [*keys, "id"])
        .selectExpr(build_join_key("story"), "near")
    )
    top_k_sql = f"posexplode(slice(filter(near, item -> item.neighbour != id), 1, {k})) AS (place, item)"
    return (
        lookup_join(
            rows.selectExpr(*keys, "id", build_join_key("story")),
            candidates,
            "point",
            "id",
            row_weight="size(near)",
        )
        .selectExpr(*keys, "id", top_k_sql)
        .selectExpr(*keys, "id", "item.neighbour", "item.distance", "place + 1 AS rank")
    )


def _init_search_state(
    index: CellIndex, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Assign each point a ``home`` patch, an empty neighbour list and the patches to probe ``next``.

    A cell that is still too large for one task is split into several patches, which also probe each other.
    """
    ranked_cells = index.ranked_cells(points, descent.visits)
    point_cols = [*index.keys, "id", "copies"]
    routes = ranked_cells.selectExpr(
        "* EXCEPT (cells)", "transform(cells, cell -> xxhash64(cell, 0L)) AS route"
    )
    if index.cells.largest > index.sizes.split_above:
        exploded_cells = ranked_cells.selectExpr(
            *point_cols, "posexplode(cells) AS (place, cell)"
        )
        patch_sql = (
            "xxhash64(cell, pmod(xxhash64(id) % blocks + shift, blocks)) AS patch"
        )
        routes = (
            index.cells.attach(
                exploded_cells,
                index.cells.block_counts("blocks", index.sizes.split_above),
            )
            .selectExpr("*", "explode(array(0, 1)) AS shift")
            .groupBy(*point_cols)
            .agg(
                expr(
                    f"array_distinct(sort_array(collect_list(struct(place, shift, {patch_sql}))).patch) AS route"
                )
            )
        )
    return routes.selectExpr(
        *point_cols,
        "route[0] AS home",
        f"CAST(array() AS {_NEIGHBOUR_LIST_TYPE}) AS near",
        "array(route[0]) AS visited",
        f"slice(route, 2, {descent.visits}) AS next",
    )


def _with_fallback_patch(state: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Make points with fewer than ``k`` neighbours probe their group's largest cell, which can fill any list."""
    fallback_patches = index.cells.sizes.groupBy(*index.keys).agg(
        expr("array(xxhash64(max(struct(group_rows, cell)).cell, 0L)) AS largest")
    )
    next_patches = expr(
        f"if(size(near) < {k}, array_except(concat(next, largest), visited), next)"
    )
    return (
        index.groups.attach(state, fallback_patches)
        .withColumn("next", next_patches)
        .drop("largest")
    )


def _probe_patches(
    state: DataFrame,
    points: DataFrame,
    groups: Groups,
    search_fn: Callable,
    estimated_rows: int,
    block: int,
    store: Store,
) -> DataFrame:
    """Search each point's home and next patches, about ``estimated_rows`` probes in total.

    Probes outside the home patch omit the neighbour list and carry only its length and maximum distance (``reach``).
    """
    keys = groups.keys
    point_cols = ["id", "copies", "home"]
    probes = state.selectExpr(
        *keys,
        *point_cols,
        "near",
        "size(near) AS known",
        "try_element_at(near.distance, -1) AS reach",
        "concat(visited, next) AS visited",
        "explode(array_append(next, home)) AS patch",
    ).withColumn("near", expr("if(patch = home, near, array())"))
    probes, vectors = _with_shard(probes, groups, block), points.drop("copies")
    schema = output_schema(
        probes,
        [*keys, *point_cols, "visited"],
        f"near {_NEIGHBOUR_LIST_TYPE}, leads {_CANDIDATE_PATCHES_TYPE}",
    )
    num_waves = _num_waves(groups, estimated_rows)
    partition_keys = [*keys, "patch", "shard"]

    def search_wave(wave_filter: Column) -> DataFrame:
        wave_probes = probes.filter(wave_filter)
        wave_probes = (
            broadcast_if_small(wave_probes, estimated_rows)
            if groups.rows <= block
            else wave_probes.hint("shuffle_hash")
        )
        probes_with_vectors = vectors.join(wave_probes, [*keys, "id"])
        return grouped(
            probes_with_vectors,
            partition_keys,
            search_fn,
            schema,
            estimated_rows // num_waves // block,
        )

    release_shuffles_if_large(state.sparkSession, groups.rows)
    return run_in_waves(search_wave, partition_keys, num_waves, store)


def _merge_probe_results(
    reports: DataFrame,
    groups: Groups,
    merge_fn: Callable,
    schema: StructType,
    block: int,
    store: Store,
) -> DataFrame:
    """Merge probe results into each point's list. A point's results take about as much shuffle space as its vector."""
    partition_keys = [*groups.keys, "home"]
    num_waves = _num_waves(groups, groups.rows)

    def merge_wave(wave_filter: Column) -> DataFrame:
        return grouped(
            reports.filter(wave_filter),
            partition_keys,
            merge_fn,
            schema,
            groups.rows // num_waves // block,
        )

    return run_in_waves(merge_wave, partition_keys, num_waves, store)


def _num_waves(groups: Groups, vectors: int) -> int:
    return wave_count(
        groups.sizes.sparkSession, vectors, math.ceil(groups.rows / _WAVES_PER_COPY)
    )


def _with_shard(guests: DataFrame, groups: Groups, block: int) -> DataFrame:
    """Add a ``shard`` column to handle skew: one vector, such as the empty text's, can be every point's neighbour."""
    if groups.largest <= _QUERY_BLOCKS * block:
        return guests.selectExpr("*", "0L AS shard")
    patches = Groups.of(guests.filter("patch != home"), [*groups.keys, "patch"], "id")
    shards_sql = "if(patch = home, sequence(0L, nvl(shards, 1) - 1), array(pmod(xxhash64(id, patch), shards)))"
    with_shard_counts = patches.attach(
        guests, patches.block_counts("shards", _QUERY_BLOCKS * block), "left"
    )
    return with_shard_counts.selectExpr(
        "* EXCEPT (shards)", f"explode({shards_sql}) AS shard"
    )


def _search_patch(guests: pa.Table, k: int, visits: int, number: int) -> Columns:
    """Run iteration ``number`` on one patch, returning full lists for members and any new results for non-members."""
    order = pc.sort_indices(guests["id"])
    vectors = to_matrix(guests["embedding"])[order.to_numpy()]
    guests = guests.drop_columns("embedding").take(order).combine_chunks()
    ids, home_patches, copies = (
        guests[name].to_numpy() for name in ("id", "home", "copies")
    )
    is_member = home_patches == guests["patch"].to_numpy()
    candidate_chunks = [_FlatNeighbourLists.of(guests["near"])]
    members = np.flatnonzero(is_member)
    non_members = np.flatnonzero(~is_member)
    max_distances = np.where(
        guests["known"].to_numpy() < k, np.inf, guests["reach"].to_numpy()
    )

    def add_candidates(
        rows: np.ndarray, candidates: np.ndarray, distances: np.ndarray
    ) -> None:
        in_range = distances <= max_distances[rows]
        rows = rows[in_range]
        candidates = candidates[in_range]
        iterations = np.full(in_range.sum(), number, np.int32)
        candidate_chunks.append(
            _FlatNeighbourLists(
                rows,
                distances[in_range],
                ids[candidates],
                home_patches[candidates],
                copies[candidates],
                iterations,
            )
        )

    member_block = VectorBlock(vectors[members], members, np.zeros_like(members))
    if number == 1:
        results = Matches.joined(
            list(
                match_blocks(
                    member_block,
                    member_block,
                    max_distances[members],
                    SearchConfig(k=k),
                )
            )
        )
        add_candidates(members[results.queries], results.candidates, results.distances)
        max_distances[members[results.queries[results.ranks == k]]] = results.distances[
            results.ranks == k
        ]
    rows, columns, distances = close_pairs(
        vectors[non_members],
        member_block.vectors,
        max_distances[non_members],
        max_distances[members],
        k,
    )
    add_candidates(non_members[rows], members[columns], distances)
    add_candidates(members[columns], non_members[rows], distances)
    del vectors, member_block

    links = _FlatNeighbourLists(*map(np.concatenate, zip(*candidate_chunks))).best(k)
    results = {
        "near": links.lists(len(ids)),
        "leads": _select_candidate_patches(guests, links, k, visits),
    }
    has_results = np.any(
        [pc.list_value_length(lists).to_numpy() for lists in results.values()], axis=0
    )
    return build_output_columns(
        pa.table(build_output_columns(guests, **results)).filter(
            is_member | has_results
        )
    )


def _merge_patch_results(
    reports: pa.Table, k: int, visits: int, number: int
) -> Columns:
    """Merge one home patch's results into each point's list, new neighbour count (``gained``) and ``next`` patches."""
    reports = reports.combine_chunks()
    _, first_rows, point_indices = np.unique(
        reports["id"].to_numpy(), return_index=True, return_inverse=True
    )
    links = _FlatNeighbourLists.of(reports["near"])
    links = links._replace(guest=point_indices[links.guest]).best(k)
    update_counts = np.bincount(
        links.guest[links.found_in == number], minlength=len(first_rows)
    )

    voters = point_indices[pc.list_parent_indices(reports["leads"]).to_numpy()]
    votes, patches = (
        column.to_numpy() for column in pc.list_flatten(reports["leads"]).flatten()
    )
    unique_patches, patch_codes = np.unique(patches, return_inverse=True)
    order = np.lexsort((-patch_codes, -votes, voters))
    order = order[
        np.sort(
            np.unique(
                (voters * len(unique_patches) + patch_codes)[order], return_index=True
            )[1]
        )
    ]
    order = order[
        (positions_within_groups(voters[order]) < visits)
        & (update_counts[voters[order]] > 0)
    ]
    next_patches = to_list_array(
        np.bincount(voters[order], minlength=len(first_rows)), patches[order]
    )
    points = reports.drop_columns(["near", "leads"]).take(first_rows)
    return build_output_columns(
        points,
        near=links.lists(len(first_rows)),
        gained=update_counts,
        next=next_patches,
    )


def _select_candidate_patches(
    guests: pa.Table, links: _FlatNeighbourLists, k: int, visits: int
) -> pa.Array:
    """For each point, select the unvisited patches that contain the most of its one- and two-hop neighbours."""
    home_patches = guests["home"].to_numpy()
    num_points = len(guests)
    patches, patch_codes = np.unique(
        np.append(home_patches, links.their_patch), return_inverse=True
    )
    patch_codes = patch_codes.astype(np.min_scalar_type(num_points * len(patches)))
    neighbour_codes = patch_codes[:num_points, None].repeat(k + 1, axis=1)
    neighbour_codes[links.guest, positions_within_groups(links.guest)] = patch_codes[
        num_points:
    ]

    targets = pc.index_in(links.neighbour, guests["id"]).fill_null(-1).to_numpy()
    sources = links.guest[targets >= 0]
    targets = targets[targets >= 0]
    self_loops = np.arange(num_points)
    voters = np.hstack([sources, targets, self_loops])
    neighbour_rows = np.hstack([targets, sources, self_loops])
    is_current_patch = patches == guests["patch"][0].as_py()
    visited_codes = (
        pc.index_in(pc.list_flatten(guests["visited"]), pa.array(patches))
        .fill_null(-1)
        .to_numpy()
    )
    visited_pairs = (
        pc.list_parent_indices(guests["visited"]).to_numpy() * len(patches)
        + visited_codes
    )[visited_codes >= 0]

    def count_votes(start: int) -> tuple[np.ndarray, ...]:
        in_batch = (voters >= start) & (voters < start + _MAX_VOTERS)
        voted_codes = neighbour_codes[neighbour_rows[in_batch]]
        rows = voters[in_batch, None].astype(patch_codes.dtype)
        pairs, votes = np.unique(
            (rows * len(patches) + voted_codes)[~is_current_patch[voted_codes]],
            return_counts=True,
        )
        is_unvisited = ~np.isin(
            pairs,
            visited_pairs[
                visited_pairs // (_MAX_VOTERS * len(patches)) == start // _MAX_VOTERS
            ],
        )
        (query_rows, candidate_codes), votes = (
            np.divmod(pairs[is_unvisited].astype(np.intp), len(patches)),
            votes[is_unvisited],
        )
        top_indices = np.lexsort((-votes, query_rows))[
            positions_within_groups(query_rows) < visits
        ]
        return (
            query_rows[top_indices],
            votes[top_indices],
            patches[candidate_codes[top_indices]],
        )

    query_rows, votes, selected_patches = map(
        np.concatenate, zip(*map(count_votes, range(0, num_points, _MAX_VOTERS)))
    )
    return _group_by_query(query_rows, num_points, votes=votes, patch=selected_patches)


def _group_by_query(guest: np.ndarray, size: int, **fields: np.ndarray) -> pa.Array:
    return to_list_array(
        np.bincount(guest, minlength=size),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
