"""Nearest-neighbour and radius search within groups of vectors.

Candidate pairs are never materialised as rows: each task compares a block of queries with a block of candidates using
a matrix product and returns only the matches. Groups are partitioned into :mod:`cells <newsflow.operators.cells>`.

An exact search probes each query's nearest cell to get a distance bound, then filters and refines. Only a compact
:mod:`sketch <newsflow.operators.sketches>` of the query is sent to the cells within that bound and compared with their
members' sketches. Full vectors are fetched only for the queries and members that the sketches cannot prune.
An approximate search probes the nearest few cells, with the probe count calibrated on a sample. Neighbour lists are
always full length, and distances always exact. For an all-points search, see :mod:`newsflow.operators.descent`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from newsflow.arrays import to_list_array, to_matrix
from newsflow.operators import sketches
from newsflow.operators.block_search import (
    Matches,
    SearchConfig,
    VectorBlock,
    match_blocks,
    prune_duplicate_candidates,
)
from newsflow.operators.cells import CellIndex, CellSizes, probed_cell_rows
from newsflow.operators.groups import (
    Columns,
    Groups,
    dispatch_by_group_size,
    build_output_columns,
    map_small_groups,
    output_schema,
    materialize_packed,
    with_packed_vectors,
)
from newsflow.runtime import (
    Store,
    broadcast_if_small,
    run_in_waves,
    materialize,
    materialize_with_metrics,
    task_count,
    wave_count,
)
from newsflow.session import get_block_rows
from newsflow.sources.stages import save_bucketed

_MIN_CELL_ROWS = 64
# Approximate number of queries sampled per group to calibrate the probe count.
_CALIBRATION_QUERIES = 256
_PROBE_GROWTH_FACTOR = 16
_COPIES_PER_WAVE = 2
_OUTPUT_ROWS = 1 << 16


def find_neighbours(
    points: DataFrame, keys: Sequence[str], search: SearchConfig
) -> DataFrame:
    """Return one row per match: ``keys``, the query's ``id``, its ``neighbour``, their ``distance`` and ``rank``.

    ``points`` has the ``keys``, an ``id`` and an ``embedding``, plus an integer ``stamp`` if the search
    has a lag. The optional flags ``seeks`` and ``offered`` select the query and candidate rows respectively.
    ``rank`` is 1-based and omitted for a radius search. Every group uses the distributed search.
    """
    points = _select_search_columns(points, keys)
    return _search_large_groups(
        points, Groups.of(points, keys, "id"), search, always_split=True
    )


def find_neighbours_in_each(
    points: DataFrame, keys: Sequence[str], search: SearchConfig
) -> DataFrame:
    """Run an exact :func:`find_neighbours` over many groups. Groups that fit in a block share a single shuffle."""
    if not search.is_exact:
        raise ValueError(
            "Small groups are searched exactly, so the large ones among them must be too."
        )
    points = _select_search_columns(points, keys)
    groups = Groups.of(points, keys, "id")
    return dispatch_by_group_size(
        points,
        groups,
        partial(_search_small_groups, search=search),
        partial(_search_large_groups, search=search),
    )


def index_points(
    points: DataFrame,
    keys: Sequence[str],
    search: SearchConfig,
    store: Store = materialize,
) -> CellIndex:
    """Build a reusable index of ``points`` for :func:`find_in_index`. Extra columns are preserved on its members."""
    return build_index(
        *_materialize_points(points, keys, store),
        search,
        always_split=True,
        store=store,
    )


def find_in_index(
    index: CellIndex, queries: DataFrame, search: SearchConfig
) -> DataFrame:
    """Like :func:`find_neighbours`, but query an index built by :func:`index_points` with the same ``search``."""
    return search_index(
        index,
        *_materialize_points(_select_search_columns(queries, index.keys), index.keys),
        search,
    ).drop("cell")


def build_index(
    candidates: DataFrame,
    groups: Groups,
    search: SearchConfig,
    always_split: bool = False,
    store: Store = materialize,
) -> CellIndex:
    """Build an index with cells sized for ``search``. For a few blocks, brute force is cheaper than exact pruning."""
    block_rows = get_block_rows(candidates.sparkSession)
    split_threshold, target_rows = (
        (4 * block_rows, block_rows // 2)
        if search.is_exact
        else (block_rows, probed_cell_rows(groups, block_rows))
    )

    def prune_duplicates(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return block.take(
            prune_duplicate_candidates(
                to_matrix(block["embedding"]), block["stamp"].to_numpy(), search
            )
        )

    sizes = CellSizes(
        split_threshold, max(target_rows, 1), _MIN_CELL_ROWS if always_split else None
    )
    return CellIndex.build(
        candidates, groups, sizes, prune_duplicates if search.k else None, store
    )


def search_index(
    index: CellIndex, queries: DataFrame, query_groups: Groups, search: SearchConfig
) -> DataFrame:
    """Search ``index`` for the ``queries`` in ``query_groups``, returning matches as in :func:`find_neighbours`."""
    keys = query_groups.keys
    max_distance = float("inf") if search.radius is None else float(search.radius)
    queries = queries.select(
        *keys, "id", "embedding", "stamp", lit(max_distance).alias("reach")
    )
    if not index.levels:
        return _best_matches(
            _search_cells(index, index.nearest_cells(queries, 1), search), keys, search
        )
    if not search.k:
        return _best_matches(
            _filter_and_refine(index, queries.selectExpr("*", "-1L AS home"), search),
            keys,
            search,
        )
    if search.is_exact:
        return _search_exact(index, queries, search)
    return _search_approximate(
        index,
        queries,
        search,
        search.probes or _estimate_probe_count(index, queries, query_groups, search),
    )


def _select_search_columns(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    defaults = {"seeks": "true", "offered": "true", "stamp": "0L"}
    optional_cols = (
        name if name in points.columns else f"{value} AS {name}"
        for name, value in defaults.items()
    )
    return points.selectExpr(*keys, "id", "embedding", *optional_cols)


def _materialize_points(
    points: DataFrame, keys: Sequence[str], store: Store = materialize
) -> tuple[DataFrame, Groups]:
    stamped_points = (
        points if "stamp" in points.columns else points.selectExpr("*", "0L AS stamp")
    )
    return Groups.in_passing(with_packed_vectors(stamped_points), keys, "id", store)


def _search_exact(
    index: CellIndex, queries: DataFrame, search: SearchConfig
) -> DataFrame:
    """Bound each query's k-th neighbour distance using its nearest cell, then search other cells within that bound."""
    keys = index.keys
    assigned_queries = index.nearest_cells(queries, 1)
    initial_matches = materialize(_search_cells(index, assigned_queries, search))
    tolerance = (
        0 if search.cosine_decimals is None else 4 * 10.0**-search.cosine_decimals
    )
    kth_matches = _best_matches(initial_matches, keys, search).filter(
        f"rank = {search.k}"
    )
    bounds = kth_matches.selectExpr(
        *keys,
        "id",
        f"greatest(distance, sqrt(distance * distance + {tolerance})) AS bound",
    )
    bounded_queries = assigned_queries.join(
        broadcast_if_small(bounds, index.groups.rows), [*keys, "id"], "left"
    ).selectExpr(
        "* EXCEPT (reach, bound, cell, detour)",
        "coalesce(bound, reach) AS reach",
        "cell AS home",
    )
    return _best_matches(
        initial_matches.unionByName(_filter_and_refine(index, bounded_queries, search)),
        keys,
        search,
    )


def _filter_and_refine(
    index: CellIndex, queries: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the match lists within each query's search radius (``reach``), excluding its ``home`` cell.

    In a dense region, the number of cells per query grows with the group size. Cells are therefore processed in
    sequential waves, which limits disk usage to a few copies of the vectors at a time.
    """
    spark = queries.sparkSession
    keys = index.keys
    groups = index.groups
    axes = sketches.fit_axes(index.members, groups)
    id_cols = [*keys, "cell", "id"]
    queries = materialize(sketches.with_sketches(queries, groups, axes))
    cell_probes = index.reachable_cells(queries, search.lag).filter("cell != home")
    cell_probes, queries = cell_probes.select(
        *id_cols, "sketch", "stamp", "reach"
    ), queries.drop("reach", "sketch")
    probe_groups = Groups.of(cell_probes, index.cells.keys, "id")
    num_waves = wave_count(spark, probe_groups.rows, _COPIES_PER_WAVE * groups.rows)
    if num_waves > 1:
        queries = save_bucketed(
            queries,
            [*keys, "id"],
            task_count(spark, probe_groups.rows // num_waves // get_block_rows(spark)),
        )

    def filter_by_sketch(visitors: pa.Table, candidates: pa.Table) -> Columns:
        candidates = candidates.sort_by("id")
        query_mask, candidate_mask = (
            sketches.prune_candidates(visitors, candidates, search)
            if len(candidates)
            else ([], [])
        )
        filtered_tables = [
            visitors.take(np.flatnonzero(query_mask)),
            candidates.take(np.flatnonzero(candidate_mask)),
        ]
        return build_output_columns(
            pa.concat_tables(filtered_tables, promote_options="default")
        )

    def search_wave(wave_filter: Column) -> DataFrame:
        candidates = index.members.filter(wave_filter)
        schema = output_schema(cell_probes, [*id_cols, "reach"])
        candidate_sketches = sketches.with_sketches(candidates, groups, axes).select(
            *id_cols, "sketch", "stamp"
        )
        filtered = probe_groups.meet(
            cell_probes.filter(wave_filter),
            candidate_sketches,
            filter_by_sketch,
            schema,
            index.cells,
        )
        deduplicated, [query_count, candidate_count] = materialize_with_metrics(
            filtered.distinct(), "count(reach)", "count_if(reach IS NULL)"
        )
        filtered_queries = deduplicated.filter("reach IS NOT NULL")
        filtered_candidates = deduplicated.filter("reach IS NULL")
        hinted_queries = (
            filtered_queries.hint("shuffle_hash")
            if num_waves > 1
            else broadcast_if_small(filtered_queries, query_count)
        )
        pruned_index = replace(
            index,
            members=candidates.join(
                broadcast_if_small(filtered_candidates, candidate_count),
                [*keys, "id"],
                "semi",
            ),
        )
        return _search_cells(
            pruned_index, queries.join(hinted_queries, [*keys, "id"]), search
        )

    return run_in_waves(search_wave, index.cells.keys, num_waves)


def _search_approximate(
    index: CellIndex, queries: DataFrame, search: SearchConfig, probes: int
) -> DataFrame:
    """Probe the nearest cells, retrying with more probes for queries that have fewer than ``k`` matches."""
    keys = index.keys
    match_lists = _search_cells(index, index.nearest_cells(queries, probes), search)
    all_query_matches = match_lists.unionByName(
        queries.select(*keys, "id"), allowMissingColumns=True
    )
    merged, [incomplete_count] = materialize_with_metrics(
        _merge_match_lists(all_query_matches, keys, search),
        f"count_if(size(matches) < {search.k})",
    )
    if not incomplete_count or probes >= index.longest_detour:
        return _explode_ranked_matches(merged, keys)
    complete = merged.filter(f"size(matches) = {search.k}")
    retry_matches = _search_approximate(
        index,
        queries.join(complete, [*keys, "id"], "anti"),
        search,
        _PROBE_GROWTH_FACTOR * probes,
    )
    return _explode_ranked_matches(complete, keys).unionByName(retry_matches)


def _search_small_groups(
    points: DataFrame, groups: Groups, search: SearchConfig
) -> DataFrame:
    keys = groups.keys
    max_distance = np.inf if search.radius is None else search.radius

    def search_groups(table: pa.Table, group_slices: list[slice]) -> Iterator[Columns]:
        row_indices = np.arange(len(table))
        id_table = table.select([*keys, "id"])
        vectors = VectorBlock(
            to_matrix(table["embedding"]), row_indices, table["stamp"].to_numpy()
        )
        is_query = table["seeks"].to_numpy()
        is_candidate = table["offered"].to_numpy()

        def to_output_columns(batches: list[Matches]) -> Columns:
            matches = Matches.joined(batches)
            neighbour_ids = id_table["id"].take(matches.candidates)
            return build_output_columns(
                id_table.take(matches.queries),
                neighbour=neighbour_ids,
                distance=matches.distances,
                rank=matches.ranks,
            )

        buffer, buffered_rows = [], 0
        for group_slice in group_slices:
            queries = vectors.take(row_indices[group_slice][is_query[group_slice]])
            candidates = vectors.take(
                row_indices[group_slice][is_candidate[group_slice]]
            )
            for batch in match_blocks(
                queries, candidates, np.full(len(queries.ids), max_distance), search
            ):
                buffer.append(batch._replace(queries=queries.ids[batch.queries]))
                buffered_rows += len(batch.queries)
                if buffered_rows > _OUTPUT_ROWS:
                    yield to_output_columns(buffer)
                    buffer, buffered_rows = [], 0
        yield to_output_columns(buffer)

    match_fields = f"neighbour {_id_type(points)}, distance double" + (
        ", rank int" if search.k else ""
    )
    schema = output_schema(points, [*keys, "id"], match_fields)
    return map_small_groups(
        points, keys, search_groups, schema, groups.rows, order=["id"]
    )


def _search_large_groups(
    points: DataFrame, groups: Groups, search: SearchConfig, always_split: bool = False
) -> DataFrame:
    points = materialize_packed(points)
    if search.lag and search.lag.most:
        # All eligible candidates fall in the query's period or the previous one.
        period = f"(stamp - pmod(stamp, {search.lag.most})) DIV {search.lag.most}"
        points = points.selectExpr(
            "*", f"explode(array({period}, {period} + 1)) AS period"
        )
        points = points.withColumn("seeks", expr(f"seeks AND period = {period}"))
        groups = Groups.of(points, [*groups.keys, "period"], "id")
    index = build_index(
        points.filter("offered").drop("seeks", "offered"), groups, search, always_split
    )
    queries = points.filter("seeks")
    query_groups = groups if search.is_exact else Groups.of(queries, groups.keys, "id")
    return search_index(index, queries, query_groups, search).drop("period", "cell")


def _search_cells(
    index: CellIndex, visits: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return one ``matches`` list per query-cell pair in ``visits`` and block of that cell, omitting empty lists."""
    keys = index.keys
    # A radius search may match every pair in a tile, so it uses smaller tiles.
    tile_rows = None if search.k else max(get_block_rows(visits.sparkSession) // 4, 1)
    probe_groups = Groups.of(visits, index.cells.keys, "id")
    members = index.members.select(*index.cells.keys, "id", "embedding", "stamp")
    compare = partial(_compare_blocks, search=search)
    return probe_groups.meet(
        visits, members, compare, _list_schema(visits, keys), index.cells, tile_rows
    )


def _estimate_probe_count(
    index: CellIndex, queries: DataFrame, query_groups: Groups, search: SearchConfig
) -> int:
    """Estimate the probes needed for the target recall from a single-pass exact search on a sample of queries."""
    keys = query_groups.keys
    sampled = query_groups.attach(queries, query_groups.sizes).filter(
        f"pmod(xxhash64(id, 'trial'), group_rows) < {_CALIBRATION_QUERIES}"
    )
    calibration_queries = materialize(sampled.drop("group_rows"))

    def compare(block: pa.Table, visitors: pa.Table | None) -> Columns:
        return (
            _compare_blocks(visitors, block, search)
            if visitors
            else dict.fromkeys([*keys, "id", "matches"], [])
        )

    groups = query_groups if query_groups.few else Groups.of(index.members, keys, "id")
    match_lists = groups.map(
        index.members,
        calibration_queries,
        compare,
        _list_schema(calibration_queries, keys),
    )
    cell_probes = index.nearest_cells(calibration_queries, index.longest_detour).select(
        *keys, "id", "cell", "detour"
    )
    required_probes = (
        _best_matches(match_lists, keys, search)
        .join(cell_probes, [*keys, "id", "cell"])
        .groupBy(*keys)
        .agg(expr(f"percentile_approx(detour, {search.recall}) AS probes"))
    )
    return materialize_with_metrics(required_probes, "max(probes)")[1][0] or 1


def _compare_blocks(
    visitors: pa.Table, members: pa.Table, search: SearchConfig
) -> Columns:
    """Return each query in ``visitors`` with its list of ``matches`` in ``members``, omitting unmatched queries."""
    members = members.sort_by("id")
    query_vectors = to_matrix(visitors["embedding"])
    candidate_vectors = to_matrix(members["embedding"])
    queries, candidates = VectorBlock.of_blocks(
        visitors, query_vectors, members, candidate_vectors
    )
    matches = Matches.joined(
        list(match_blocks(queries, candidates, visitors["reach"].to_numpy(), search))
    )

    neighbour_ids, cell_ids = (
        members[name].take(matches.candidates).combine_chunks()
        for name in ("id", "cell")
    )
    field_names = ["closeness", "neighbour", "distance", "cell"]
    match_structs = pa.StructArray.from_arrays(
        [matches.closeness, neighbour_ids, matches.distances, cell_ids], field_names
    )
    query_indices, counts = np.unique(matches.queries, return_counts=True)
    return build_output_columns(
        visitors.drop_columns("embedding").take(query_indices),
        matches=to_list_array(counts, match_structs),
    )


def _merge_match_lists(
    match_lists: DataFrame, keys: list[str], search: SearchConfig
) -> DataFrame:
    """Return each query's top-k ``matches``. With few lists, merging arrays is far cheaper than sorting their rows."""
    top_k_sql = f"slice(sort_array(flatten(collect_list(matches))), 1, {search.k})"
    return match_lists.groupBy(*keys, "id").agg(expr(f"{top_k_sql} AS matches"))


def _explode_ranked_matches(merged: DataFrame, keys: list[str]) -> DataFrame:
    exploded = merged.selectExpr(*keys, "id", "posexplode(matches) AS (place, item)")
    return exploded.selectExpr(*keys, "id", "item.*", "place + 1 AS rank").drop(
        "closeness"
    )


def _best_matches(
    match_lists: DataFrame, keys: list[str], search: SearchConfig
) -> DataFrame:
    """Flatten the per-block match lists into rows, keeping the top ``k`` per query if ``k`` is set."""
    matches = match_lists.selectExpr(*keys, "id", "inline(matches)")
    if search.k:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)}, id ORDER BY closeness, neighbour)"
        matches = matches.selectExpr("*", f"{rank_sql} AS rank").filter(
            f"rank <= {search.k}"
        )
    return matches.drop("closeness")


def _list_schema(points: DataFrame, keys: list[str]) -> StructType:
    match_fields = f"closeness: double, neighbour: {_id_type(points)}, distance: double, cell: bigint"
    return output_schema(
        points, [*keys, "id"], f"matches array<struct<{match_fields}>>"
    )


def _id_type(points: DataFrame) -> str:
    return points.schema["id"].dataType.simpleString()
