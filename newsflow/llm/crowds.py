"""Link the core of a large near-duplicate cluster without comparing its texts pairwise.

Chosen Path cannot split such a cluster, and brute force would be quadratic. Instead, each set is compared with a
centroid: the shingles found in most of the cluster. Two sets that each lack only a few of those shingles must share
all the rest, so the sets close enough to the centroid are all linked, at a cost of one comparison per set.

The outer ring holds sets that are similar to the centroid, but not necessarily to each other. Each is reduced to its
small symmetric difference from the centroid. Only those differences are compared, once rather than in every run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, lit, pmod
from pyspark.sql.types import StructType

from newsflow.llm.batches import binary_to_numpy
from newsflow.llm.chosen_path import JaccardJoin, required_block_count
from newsflow.llm.shingles import min_component_ids, intersection_sizes, shingle_sets
from newsflow.llm.sparse_join import sparse_join
from newsflow.operators.components import find_component_roots
from newsflow.operators.groups import Columns, grouped
from newsflow.operators.joins import lookup_join, salted_join
from newsflow.runtime import materialize, materialize_with_metrics

# The centroid only affects performance, so a small sample of members is enough to estimate it.
_MAJORITY_SAMPLE_SIZE = 15
_DIFFERENCE_TYPE = pa.struct(
    {"in_ring": pa.bool_(), "surplus": pa.float64(), "difference": pa.binary()}
)
# A difference of this many bytes counts as one set towards the block limit; the minimum load is half a set.
_BYTES_PER_LOAD = 16_000


def find_cluster_cores(
    buckets: DataFrame, with_texts: Callable[[DataFrame], DataFrame], join: JaccardJoin
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``core`` for the sets that :func:`compute_core_links` links within each core.

    A cluster consists of oversized ``buckets`` that share members. ``with_texts`` adds ``copies`` and ``text`` to sets.
    """
    oversized = (
        buckets.filter("blocks > 1")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(bucket)) AS buckets"))
    )
    oversized, [num_sets] = materialize_with_metrics(
        oversized.selectExpr("*", "buckets[0] AS node"), "count(*)"
    )
    if not num_sets:
        exprs = (
            "id AS set_id",
            "id AS copies",
            "id AS core",
            "true AS in_ring",
            "0D AS surplus",
            "X'' AS difference",
        )
        return buckets.sparkSession.range(1).filter("false").selectExpr(*exprs)

    @arrow_udf("binary")
    def compute_centroid(sample_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _majority_shingles(texts.values, join).tobytes()
                for texts in sample_texts
            ],
            pa.binary(),
        )

    @arrow_udf("in_ring boolean, surplus double, difference binary")
    def compare(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, join.shingle_words)
        pairs = zip(
            sets, (np.frombuffer(centroid.as_py(), np.uint64) for centroid in centroids)
        )
        return pa.array(
            [
                _difference_from_centre(shingles, centroid, join.threshold)
                for shingles, centroid in pairs
            ],
            _DIFFERENCE_TYPE,
        )

    clusters = find_component_roots(
        oversized.selectExpr("node", "explode(buckets) AS other")
    )
    members = lookup_join(oversized, clusters, "node", "set_id").selectExpr(
        "set_id", "coalesce(root, node) AS core"
    )
    members = materialize(with_texts(members))
    sample_groups = members.selectExpr("*", "xxhash64(text) AS draw").groupBy(
        "core", pmod("draw", lit(_MAJORITY_SAMPLE_SIZE))
    )
    sample_ids = sample_groups.agg(expr("min_by(set_id, draw) AS set_id")).select(
        "set_id"
    )
    samples = sparse_join(members, sample_ids, "set_id", "inner")
    centroids = materialize(
        samples.groupBy("core").agg(
            compute_centroid(collect_list("text")).alias("centre")
        )
    )
    compared = salted_join(members, centroids, "core", "set_id", "inner").withColumn(
        "found", compare("text", "centre")
    )
    return materialize(compared.select("set_id", "copies", "core", "found.*")).filter(
        "difference IS NOT NULL"
    )


def compute_core_links(cores: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the links within each core: ``node``, ``links`` (a count of linked rows) and a connected set ``other``."""
    inner = cores.filter("NOT in_ring").select("set_id", "copies", "core")
    totals = inner.groupBy("core").agg(
        expr("min(set_id) AS other"), expr("sum(copies) AS rows")
    )
    links = salted_join(inner, totals, "core", "set_id").selectExpr(
        "set_id AS node", "other", "rows - copies AS links"
    )

    loads = cores.selectExpr(
        "core",
        "in_ring",
        f"greatest(length(difference) / {_BYTES_PER_LOAD}, 0.5D) AS load",
    )
    block_counts = (
        loads.groupBy("core", "in_ring")
        .agg(required_block_count(join).alias("needed"))
        .groupBy("core")
    )
    layouts = block_counts.agg(
        expr("max(if(in_ring, needed, 0)) AS ring_blocks"),
        expr("sum(needed) AS blocks"),
    )
    layouts, [num_tiles] = materialize_with_metrics(
        layouts.filter("ring_blocks > 0"), "sum(ring_blocks * blocks)"
    )
    if not num_tiles:
        return links
    block_expr = "if(in_ring, 0, ring_blocks) + pmod(xxhash64(set_id), if(in_ring, ring_blocks, blocks - ring_blocks))"
    tiled = (
        lookup_join(cores, layouts, "core", "set_id", "inner")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, if(in_ring, blocks, ring_blocks) - 1)) AS partner",
        )
        .selectExpr(
            *cores.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    find_links = partial(_find_ring_links, join=join)
    schema = StructType.fromDDL("node bigint, other bigint, links bigint")
    return links.union(
        grouped(tiled, ["core", "low", "high"], find_links, schema, num_tiles)
    )


def _majority_shingles(texts: pa.Array, join: JaccardJoin) -> np.ndarray:
    shingles, counts = np.unique(
        np.concatenate(list(shingle_sets(texts, join.shingle_words))),
        return_counts=True,
    )
    return shingles[2 * counts > len(texts)]


def _difference_from_centre(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> tuple[bool, float, bytes | None]:
    """Return a set's ``(in_ring, surplus, difference)``; the difference is ``None`` if it is not similar to the centroid.

    Two sets are linked if their intersection is at least ``threshold / (1 + threshold)`` of their summed sizes. The
    intersection size is the centroid's size, minus the centroid shingles each set lacks, plus the overlap of their
    symmetric differences. Crediting half of the centroid to each set gives a per-set surplus: a pair is linked if
    its two surpluses and the overlap of its differences sum to at least 0.
    """
    difference = np.setxor1d(shingles, centroid, assume_unique=True)
    overlap = (len(shingles) + len(centroid) - len(difference)) // 2
    surplus = overlap - len(centroid) / 2 - len(shingles) * threshold / (1 + threshold)
    is_similar = surplus >= 0 or overlap >= threshold * (overlap + len(difference))
    return surplus < 0, surplus, difference.tobytes() if is_similar else None


def _find_ring_links(tile: pa.Table, join: JaccardJoin) -> Columns:
    """Find the links within one ring block, or between a ring block and another block."""
    ids, copies, surplus, blocks = (
        tile[name].to_numpy() for name in ("set_id", "copies", "surplus", "block")
    )
    data, offsets = binary_to_numpy(tile["difference"].combine_chunks())
    overlaps = intersection_sizes(np.split(data.view(np.uint64), offsets[1:-1] // 8))
    order_key = ids if tile["low"][0] == tile["high"][0] else blocks
    left, right = np.nonzero(
        (order_key[:, None] < order_key)
        & (overlaps + surplus[:, None] + surplus >= -1e-9)
    )
    links = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(ids)
    ).astype(np.int64)
    return {
        "node": ids[links > 0],
        "other": min_component_ids(ids, left, right)[links > 0],
        "links": links[links > 0],
    }
