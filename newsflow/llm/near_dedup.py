"""Find and cluster near-duplicate documents with an n-gram Jaccard similarity self-join.

Documents with identical shingle sets are collapsed into one weighted set. Chosen Path hashing assigns the sets to
buckets, whose members are compared pairwise: first by sketch, then exactly from their texts for sets with a candidate
match. A pair is assigned to the first run in which it shares a bucket, so it is counted once without materializing
pairs as rows. Buckets that remain oversized are compared in blocks, skipping pairs within their
:mod:`cores <newsflow.llm.crowds>`, which need no comparison.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, inline, struct

from newsflow.arrays import to_list_array
from newsflow.llm import shingles
from newsflow.llm.batches import sizes_to_bounds
from newsflow.llm.chosen_path import (
    JaccardJoin,
    required_block_count,
    assign_leaf_buckets,
)
from newsflow.llm.crowds import compute_core_links, find_cluster_cores
from newsflow.llm.rows import (
    document_key,
    first_row_per_group,
    prepare_for_udfs,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from newsflow.llm.sparse_join import sparse_join
from newsflow.operators.components import find_component_roots
from newsflow.operators.joins import lookup_join, salted_join
from newsflow.runtime import materialize, task_count

# A tile is the unit of all-pairs comparison: a small bucket, or two blocks of a large one.
_TILE_KEYS = ("bucket", "low_block", "high_block")
# Fraction of the false-negative budget (1 - recall) allotted to the sketch prefilter.
_SKETCH_SHARE = 0.01


def find_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``n_links`` for every row of ``documents(doc_id, text)``.

    A duplicate class is a connected component of the similarity graph, identified by its smallest ``doc_id``.
    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates. No link is
    reported without an exact comparison.

    Whole texts are compared. A text shorter than one shingle matches only identical texts, and null, empty and blank
    texts match each other. Repeated rows count as duplicates, and ``class_id`` is null only if every id in the class
    is null. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_classes(documents, join).select(
        "document.doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per duplicate class, preserving all columns regardless of name."""
    clusters = (
        _assign_duplicate_classes(documents, join)
        .filter("class_size > 1")
        .select("document", "root")
        .distinct()
    )
    rows = sparse_join(
        wrap_row(documents, document_key()), clusters, "document", "left"
    )
    return unwrap_row(
        rows.filter("root IS NULL")
        .select("row")
        .union(first_row_per_group(rows.filter("root IS NOT NULL"), "root"))
    )


def _assign_duplicate_classes(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    texts = prepare_for_udfs(documents.select("doc_id", "text"), "doc_id").select(
        document_key(), "text"
    )

    @arrow_udf(shingles.SIGNATURE_SCHEMA)
    def compute_signatures(batch: pa.Array) -> pa.Array:
        return shingles.compute_signatures(batch, join.shingle_words)

    signatures = texts.select(
        "document", compute_signatures(text_or_empty()).alias("set")
    )
    signatures = materialize(
        signatures.selectExpr(
            "document", "monotonically_increasing_id() AS serial", "set.*"
        )
    )
    sets = materialize(
        signatures.groupBy("fingerprint")
        .agg(
            expr(
                "min(struct(serial AS set_id, document, size, tokens, sketch)) AS first"
            ),
            expr("count(*) AS copies"),
            expr("min(document.doc_id) AS least_id"),
        )
        .select("fingerprint", "first.*", "copies", "least_id")
    )

    def with_texts(selected_sets: DataFrame) -> DataFrame:
        representatives = sets.select("set_id", "document", "copies").join(
            selected_sets, "set_id"
        )
        return (
            sparse_join(texts, representatives, "document", "inner")
            .drop("document")
            .dropDuplicates(["set_id"])
        )

    buckets = materialize(assign_leaf_buckets(sets.filter("size > 0"), join))
    cores = find_cluster_cores(buckets, with_texts, join)
    sketches = sets.select("set_id", "size", "sketch").join(
        cores.select("set_id", "core"), "set_id", "left"
    )
    candidates = materialize(
        _prefilter_candidates(_dealt(buckets, sketches, join), join)
    )
    verified_links = _verified(
        candidates.join(with_texts(candidates.select("set_id").distinct()), "set_id"),
        join,
    )
    links = materialize(verified_links.unionByName(compute_core_links(cores, join)))

    linked = materialize(
        sets.select("set_id", "fingerprint", "copies", "least_id")
        .join(
            links.groupBy(col("node").alias("set_id")).agg(expr("sum(links) AS links")),
            "set_id",
            "left",
        )
        .join(
            find_component_roots(links).withColumnRenamed("node", "set_id"),
            "set_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (root)",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    class_stats = linked.groupBy("root").agg(
        expr("min(least_id) AS class_id"), expr("sum(copies) AS class_size")
    )
    classes = salted_join(linked, class_stats, "root", "set_id")
    return salted_join(signatures, classes, "fingerprint", "serial").selectExpr(
        "document",
        "root",
        "coalesce(class_id, document.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
    )


def _dealt(buckets: DataFrame, sketches: DataFrame, join: JaccardJoin) -> DataFrame:
    """Explode bucket members into one row per tile, with ``side`` identifying their block in a two-block tile.

    In an oversized bucket, non-core members fill the first blocks, which are paired with every block. Core blocks
    are paired only with non-core blocks.
    """
    members = buckets.join(sketches, "set_id").selectExpr(
        "*", "blocks > 1 AND core IS NOT NULL AS in_core"
    )
    counts = (
        members.filter("blocks > 1")
        .groupBy("bucket", "in_core")
        .agg(required_block_count(join).alias("needed"))
    )
    agg_exprs = (
        "max(if(in_core, 0, needed)) AS fringe_blocks",
        "max(if(in_core, needed, 0)) AS core_blocks",
    )
    block = "if(in_core, fringe_blocks + pmod(xxhash64(set_id), core_blocks), pmod(xxhash64(set_id), fringe_blocks))"
    return (
        lookup_join(
            members,
            counts.groupBy("bucket").agg(*map(expr, agg_exprs)),
            "bucket",
            "set_id",
        )
        .fillna({"fringe_blocks": 1, "core_blocks": 0})
        .filter("fringe_blocks > 0")
        .selectExpr("*", f"int({block}) AS block")
        .selectExpr(
            "*",
            "explode(sequence(0, fringe_blocks + if(in_core, 0, core_blocks) - 1)) AS partner",
        )
        .selectExpr(
            *(
                "bucket",
                "least(block, partner) AS low_block",
                "greatest(block, partner) AS high_block",
            ),
            *(
                "tinyint(sign(block - partner)) AS side",
                "set_id",
                "core",
                "earlier",
                "size",
                "sketch",
            ),
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Collect ``members`` into one row per tile, dropping tiles with fewer than two members."""
    fields = [name for name in members.columns if name not in _TILE_KEYS]
    df = members.repartition(task_count(members.sparkSession), *_TILE_KEYS)
    return (
        df.groupBy(*_TILE_KEYS)
        .agg(collect_list(struct(*fields)).alias("members"))
        .filter("size(members) > 1")
    )


def _prefilter_candidates(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Keep the tile members that pass the size and sketch filters for at least one pair not covered elsewhere."""
    max_differences = _max_sketch_differences(join)

    @arrow_udf("array<boolean>")
    def flag_candidates(tiles: pa.Array) -> pa.Array:
        batch = _TileBatch(tiles)
        sizes = batch.column("size")
        sketches = shingles.unpack_sketches(batch.members.field("sketch"))
        has_candidate = np.zeros(len(sizes), bool)
        for tile in batch.tiles:
            size_mask = sizes[tile, None] >= join.threshold * sizes[tile] - 1e-9
            pair_mask = (
                size_mask
                & size_mask.T
                & (shingles.sketch_differences(sketches[tile]) <= max_differences)
            )
            has_candidate[tile][np.concatenate(batch.own_pairs(tile, pair_mask))] = True
        return to_list_array(batch.counts, has_candidate)

    return (
        _tiles(members)
        .withColumn("found", flag_candidates("members"))
        .selectExpr(
            *_TILE_KEYS, "inline(filter(members, (member, place) -> found[place]))"
        )
        .drop("size", "sketch")
    )


def _verified(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning one row per tile and linked set.

    ``node`` is the set id, ``links`` the number of rows it matches, and ``other`` the root of its connected
    component within the tile.
    """

    @arrow_udf("array<struct<node: bigint, other: bigint, links: bigint>>")
    def verify_pairs(tiles: pa.Array) -> pa.Array:
        batch = _TileBatch(tiles)
        ids = batch.column("set_id")
        copies = batch.column("copies")
        roots = ids.copy()
        links = np.zeros(len(ids), np.int64)
        sets = shingles.shingle_sets(batch.members.field("text"), join.shingle_words)
        for tile in batch.tiles:
            tile_sets = [next(sets) for _ in ids[tile]]
            sizes = np.fromiter(map(len, tile_sets), np.int64)
            overlap = shingles.intersection_sizes(tile_sets)
            left, right = batch.own_pairs(
                tile,
                overlap >= join.threshold * (sizes[:, None] + sizes - overlap) - 1e-9,
            )
            np.add.at(links[tile], left, copies[tile][right])
            np.add.at(links[tile], right, copies[tile][left])
            roots[tile] = shingles.min_component_ids(ids[tile], left, right)
        return to_list_array(
            batch.counts,
            pa.StructArray.from_arrays([ids, roots, links], ["node", "other", "links"]),
        )

    return _tiles(members).select(inline(verify_pairs("members"))).filter("links > 0")


class _TileBatch:
    """An Arrow batch of tiles within a task, with all members flattened into one array."""

    def __init__(self, tiles: pa.Array):
        self.members = pc.list_flatten(tiles)
        self.counts = pc.list_value_length(tiles).to_numpy()
        self.tiles = [
            slice(*bounds) for bounds in pairwise(sizes_to_bounds(self.counts).tolist())
        ]
        prior_buckets = self.members.field("earlier")
        self._earlier = prior_buckets.values.to_numpy()
        self._earlier_bounds = prior_buckets.offsets.to_numpy()
        self._sides = self.column("side")
        self._cores = (
            pc.dictionary_encode(self.members.field("core"))
            .indices.fill_null(-1)
            .to_numpy()
        )

    def column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def own_pairs(
        self, tile: slice, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in ``pair_mask`` not covered by another tile, an earlier run or a shared core."""
        sides = self._sides[tile]
        cores = self._cores[tile]
        order = sides if sides[0] else np.arange(len(sides))
        left, right = np.nonzero(
            pair_mask
            & (order[:, None] < order)
            & ((cores[:, None] != cores) | (cores < 0))
        )
        prior_buckets = self._earlier[
            self._earlier_bounds[tile.start] : self._earlier_bounds[tile.stop]
        ]
        for buckets in prior_buckets.reshape(len(sides), -1).T:
            if not len(left):
                break
            buckets_differ = buckets[left] != buckets[right]
            left = left[buckets_differ]
            right = right[buckets_differ]
        return left, right


def _max_sketch_differences(join: JaccardJoin) -> int:
    """Return a high-probability upper bound on differing sketch tokens for a pair at the similarity threshold."""
    n_tokens = shingles.MINHASH_TOKENS
    p_diff = (1 - join.threshold) * (1 - 0.5**shingles.SKETCH_BITS)
    pmf = [
        math.comb(n_tokens, k) * p_diff**k * (1 - p_diff) ** (n_tokens - k)
        for k in range(n_tokens)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_SHARE * (1 - join.recall)))
