"""Candidate buckets for a set similarity join, using Chosen Path (Christiani, Pagh and Sivertsen, arXiv:1707.06814).

Each run starts with all sets in one bucket. A bucket samples one position of the MinHash signature and partitions
its sets by the token at that position; oversized buckets are split again. Two sets with similarity ``s`` share a
bucket after ``d`` splits with probability ``s ** d``. The number of runs a set needs depends on its deepest path, so
sets that overlap heavily with many others need more. Shallower paths give no recall guarantee: near a dense cluster,
a path ends early precisely when the set has been separated from its matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from newsflow.llm.shingles import TOKEN_BYTES, MINHASH_TOKENS
from newsflow.operators.joins import lookup_join
from newsflow.runtime import materialize, materialize_with_metrics

# A long text counts as several sets towards the bucket limit, so the limit also bounds task memory.
_SHINGLES_PER_LOAD = 2_000
# The maximum depth is chosen to split the whole input down to the bucket limit, assuming this pairwise similarity.
_BACKGROUND_SIMILARITY = 0.25


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` words long. A pair exactly at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. Buckets of up to ``bucket_limit`` sets are compared by brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0 < self.bucket_limit
        ):
            raise ValueError(
                "The threshold must lie in [0.1, 1], the recall in (0, 1), and sizes be positive."
            )

    @property
    def survival(self) -> float:
        """Probability that a pair at the threshold survives a split, lowered to allow for MinHash sampling error."""
        return min(
            self.threshold
            - math.sqrt(self.threshold * (1 - self.threshold) / MINHASH_TOKENS),
            0.99,
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach ``recall`` for a set whose deepest path has ``depth`` splits.

        A set can stop prematurely at any depth, so the false negative budget is divided across depths, with weights
        that sum to one.
        """
        miss_budget = (1 - self.recall) / (depth * (depth + 1))
        return (
            math.floor(math.log(miss_budget) / math.log1p(-(self.survival**depth))) + 1
        )


def assign_leaf_buckets(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each row of the materialized ``sets(set_id, size, tokens)`` to a leaf bucket in every run it needs.

    Returns ``set_id``, ``load``, ``bucket``, ``earlier`` (the set's buckets in previous runs) and ``blocks``.
    ``blocks`` is 1 unless the bucket is still oversized at the maximum depth and must be compared in that many blocks.
    """
    pending = sets.selectExpr(
        "set_id", "tokens", f"ceil(size / {_SHINGLES_PER_LOAD}) AS load"
    )
    load_ratio = max(
        (pending.selectExpr("sum(load)").first()[0] or 0) / join.bucket_limit, 1
    )
    max_depth = max(math.ceil(math.log(load_ratio, 1 / _BACKGROUND_SIMILARITY)), 1)

    leaf_batches, num_runs, covered_depth = [], 0, 2
    while True:
        runs = range(num_runs, num_runs := join.runs_for(min(covered_depth, max_depth)))
        leaf_batches.append(materialize(_find_leaves(pending, runs, max_depth, join)))
        leaves = reduce(DataFrame.unionByName, leaf_batches)
        if covered_depth >= max_depth:
            break
        deep_sets = (
            leaves.groupBy("set_id")
            .agg(expr(f"max(depth) > {covered_depth} AS unsure"))
            .filter("unsure")
        )
        pending, [num_pending] = materialize_with_metrics(
            pending.join(deep_sets, "set_id", "semi"), "count(*)"
        )
        if not num_pending:
            break
        covered_depth *= 3

    prior_runs_window = "OVER (PARTITION BY set_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    runs_by_depth = ", ".join(
        str(join.runs_for(depth + 1)) for depth in range(max_depth)
    )
    required_runs = (
        f"element_at(array({runs_by_depth}), max(depth) OVER (PARTITION BY set_id))"
    )
    return (
        leaves.selectExpr(
            "*",
            f"{required_runs} AS needed",
            f"collect_list(bucket) {prior_runs_window} AS earlier",
        )
        .filter("run < needed")
        .select("set_id", "load", "bucket", "earlier", "blocks")
    )


def required_block_count(join: JaccardJoin) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs to fit the bucket limit."""
    return expr(f"int(least(ceil(sum(load) / {join.bucket_limit:d}), count(*)))")


def _find_leaves(
    sets: DataFrame, runs: range, max_depth: int, join: JaccardJoin
) -> DataFrame:
    """For each set and run, return the first bucket on its path that is not oversized, falling back to the last.

    A bucket's id is a hash of its path and also selects the signature position to sample. A set's whole path thus
    depends only on its own tokens, and bucket sizes for all levels below the first are computed in one pass.
    """
    paths = sets.selectExpr("*", f"explode(sequence({runs[0]}, {runs[-1]})) AS run")
    paths = paths.selectExpr("*", f"xxhash64({join.seed:d}L, run) AS step_0")
    for depth in range(max_depth):
        token = f"substring(tokens, int(pmod(step_{depth}, {MINHASH_TOKENS})) * {TOKEN_BYTES} + 1, {TOKEN_BYTES})"
        paths = paths.selectExpr(
            "*", f"xxhash64(step_{depth}, {token}) AS step_{depth + 1}"
        )
    step_columns = ", ".join(f"step_{depth + 1}" for depth in range(max_depth))
    paths = paths.selectExpr(
        "set_id", "load", "run", "step_1 AS bucket", f"array({step_columns}) AS path"
    )

    steps = _with_block_counts(paths, join).selectExpr(
        "set_id",
        "load",
        "run",
        "posexplode(if(blocks IS NULL, array(bucket), path)) AS (above, bucket)",
    )
    return (
        _with_block_counts(steps, join)
        .filter(f"blocks IS NULL OR above = {max_depth - 1}")
        .groupBy("set_id", "load", "run")
        .agg(
            expr("min(above) + 1 AS depth"),
            expr("min_by(bucket, above) AS bucket"),
            expr("min_by(coalesce(blocks, 1), above) AS blocks"),
        )
    )


def _with_block_counts(assignments: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add a ``blocks`` column: the block count for oversized buckets, and null otherwise."""
    oversized = (
        assignments.groupBy("bucket")
        .agg(required_block_count(join).alias("blocks"))
        .filter("blocks > 1")
    )
    return lookup_join(assignments, oversized, "bucket", "set_id")
