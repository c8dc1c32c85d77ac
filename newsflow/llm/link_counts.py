"""Corpus-wide co-occurrence counts between the tokens of two vocabularies, computed from document alignments."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from newsflow.arrays import to_list_array
from newsflow.llm.batches import sizes_to_bounds, unpack_uint32
from newsflow.llm.rows import unwrap_row
from newsflow.operators.joins import salted_join
from newsflow.runtime import materialize, output_folder, ship_package

_SCORES_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: bigint>>"
)
_PAIR_KEY_EXPR = "shiftleft(a_id, 32) + b_id AS pair"
# A task flushes its partial counts once they exceed this many pairs.
_PARTIAL_COUNT_ROWS = 1 << 20


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Return every linked ``(a_id, b_id)`` pair with its document frequency in ``documents``.

    ``is_best`` flags the most frequent pairs for each ``a_id``, giving a mapping from one vocabulary to the other.
    Counts are pre-aggregated within each task, so a pair that occurs in every document is shuffled once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            counts = pc.value_counts(_pair_keys(unpack_uint32(batch["id_pairs"], 3)[0]))
            partials = _merge_partial_counts(
                [*partials, pa.record_batch(counts.flatten(), ["pair", "documents"])]
            )
            if sum(map(len, partials)) > _PARTIAL_COUNT_ROWS:
                yield from partials
                partials = []
        yield from partials

    ship_package(aligned.sparkSession)
    return (
        aligned.select("id_pairs")
        .mapInArrow(count_partition, "pair bigint, documents bigint")
        .groupBy(
            expr("shiftright(pair, 32) AS a_id"), expr("pair & 4294967295 AS b_id")
        )
        .agg(expr("sum(documents) AS documents"))
        .selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def with_link_counts(
    aligned: DataFrame, max_broadcast_pairs: int = 1 << 20
) -> DataFrame:
    """Replace ``id_pairs`` with the per-document link statistics ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that are the most frequent for their ``a_id``, and ``count_sum`` sums the document
    frequencies of all links. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and looked up
    during the scan; only the rest are shuffled.

    Every row counts as a document and keeps its other columns. Existing columns with the two output names are
    replaced. Rows with empty or null ``id_pairs`` get zeros, and empty input gives empty output.
    """
    spark = aligned.sparkSession
    path = output_folder(aligned.sparkSession, None)
    rows = aligned.selectExpr(
        "struct(* EXCEPT (id_pairs)) AS row", "coalesce(id_pairs, X'') AS id_pairs"
    )
    rows.withColumn("serial", monotonically_increasing_id()).write.parquet(
        path, compression="zstd"
    )
    rows = spark.read.parquet(path)

    pairs = materialize(
        count_id_pairs(rows).selectExpr(
            _PAIR_KEY_EXPR, "documents", "is_best", "int(4 * log2(documents)) tier"
        )
    )
    tiers = sorted(pairs.groupBy("tier").count().collect(), reverse=True)
    broadcast_tiers = [
        tier
        for (tier, _), total in zip(tiers, np.cumsum([n for _, n in tiers]))
        if total <= max_broadcast_pairs
    ]
    is_frequent = col("tier").isin(broadcast_tiers)
    broadcast_index = spark.sparkContext.broadcast(
        _FrequentPairIndex(pairs.where(is_frequent).drop("tier").toArrow())
    )

    score_udf = arrow_udf(
        lambda id_pairs: broadcast_index.value.scores(id_pairs), _SCORES_SCHEMA
    )
    scored = rows.select("row", "serial", score_udf("id_pairs").alias("found")).select(
        "row", "serial", "found.*"
    )
    if len(broadcast_tiers) < len(tiers):
        scored = _add_rare_pair_counts(materialize(scored), pairs.where(~is_frequent))
    return unwrap_row(scored, "n_best", "count_sum")


class _FrequentPairIndex:
    """A lookup table of frequent pair counts, with a hash index built once per worker."""

    def __init__(self, pairs: pa.Table):
        self._keys = pairs["pair"].to_numpy()
        # The index returns -1 for a missing pair, which selects the zero appended to each array.
        self._is_best, self._documents = (
            np.append(pairs[name].to_numpy(), 0) for name in ("is_best", "documents")
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def scores(self, id_pairs: pa.Array) -> pa.Array:
        triples, bounds = unpack_uint32(id_pairs, 3)
        keys = _pair_keys(triples)
        counts = triples[:, 2].astype(np.int64)
        indices = self._index.get_indexer(keys)
        sums = [
            np.diff(sizes_to_bounds(values[indices] * counts)[bounds])
            for values in (self._is_best, self._documents)
        ]
        missing_idx = np.flatnonzero(indices < 0)
        rare_pairs = pa.StructArray.from_arrays(
            [keys[missing_idx], counts[missing_idx]], ["pair", "times"]
        )
        rare_pairs_by_row = to_list_array(
            np.diff(np.searchsorted(missing_idx, bounds)), rare_pairs
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_pairs_by_row], ["n_best", "count_sum", "rare"]
        )


def _add_rare_pair_counts(scored: DataFrame, rare_pairs: DataFrame) -> DataFrame:
    rare_totals = (
        salted_join(
            scored.selectExpr("serial", "inline(rare)"),
            rare_pairs,
            "pair",
            "serial",
            "inner",
        )
        .groupBy("serial")
        .agg(
            expr("sum(times * int(is_best)) AS more_best"),
            expr("sum(times * documents) AS more_counts"),
        )
    )
    return scored.join(rare_totals, "serial", "left").selectExpr(
        "row",
        "n_best + coalesce(more_best, 0) AS n_best",
        "count_sum + coalesce(more_counts, 0) AS count_sum",
    )


def _pair_keys(triples: np.ndarray) -> np.ndarray:
    return triples[:, 0].astype(np.int64) << 32 | triples[:, 1]


def _merge_partial_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(partials)
        .group_by("pair", use_threads=False)
        .aggregate([("documents", "sum")])
    )
    return (
        sums.select(["pair", "documents_sum"])
        .rename_columns(["pair", "documents"])
        .to_batches()
    )
