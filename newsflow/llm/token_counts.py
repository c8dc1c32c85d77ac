"""Count tokens without storing ids: count pieces once per distinct pre-token and join the counts to the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from newsflow.arrays import to_list_array
from newsflow.llm.batches import sizes_to_bounds, slice_texts
from newsflow.llm.rows import prepare_for_udfs, text_or_empty
from newsflow.llm.tokenization import Tokenizer
from newsflow.operators.joins import find_hot_keys, salted_join
from newsflow.runtime import materialize, output_folder, task_count

_FREQUENCIES_SCHEMA = (
    "common_pieces bigint, rare array<struct<pre_token: binary, frequency: int>>"
)


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``documents(doc_id, text)``.

    The join is split by frequency to handle skew. The most common pre-tokens would be hot keys, so up to
    ``broadcast_bytes`` of them are broadcast and joined map-side. Only the frequencies of the remaining pre-tokens
    are shuffled, and the most frequent of those are salted.

    Null and empty texts count as 0, and texts are never truncated. Duplicate rows and rows with null ids are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    spark = documents.sparkSession
    sc = documents.sparkSession.sparkContext
    texts = prepare_for_udfs(documents.select("doc_id", text_or_empty()), "doc_id")
    tokenizer_bc = sc.broadcast(tokenizer)

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer_bc.value.count_pieces(pre_tokens)

    frequent_df = materialize(_find_frequent_pre_tokens(texts, tokenizer_bc))
    is_common = col("tier").isin(_select_broadcast_tiers(frequent_df, broadcast_bytes))
    common_df = frequent_df.filter(is_common).repartition(
        task_count(spark), "pre_token"
    )
    common_bc = sc.broadcast(
        common_df.withColumn("pieces", count_pieces("pre_token"))
        .drop("tier")
        .toArrow()
        .combine_chunks()
    )

    @arrow_udf(_FREQUENCIES_SCHEMA)
    def count_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_frequencies(chunk, tokenizer_bc.value, common_bc.value)
                for chunk in slice_texts(batch)
            ]
        )

    frequencies_df = texts.select(
        "doc_id",
        expr("bigint(octet_length(text)) AS n_bytes"),
        count_batch("text").alias("found"),
    )
    # Stage as Parquet rather than checkpointing, because each of the three downstream reads needs different columns.
    staging_path = output_folder(spark, None)
    indexed_df = frequencies_df.withColumn("serial", monotonically_increasing_id())
    indexed_df.select("serial", "doc_id", "n_bytes", "found.*").write.parquet(
        staging_path, compression="zstd"
    )
    staged_df = spark.read.parquet(staging_path)
    rare_df = staged_df.selectExpr("serial", "inline(rare)")
    piece_counts = (
        rare_df.select("pre_token")
        .distinct()
        .withColumn("pieces", count_pieces("pre_token"))
    )
    hot_keys = find_hot_keys(
        frequent_df.filter(~is_common), "pre_token", "sum(pow(2, tier / 4))"
    )
    rare_pieces = (
        salted_join(rare_df, piece_counts, "pre_token", "serial", "inner", hot_keys)
        .groupBy("serial")
        .agg(expr("sum(bigint(frequency) * pieces) AS rare_pieces"))
    )
    return (
        staged_df.drop("rare")
        .join(rare_pieces, "serial", "left")
        .selectExpr(
            "doc_id", "n_bytes", "common_pieces + coalesce(rare_pieces, 0) AS n_tokens"
        )
    )


def _find_frequent_pre_tokens(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Find pre-tokens that repeat within a few megabytes of text and assign each a log-scale frequency ``tier``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                counts = pc.value_counts(tokenizer_bc.value.pre_tokens(chunk)[0])
                yield pa.RecordBatch.from_struct_array(
                    counts.filter(pc.greater(counts.field("counts"), 1))
                )

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "values binary, counts bigint"
    )
    return partial_counts.groupBy(col("values").alias("pre_token")).agg(
        expr("int(4 * log2(sum(counts))) AS tier")
    )


def _select_broadcast_tiers(frequent_df: DataFrame, budget_bytes: int) -> list[int]:
    """Return the highest tiers whose pre-tokens and counts together fit within ``budget_bytes``."""
    tier_sizes = (
        frequent_df.groupBy("tier").agg(expr("sum(length(pre_token) + 8)")).collect()
    )
    tiers = []
    for tier, size in sorted(tier_sizes, reverse=True):
        if (budget_bytes := budget_bytes - size) >= 0:
            tiers.append(tier)
    return tiers


def _count_frequencies(
    texts: pa.Array, tokenizer: Tokenizer, common_table: pa.Table
) -> pa.Array:
    pre_tokens, bounds = tokenizer.pre_tokens(texts)
    piece_counts = (
        common_table["pieces"]
        .take(pc.index_in(pre_tokens, common_table["pre_token"]))
        .fill_null(-1)
        .to_numpy()
    )
    rare_indices = np.flatnonzero(piece_counts < 0)
    encoded = pc.dictionary_encode(pre_tokens.take(rare_indices))
    text_indices = np.searchsorted(bounds, rare_indices, "right") - 1
    packed_keys, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rare_fields = [
        encoded.dictionary.take(packed_keys & 0xFFFFFFFF),
        counts.astype(np.int32),
    ]
    columns = [
        np.diff(sizes_to_bounds(np.maximum(piece_counts, 0))[bounds]),
        to_list_array(
            np.bincount(packed_keys >> 32, minlength=len(texts)),
            pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"]),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["common_pieces", "rare"])
