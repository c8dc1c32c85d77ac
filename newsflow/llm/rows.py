"""Helpers that pass a caller's columns through an operator in a single struct to avoid column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, xxhash64

from newsflow.runtime import ship_package, repartition_if_small

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_udfs(df: DataFrame, key: str) -> DataFrame:
    """Ship this package to the executors and repartition a small ``df`` so that UDFs run on every core.

    Also caps Arrow batches at 8 MB for the rest of the session, unless a limit is already configured. A task holds
    several off-heap copies of a batch, and Spark's default suits rows much smaller than documents.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    ship_package(spark)
    return repartition_if_small(df, key)


def wrap_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and select it alongside ``extra_cols``."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unwrap_row(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Build the ``document`` join key, which works even if ``doc_id`` is null or shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def first_row_per_group(wrapped_df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``row`` with the smallest ``doc_id`` per group. Null ids sort last; a content hash breaks ties."""
    sort_key = expr("struct(isnull(row.doc_id), row.doc_id, xxhash64(to_json(row)))")
    return (
        wrapped_df.groupBy(group_col)
        .agg(min_by("row", sort_key).alias("row"))
        .select("row")
    )
