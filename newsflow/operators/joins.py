"""Skew-aware joins to tables with one row per key, where one hot key may account for a third of the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsflow.runtime import as_files, materialize_with_metrics, task_count
from newsflow.session import get_block_rows, get_broadcast_rows

_ROWS_PER_SALT = 200
_MAX_SALTED_KEYS = 20_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
    row_weight: str = "1",
) -> DataFrame:
    """Join on ``key``, using a broadcast join if ``table`` is small and :func:`salted_join` otherwise.

    ``row_weight`` is a SQL expression for the size of a wide row of ``table`` relative to an ordinary row.
    """
    table, [table_size] = materialize_with_metrics(table, f"sum({row_weight})")
    return lookup_join_with_size(rows, table, table_size, key, spread_by, how)


def lookup_join_with_size(
    rows: DataFrame,
    table: DataFrame,
    table_size: int,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`lookup_join`, given a materialized ``table`` with a known ``table_size``."""
    if table_size <= get_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)


def join_to_vectors(
    vectors: DataFrame,
    narrow_df: DataFrame,
    key: str,
    how: str = "inner",
    store: bool = False,
) -> DataFrame:
    """Join ``narrow_df`` to wide vector rows, using a broadcast join or else a shuffle hash join to avoid sorting.

    With ``store``, a shuffled result is written to files, so that later passes do not repeat the shuffle.
    """
    spark, (narrow_df, [n_rows]) = vectors.sparkSession, materialize_with_metrics(
        narrow_df, "count(*)"
    )
    if n_rows <= get_broadcast_rows(spark):
        return vectors.join(broadcast(narrow_df), key, how)
    n_partitions = task_count(spark, n_rows // get_block_rows(spark))
    joined = vectors.repartition(n_partitions, key).join(
        narrow_df.repartition(n_partitions, key).hint("shuffle_hash"), key, how
    )
    return as_files(joined) if store else joined


def find_hot_keys(rows: DataFrame, key: str, count_expr: str = "count(*)") -> DataFrame:
    """Return the hashes and salt counts of up to 20,000 of the most frequent keys.

    Any key beyond that limit has less than 1/20,000 of the rows. For pre-aggregated input, ``count_expr`` is the
    aggregate expression that sums the counts.
    """
    max_salts = 4 * task_count(rows.sparkSession)
    return (
        rows.groupBy(xxhash64(key).alias("_key"))
        .agg(expr(f"{count_expr} AS count"))
        .filter(f"count > {_ROWS_PER_SALT}")
        .orderBy(desc("count"), "_key")
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            "_key", f"least(ceil(count / {_ROWS_PER_SALT}), {max_salts}) AS _salts"
        )
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys with a hash of ``spread_by`` to distribute their rows across tasks.

    Only the result of :func:`find_hot_keys` is broadcast. Unless it is passed as ``frequent``, the keys of ``rows``
    are scanned twice.
    """
    frequent = find_hot_keys(rows, key) if frequent is None else frequent
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(frequent), xxhash64(key) == col("_key"), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    salted_rows = with_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_table = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")
