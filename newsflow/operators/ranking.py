"""Ranks, running aggregates and rank-based statistics for groups of any size.

A window function processes each group in a single task. These operators range-partition the rows into sorted slices
instead, process each slice independently, and then apply an offset aggregated from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from newsflow.runtime import lookup_side, materialize, prepare_for_skew_join

# This window sees one summary row per slice, so its size is bounded by the number of shuffle partitions.
_PRECEDING_SLICES_WINDOW = "OVER (PARTITION BY _group ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number by ``order_by`` within each group of ``keys``, and ``group_size``.

    ``order_by`` must end with a unique column, so that tied rows can also be split across partitions.
    """
    partitioned = _range_partition_and_sort(rows, keys, order_by)
    partition_stats = partitioned.groupBy("_group", "slice").agg(
        expr("count(*) AS amount"), expr("min(serial) AS first_serial")
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "slice",
        f"coalesce(sum(amount) {_PRECEDING_SLICES_WINDOW}, 0) + 1 - first_serial AS shift",
        "sum(amount) OVER (PARTITION BY _group) AS group_size",
    )
    return partitioned.join(lookup_side(offsets), ["_group", "slice"]).selectExpr(
        "* EXCEPT (_group, slice, serial, shift)", "serial + shift AS position"
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add ``running_total``: the sum of ``value_col`` within the group, up to and including the current row."""
    partial_aggs = _with_running_aggregates(rows, keys, order_by, "sum", value_col)
    return partial_aggs.selectExpr(
        *rows.columns, "coalesce(earlier_slices, 0) + own_slice AS running_total"
    )


def running_minimum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add ``running_minimum``: the group's minimum non-null ``value_col``, up to and including the current row."""
    partial_aggs = _with_running_aggregates(rows, keys, order_by, "min", value_col)
    return partial_aggs.selectExpr(
        *rows.columns, "least(earlier_slices, own_slice) AS running_minimum"
    )


def systematic_sample(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Sample up to ``size`` evenly spaced rows per group, with a ``weight`` that sums to the group's row count.

    Given ``n`` rows numbered from 0, a sample of size ``m`` contains the rows ``floor(j * n / m)`` for ``j < m``.
    """
    ranked = with_row_number(rows, keys, order_by).selectExpr(
        "*", f"least(group_size, {size:d}) AS taken"
    )
    next_sample_index = "((position - 1) * taken + group_size - 1) DIV group_size"
    return ranked.filter(
        f"({next_sample_index}) * group_size DIV taken = position - 1"
    ).selectExpr(*rows.columns, "group_size / taken AS weight")


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, row_id: str = "news_id"
) -> DataFrame:
    """Compute the exact ``median`` of the non-null values in each group."""
    non_null = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, row_id
    )
    middle_rows = with_row_number(non_null, keys, [value_col, row_id]).filter(
        "abs(2 * position - group_size - 1) <= 1"
    )
    return middle_rows.groupBy(*keys).agg(expr(f"avg({value_col}) AS median"))


def roc_auc_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    score_expr: str,
    label_expr: str,
    row_id: str = "news_id",
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive row outscores a negative one, with ties counting half.

    Uses the rank sum of the positive rows to avoid a pairwise comparison. The result is null unless both classes occur.
    """
    scored = rows.selectExpr(
        *keys, f"{score_expr} AS score", f"{label_expr} AS positive", row_id
    )
    score_stats = (
        with_row_number(scored, keys, ["score", row_id])
        .groupBy(*keys, "score")
        .agg(
            expr("(min(position) + max(position)) / 2 AS mid_rank"),
            expr("double(count_if(positive)) AS positives"),
            expr("double(count_if(NOT positive)) AS negatives"),
        )
    )
    u_statistic = (
        "sum(mid_rank * positives) - sum(positives) * (sum(positives) + 1) / 2"
    )
    return score_stats.groupBy(*keys).agg(
        expr(f"try_divide({u_statistic}, sum(positives) * sum(negatives)) AS auc")
    )


def rank_correlation(
    rows: DataFrame, left_col: str, right_col: str, row_id: str = "news_id"
) -> DataFrame:
    """Return one row with ``spearman``, the rank correlation of two columns over the rows where both are non-null."""
    non_null = rows.filter(f"{left_col} IS NOT NULL AND {right_col} IS NOT NULL")
    unpivoted = non_null.selectExpr(
        row_id, f"posexplode(array({left_col}, {right_col})) AS (side, value)"
    )
    ranked = with_row_number(unpivoted, ["side"], ["value", row_id])
    mid_ranks = ranked.groupBy("side", "value").agg(
        expr("(min(position) + max(position)) / 2 AS mid_rank")
    )
    rank_pairs = (
        ranked.join(
            prepare_for_skew_join(mid_ranks, ["side", "value"]), ["side", "value"]
        )
        .groupBy(row_id)
        .agg(expr("min_by(mid_rank, side) AS x"), expr("max_by(mid_rank, side) AS y"))
    )
    return rank_pairs.selectExpr(
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS spearman"
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: str,
    value_col: str,
) -> DataFrame:
    """Add two partial aggregates of ``value_col`` within each group.

    ``earlier_slices`` covers the preceding partitions, and ``own_slice`` covers the current partition up to each row.
    """
    partitioned = _range_partition_and_sort(rows, keys, order_by)
    partition_stats = partitioned.groupBy("_group", "slice").agg(
        expr(f"{agg_func}({value_col}) AS amount")
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "slice",
        f"{agg_func}(amount) {_PRECEDING_SLICES_WINDOW} AS earlier_slices",
    )
    return partitioned.join(offsets, ["_group", "slice"]).selectExpr(
        "*",
        f"{agg_func}({value_col}) OVER (PARTITION BY _group, slice ORDER BY serial) AS own_slice",
    )


def _range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Materialize the result: range boundaries are sampled, so recomputation could partition the rows differently.
    ordered = rows.orderBy(*keys, *order_by).withColumn(
        "_group", struct(*keys) if keys else lit(0)
    )
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS serial",
        )
    )
