"""Helpers for embedding tables known to be small, such as the models of a few groups, in the query plan.

Even a two-row checkpoint triggers a Spark job whenever it is read or broadcast. A local relation needs no job
and is unaffected by executor loss. Projections and filters of a local relation are also local relations.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = f"map('timestampFormat', '{_MICROSECOND_FORMAT}XXXXX', 'timestampNTZFormat', '{_MICROSECOND_FORMAT}')"
# Maps each join type to its row filter and whether the output includes the right side's columns.
_JOIN_TYPES = {
    "inner": ("_partner IS NOT NULL", True),
    "left": ("true", True),
    "semi": ("_partner IS NOT NULL", False),
    "anti": ("_partner IS NULL", False),
}


def hold(df: DataFrame) -> DataFrame:
    """Collect ``df`` and return it as a local relation. The caller must ensure that it is small."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def is_local_relation(df: DataFrame) -> bool:
    """Return whether ``df`` optimizes to a ``LocalRelation``, which can be collected without running a job."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, without running a job if it is a local relation."""
    if not is_local_relation(df):
        return df.toArrow()
    return pa.Table.from_pylist(
        [row.asDict(recursive=True) for row in df.collect()], to_arrow_schema(df.schema)
    )


def join_as_literals(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a small lookup table by inlining the table as literals in a CASE expression.

    Supports ``inner``, ``left``, ``semi`` and ``anti`` joins. The join ``keys`` must be unique in ``lookup_df``.
    """
    schema = _sql_string_literal(lookup_df.schema.json())
    left_cols = [f"`{name}`" for name in rows.columns if name not in keys]
    json_rows = lookup_df.selectExpr(
        f"to_json(struct(*), {_LOSSLESS_JSON_OPTIONS})"
    ).collect() or [("{}",)]
    entries = [
        f"from_json({_sql_string_literal(row_json)}, {schema}, {_LOSSLESS_JSON_OPTIONS})"
        for (row_json,) in json_rows
    ]
    conditions = (
        " AND ".join(f"`{key}` = {entry}.`{key}`" for key in keys) for entry in entries
    )
    when_clauses = (
        f"WHEN {condition} THEN {entry}"
        for condition, entry in zip(conditions, entries)
    )
    joined_df = rows.selectExpr("*", f"CASE {' '.join(when_clauses)} END AS _partner")

    row_filter, include_right = _JOIN_TYPES[how]
    right_cols = (
        f"_partner.`{name}` AS `{name}`"
        for name in lookup_df.columns
        if include_right and name not in keys
    )
    return joined_df.where(row_filter).selectExpr(*keys, *left_cols, *right_cols)


def _sql_string_literal(value: str) -> str:
    """Return ``value`` as a hex-encoded SQL string literal, which needs no escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
