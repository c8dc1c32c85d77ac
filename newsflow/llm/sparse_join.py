"""Join full-text rows to a lookup table that matches only some of them, without shuffling the rest."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, sha2, unhex, xxhash64

from newsflow.llm.bloom import build_membership_filter
from newsflow.operators.joins import salted_join
from newsflow.runtime import materialize_with_metrics
from newsflow.session import get_broadcast_rows


def sparse_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    spread_by: str | None = None,
) -> DataFrame:
    """Join on ``key``, broadcasting ``lookup_df`` if it is small and a Bloom filter of its keys otherwise.

    With a Bloom filter, only rows that pass it are shuffled, and a left join scans ``rows`` again for the rest.
    If ``spread_by`` is set, hot keys are salted by that column to spread their rows across tasks.
    """
    lookup_df, [row_count] = materialize_with_metrics(
        lookup_df.filter(col(key).isNotNull()), "count(*)"
    )
    if row_count <= get_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(lookup_df), key, how)

    digest = unhex(sha2(xxhash64(key).cast("string"), 256))
    may_match = build_membership_filter(lookup_df.select(digest.alias("digest")))(
        digest
    )
    candidates = rows.filter(may_match)
    joined = (
        salted_join(candidates, lookup_df, key, spread_by, how)
        if spread_by
        else candidates.join(lookup_df, key, how)
    )
    return (
        joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)
        if how == "left"
        else joined
    )
