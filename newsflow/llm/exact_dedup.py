"""Two-pass exact deduplication: build a Bloom filter of repeated hashes, then shuffle only the candidate duplicates.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null is treated
as empty text. Each group keeps the row with the smallest ``doc_id`` (nulls last), and only one copy of a repeated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from newsflow.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from newsflow.llm.rows import (
    document_key,
    first_row_per_group,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from newsflow.llm.sparse_join import sparse_join
from newsflow.operators.joins import salted_join
from newsflow.runtime import materialize

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``documents(doc_id, text)``.

    Each text is hashed once, in full. Other columns are ignored, and empty input gives empty output.
    """
    hashed = materialize(
        documents.select(
            "doc_id", _digest(), monotonically_increasing_id().alias("serial")
        )
    )
    is_candidate = build_duplicate_filter(hashed.select("digest"), max_filter_bytes)(
        "digest"
    )

    unique = hashed.filter(~is_candidate).selectExpr(
        "doc_id", "doc_id keep_id", "1L group_size", "true kept", "digest"
    )
    candidates = materialize(hashed.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        expr("min(struct(isnull(doc_id), doc_id, serial)) AS keeper"),
        expr("count(*) AS group_size"),
    )
    resolved = salted_join(candidates, groups, "digest", "serial").selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "digest",
    )
    return unique.unionByName(resolved).selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate ``documents`` by text, preserving all columns regardless of their names. Each text is hashed once."""
    hashed = materialize(documents.select(document_key(), _digest()))
    candidates = hashed.filter(
        build_duplicate_filter(hashed.select("digest"), max_filter_bytes)("digest")
    ).distinct()
    rows = sparse_join(
        wrap_row(documents, document_key()), candidates, "document", "left"
    )
    deduplicated = first_row_per_group(rows.filter("digest IS NOT NULL"), "digest")
    return unwrap_row(rows.filter("digest IS NULL").select("row").union(deduplicated))


def _digest() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256)
    ).alias("digest")
