"""Build WARC captures: the request, response and metadata records produced by a single fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    inline,
    length,
    lit,
    md5,
    nullif,
    nvl2,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from newsflow.llm.rows import unwrap_row, wrap_row
from newsflow.llm.sparse_join import sparse_join
from newsflow.llm.warc import base32_sha1
from newsflow.operators.joins import salted_join
from newsflow.runtime import materialize

# Standard WARC profile URI for revisit records whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_FIELD = "page-id: "
_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``request``, ``response`` and a ``metadata`` array.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All input columns are nested in the
    output structs, regardless of name. Each response, revisit or resource record defines a capture and supplies its
    ID. The capture includes the request and metadata records linked to it by ``WARC-Concurrent-To``, in either
    direction and across files, plus the metadata of those requests. If several requests match, the one with the
    smallest ID is used. Metadata records are sorted by ID.

    Request and metadata records with no matching response form captures with a null ``response``. Records are
    deduplicated by ID, or by content hash if the ID is null. Records with any other type, or a null type, are
    dropped. Empty input produces empty output.
    """
    nested = records.select(
        "record_type", "concurrent_to", "record_id", struct("*").alias("record")
    )
    nested = materialize(
        nested.filter(f"{_IS_RESPONSE} OR record_type IN ('request', 'metadata')")
        .withColumn("record_id", expr("coalesce(record_id, md5(to_json(record)))"))
        .dropDuplicates(["record_id"])
    )
    responses = nested.filter(_IS_RESPONSE)
    non_responses = nested.filter(f"NOT {_IS_RESPONSE}")
    symmetric_links_sql = "array(struct(record_id AS near, other AS far), struct(other AS near, record_id AS far))"
    links = nested.selectExpr(
        "record_id", "explode(concurrent_to) AS other"
    ).selectExpr(f"inline({symmetric_links_sql})")

    def follow_links(sources: DataFrame) -> DataFrame:
        joined = salted_join(
            links,
            sources.withColumnRenamed("record_id", "near"),
            "near",
            "far",
            "inner",
        )
        return joined.selectExpr("capture_id", "far AS record_id")

    direct_links = materialize(
        follow_links(responses.selectExpr("record_id AS capture_id", "record_id"))
    )
    requests = direct_links.join(
        non_responses.filter("record_type = 'request'"), "record_id", "semi"
    )
    indirect_links = follow_links(requests).join(
        non_responses.filter("record_type = 'metadata'"), "record_id", "semi"
    )
    assigned = non_responses.join(
        direct_links.unionByName(indirect_links).distinct(), "record_id", "left"
    ).withColumn(
        "capture_id", expr("coalesce(capture_id, array_min(concurrent_to), record_id)")
    )
    id_comparator = "(a, b) -> CASE WHEN a.record_id < b.record_id THEN -1 WHEN a.record_id > b.record_id THEN 1 ELSE 0 END"
    return (
        assigned.unionByName(responses.selectExpr("*", "record_id AS capture_id"))
        .groupBy("capture_id")
        .agg(
            expr(
                "min_by(record, record_id) FILTER (WHERE record_type = 'request') AS request"
            ),
            expr(
                f"min_by(record, record_id) FILTER (WHERE {_IS_RESPONSE}) AS response"
            ),
            expr(
                f"array_sort(collect_list(record) FILTER (WHERE record_type = 'metadata'), {id_comparator}) AS metadata"
            ),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture each revisit refers to.

    The column is null for non-revisits and when the referenced capture is missing from ``captures``. An existing
    ``original`` column is overwritten; all others are preserved, regardless of name. Empty input produces empty output.
    """
    rows = materialize(wrap_row(captures, expr("response.refers_to AS target")))
    originals = rows.selectExpr(
        "row.capture_id AS target", "struct(row.response, row.metadata) AS original"
    )
    revisits = salted_join(
        rows.filter("target IS NOT NULL"), originals, "target", "row.capture_id"
    )
    return unwrap_row(
        rows.filter("target IS NULL").unionByName(revisits, allowMissingColumns=True),
        "original",
    )


def page_record_id(record_type: str) -> Column:
    """Derive a deterministic record ID from ``record_type`` and the page's ``page_id``, ``url`` and ``html``."""
    digest = md5(to_json(struct(lit(record_type), "page_id", "url", xxhash64("html"))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def page_target_uri() -> Column:
    """Return the target URI for a page's records: its trimmed ``url``, or ``about:blank`` if that is null or empty."""
    return expr("coalesce(nullif(trim(url), ''), 'about:blank')")


def build_page_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a WARC response and a metadata record holding the page ID for each row of ``pages(page_id, url, html)``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) gets the response record, and the
    others get revisit records without a payload. Duplicate rows produce identical records, which form a single
    capture. Other columns are ignored.
    """
    payloads = pages.select(
        "page_id",
        page_record_id("response").alias("record_id"),
        page_record_id("metadata").alias("metadata_id"),
        page_target_uri().alias("target_uri"),
        expr("binary(coalesce(html, '')) AS body"),
    ).withColumn("content", unhex(sha2("body", 256)))
    originals = (
        payloads.filter(f"length(body) >= {min_revisit_bytes:d}")
        .groupBy("content")
        .agg(
            expr("min(struct(isnull(page_id), page_id, record_id)) AS first"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
        .selectExpr("content", "first.record_id AS original")
    )
    refers_to = nullif("original", "record_id")
    response = {
        "record_id": col("record_id"),
        "record_type": nvl2(refers_to, lit("revisit"), lit("response")),
        "refers_to": refers_to,
        "profile": when(refers_to.isNotNull(), _IDENTICAL_PAYLOAD_PROFILE),
        "payload_digest": concat(lit("sha1:"), base32_sha1("body")),
        "content_type": lit("application/http; msgtype=response"),
        "concurrent_to": array().cast("array<string>"),
        "http_head": format_string(_RESPONSE_HEAD, length("body")),
        "payload": when(refers_to.isNull(), col("body")),
    }
    metadata = dict.fromkeys(response, lit(None)) | {
        "record_id": col("metadata_id"),
        "record_type": lit("metadata"),
        "content_type": lit("application/warc-fields"),
        "concurrent_to": array("record_id"),
        "payload": concat(
            lit(_PAGE_ID_FIELD), col("page_id").cast("string"), lit("\r\n")
        ).cast("binary"),
    }
    structs = (
        struct(*(value.alias(name) for name, value in record.items()))
        for record in (response, metadata)
    )
    return sparse_join(
        payloads, originals, "content", "left", spread_by="record_id"
    ).select(lit(date).alias("date"), "target_uri", inline(array(*structs)))


def extract_page_id() -> Column:
    """Extract ``page_id`` from a metadata record created by :func:`build_page_records`; null for other records."""
    warc_fields = expr("if(record_type = 'metadata', string(payload), NULL)")
    return regexp_extract(warc_fields, rf"(?m)^{_PAGE_ID_FIELD}(-?\d+)", 1).try_cast(
        "bigint"
    )
