"""Extract the main text of web pages by removing each site's template: the DOM subtrees repeated across its pages."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, lit, nvl2, when

from newsflow.llm.page_outline import Outline
from newsflow.llm.rows import prepare_for_udfs, unwrap_row, wrap_row
from newsflow.llm.urls import extract_host
from newsflow.operators.joins import lookup_join
from newsflow.runtime import materialize

_SUBTREE_TYPE = pa.struct({"slot": pa.int32(), "digest": pa.int64()})
_SUMMARY_TYPE = pa.struct({"content": pa.binary(), "subtrees": pa.list_(_SUBTREE_TYPE)})
_EXTRACT_TYPE = pa.struct({"text": pa.string(), "n_template_subtrees": pa.int64()})


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including a subtree in its host's template. Page shares are of the host's distinct pages.

    A subtree must appear on at least ``min_pages`` pages and at least ``share`` of all pages. Ads and teasers
    rotate, so ``rotating_share`` is enough in a slot (page position) where at least ``slot_share`` of the content
    repeats. Inside a marked-up article, the thresholds are ``fixed_pages`` and ``fixed_share``.
    """

    min_pages: int = 3
    share: float = 0.5
    rotating_share: float = 0.005
    slot_share: float = 0.8
    fixed_pages: int = 5
    fixed_share: float = 0.9


def learn_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the ``template`` and ``fixed`` subtree digests for each ``host`` in ``pages(page_id, url, html)``.

    Pages are deduplicated by main text, or by the headline they are named after, so a heavily duplicated article is
    not mistaken for a template. The share thresholds bound the size of a host's digest lists regardless of its page
    count. Pages without a host have no template.
    """

    @arrow_udf("content binary, subtrees array<struct<slot: int, digest: bigint>>")
    def summarise_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_summarise_page(Outline(html.as_py())) for html in batch], _SUMMARY_TYPE
        )

    pages_with_host = prepare_for_udfs(
        pages.select("page_id", extract_host("url").alias("host"), "html"), "page_id"
    ).filter("host != ''")
    distinct_pages = materialize(
        pages_with_host.select("host", summarise_batch("html").alias("page"))
        .select("host", "page.*")
        .groupBy("host", "content")
        .agg(expr("min(subtrees) AS subtrees"))
    )
    counts = (
        distinct_pages.selectExpr("host", "inline(subtrees)")
        .groupBy("host", "slot", "digest")
        .count()
    )
    counts = materialize(
        counts.selectExpr(
            "host", "xxhash64(host, slot) AS place", "digest", "count AS pages"
        )
    )
    host_counts = distinct_pages.groupBy("host").agg(expr("count(*) AS host_pages"))
    slot_shares = counts.groupBy("place").agg(
        expr("sum(if(pages > 1, pages, 0)) / sum(pages) AS slot_share")
    )
    rotating_slots = slot_shares.filter(col("slot_share") >= thresholds.slot_share)

    candidates = lookup_join(
        counts.filter(col("pages") >= thresholds.min_pages),
        host_counts,
        "host",
        "digest",
    )
    page_share = col("pages") / col("host_pages")
    is_fixed = (col("pages") >= thresholds.fixed_pages) & (
        page_share >= thresholds.fixed_share
    )
    return (
        lookup_join(candidates, rotating_slots, "place", "digest")
        .filter(
            page_share
            >= nvl2("slot_share", lit(thresholds.rotating_share), lit(thresholds.share))
        )
        .groupBy("host")
        .agg(
            collect_set("digest").alias("template"),
            collect_set(when(is_fixed, col("digest"))).alias("fixed"),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add ``text`` and ``n_template_subtrees`` to ``pages(page_id, url, html, ...)``.

    Templates are learned from ``pages`` unless provided. Frequency alone cannot detect boilerplate that varies
    between pages or belongs to a host with few pages, so scripts, forms, menus, ads, notices and comments are also
    removed based on their markup, unless they contain the page's content. Character references are decoded, and
    whitespace and block boundaries are collapsed to single spaces.

    Pages are never truncated; null or empty HTML yields an empty string. All rows are kept, including duplicates.
    Existing columns with either output name are replaced, and empty input yields empty output.
    """

    @arrow_udf("text string, n_template_subtrees bigint")
    def extract_batch(batch: pa.Array, template: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_extract_page_text, batch, template, fixed)), _EXTRACT_TYPE
        )

    templates = learn_site_templates(pages) if templates is None else templates
    wrapped = wrap_row(
        prepare_for_udfs(pages, "page_id"), extract_host("url").alias("host")
    )
    joined = lookup_join(
        wrapped, templates, "host", "row.page_id", row_weight="size(template)"
    )
    extracted = joined.select(
        "row", extract_batch("row.html", "template", "fixed").alias("found")
    )
    return unwrap_row(extracted.select("row", "found.*"), "text", "n_template_subtrees")


def _summarise_page(page: Outline) -> tuple[bytes, list[tuple[int, int]]]:
    content_hash = xxhash.xxh3_128_digest(page.identity().encode(errors="replace"))
    return content_hash, sorted(
        {(subtree.slot, subtree.digest) for subtree in page.subtrees}
    )


def _extract_page_text(html: pa.Scalar, *digests: pa.ListScalar) -> tuple[str, int]:
    page = Outline(html.as_py())
    template, fixed = (
        set(digest_list.values.to_numpy().tolist() if digest_list.is_valid else ())
        for digest_list in digests
    )
    return page.main_text(template, fixed), sum(
        subtree.digest in template for subtree in page.subtrees
    )
