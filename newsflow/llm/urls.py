"""URL-based page classification using explicit rules, falling back to naive Bayes over host and path words."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    contains,
    exists,
    expr,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    translate,
    when,
)

from newsflow.llm.rows import unwrap_row, wrap_row
from newsflow.llm.segmentation import extract_letter_runs, segment
from newsflow.operators.joins import lookup_join
from newsflow.runtime import materialize


class Rule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path without the query or fragment. Returns an empty string if there is no host."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_keywords(url: Column | str, keywords: Sequence[str]) -> Column:
    """Derive a training label that is true if any of ``keywords`` appears as a whole word in the host or path.

    Substring-only matches are labelled null and left for the model to classify. URLs with no match are labelled false.
    """
    host_and_path = lower(concat(extract_host(url), extract_path(url)))
    keyword_array = lit(list(keywords)).cast("array<string>")
    has_substring = exists(
        keyword_array, lambda keyword: contains(host_and_path, keyword)
    )
    return when(
        arrays_overlap(extract_letter_runs(host_and_path), keyword_array), True
    ).when(~has_substring, False)


def classify_urls(
    pages: DataFrame,
    unigrams: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    smoothing: float = 0.1,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``log_odds`` to ``pages(page_id, url, ...)``.

    Letter runs in the host and path are segmented into ``words`` using ``unigrams(word, count)``. A multinomial
    naive Bayes model is trained on all pages with a non-null ``is_unwanted`` label and predicts the ``log_odds`` that
    a page is unwanted. The longest matching rule takes precedence, with ties resolved in favour of ``block``. If no
    rule matches, the verdict is ``block`` for positive log odds and ``allow`` otherwise.

    A null or malformed URL has no words and gets the prior log odds. The log odds are 0 unless both classes have
    examples. URLs and words are never truncated. All rows are classified, including duplicates. Existing columns
    with any of the six output names are overwritten, and empty input produces empty output.
    """
    host = extract_host("url").alias("host")
    path = extract_path("url").alias("path")
    urls_df = wrap_row(pages, "page_id", host, path, is_unwanted.alias("unwanted"))
    # URLs that differ only in digits and punctuation have the same words, so they are scored once.
    urls_df = urls_df.withColumn("names", extract_letter_runs(concat("host", "path")))
    urls_df = urls_df.selectExpr("*", "unhex(md5(array_join(names, ' '))) AS shape")
    label_counts = expr("count_if(unwanted) AS bad"), expr(
        "count_if(NOT unwanted) AS good"
    )
    patterns_df = materialize(urls_df.groupBy("shape", "names").agg(*label_counts))
    letter_runs_df = patterns_df.selectExpr(
        "shape", "bad", "good", "posexplode(names) AS (place, name)"
    )
    words_df = lookup_join(
        letter_runs_df,
        segment(letter_runs_df, unigrams),
        "name",
        "shape",
        row_weight="size(words)",
    )
    words_df = materialize(
        words_df.selectExpr(
            "shape", "bad", "good", "place", "posexplode(words) AS (part, word)"
        )
    )

    prior, weights_df = _fit_naive_bayes(patterns_df, words_df, smoothing)
    scores_df = (
        lookup_join(words_df, weights_df, "word", "shape")
        .groupBy("shape")
        .agg(
            expr("array_sort(collect_list(struct(place, part, word, weight))) AS terms")
        )
        .withColumn(
            "evidence",
            expr(
                "aggregate(terms, 0D, (total, term) -> total + coalesce(term.weight, 0))"
            ),
        )
        .selectExpr("shape", "terms.word AS words", "evidence")
    )
    classified_df = (
        lookup_join(urls_df, scores_df, "shape", "page_id", row_weight="size(words)")
        .withColumns(
            {
                "fit": _best_matching_rule(rules),
                "log_odds": coalesce("evidence", lit(0.0)) + prior,
            }
        )
        .selectExpr(
            "* EXCEPT (words)",
            "fit.rule",
            "coalesce(fit.verdict, if(log_odds > 0, 'block', 'allow')) AS verdict",
            "coalesce(words, array()) AS words",
        )
    )
    return unwrap_row(
        classified_df, "host", "path", "rule", "verdict", "words", "log_odds"
    )


def _fit_naive_bayes(
    patterns_df: DataFrame, words_df: DataFrame, smoothing: float
) -> tuple[float, DataFrame]:
    """Return the prior log odds and the log-likelihood ratio (``weight``) of each ``word`` in the labelled data."""
    num_positive, num_negative = patterns_df.selectExpr("sum(bad)", "sum(good)").first()
    counts_df = words_df.groupBy("word").agg(
        expr("sum(bad) AS bad"), expr("sum(good) AS good")
    )
    counts_df = materialize(counts_df.filter("bad + good > 0"))
    if not (num_positive and num_negative):
        return 0.0, counts_df.selectExpr("word", "0D AS weight")
    positive_count = col("bad") + smoothing
    negative_count = col("good") + smoothing
    positive_total, negative_total = counts_df.select(
        F.sum(positive_count), F.sum(negative_count)
    ).first()
    weight = log(positive_count / lit(positive_total)) - log(
        negative_count / lit(negative_total)
    )
    return math.log(num_positive / num_negative), counts_df.select(
        "word", weight.alias("weight")
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    match_exprs = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
