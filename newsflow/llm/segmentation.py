"""Word segmentation of concatenated names such as ``cheapflights``, using Viterbi search over a unigram model."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    lit,
    lower,
    md5,
    regexp_extract_all,
)

from newsflow.operators.joins import salted_join
from newsflow.runtime import materialize, ship_package

# Maximum length of the word prefix used as the join key.
_STEM_LETTERS = 24
# An out-of-vocabulary word gets the probability of a word seen once, divided by 30 for each letter.
_UNKNOWN_LETTER_COST = math.log(30)


def extract_letter_runs(text: Column | str) -> Column:
    """Lowercase ``text`` and extract each sequence of consecutive letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Build a unigram model ``(word, count)`` from a DataFrame with a single text column."""
    return (
        texts.toDF("text")
        .select(explode(extract_letter_runs("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct, non-empty ``name`` into its most probable ``words`` under ``unigrams(word, count)``.

    Each name is joined to the counts of its substrings, so the model can be any size. Names and words can be any
    length. Out-of-vocabulary spans become separate words, so the words always concatenate to the original name.
    """
    ship_package(names.sparkSession)
    unigrams = materialize(unigrams)
    log_total = math.log((unigrams.selectExpr("sum(count)").first()[0] or 0) + 2)

    @arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), counts_batch.to_pylist())
        return pa.array(
            [viterbi(name, dict(counts), log_total) for name, counts in pairs],
            pa.list_(pa.string()),
        )

    distinct_names = materialize(
        names.select("name")
        .filter("name != ''")
        .distinct()
        .withColumn("key", md5("name"))
    )
    substrings_lambda = f"at -> transform(sequence(1, {_STEM_LETTERS}), size -> array_join(slice(letters, at, size), ''))"
    substrings = distinct_names.selectExpr(
        "key", "regexp_extract_all(name, '(?s).', 0) AS letters"
    ).selectExpr(
        "key",
        f"explode(array_distinct(flatten(transform(sequence(1, size(letters)), {substrings_lambda})))) AS stem",
    )
    unigrams_by_prefix = unigrams.selectExpr(
        "*", f"left(word, {_STEM_LETTERS}) AS stem"
    )
    candidate_counts = (
        salted_join(substrings, unigrams_by_prefix, "stem", "key", "inner")
        .groupBy("key")
        .agg(expr("map_from_entries(collect_list(struct(word, count))) AS known"))
    )
    counts = expr("coalesce(known, map())")
    return distinct_names.join(candidate_counts, "key", "left").select(
        "name", segment_batch("name", counts).alias("words")
    )


def viterbi(name: str, counts: dict[str, int], log_total: float) -> list[str]:
    """Return the segmentation of ``name`` that minimizes the total negative log probability of its words."""
    best = [(0.0, 0)]
    word_lengths = set(map(len, counts))
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + log_total, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        starts = (
            end - length
            for length in word_lengths
            if length <= end and name[end - length : end] in counts
        )
        candidates = (
            (best[start][0] + log_total - math.log(counts[name[start:end]]), start)
            for start in starts
        )
        best.append(min([best_unknown, *candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
