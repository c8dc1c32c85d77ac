"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remainder is a fixed-size
sample with unequal probabilities: documents are ranked by their random odds ``u / (1 - u)`` divided by their inclusion
odds, and the k lowest ranks are selected, where k is the sum of the inclusion probabilities.

This needs no full sort of a source. About k documents have a rank below 1, so the cutoff is always close to 1. A
histogram whose bins narrow towards 1 locates the bin containing the cutoff, and only that bin is sorted. Its size is
about the square root of the source's document count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from newsflow.llm.rows import unwrap_row, wrap_row
from newsflow.operators.joins import lookup_join
from newsflow.operators.ranking import with_row_number
from newsflow.runtime import materialize

# Log sampling weights are quantized to _TIERS steps per unit and clamped to [-_LOG_RANGE, _LOG_RANGE].
_TIERS = 16
_LOG_RANGE = 20
_BISECTIONS = 60
_FINEST_BIN = 60


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def source_sizes(documents: DataFrame) -> DataFrame:
    """Aggregate ``documents(source, size)`` into a ``source_size`` per ``source``, treating null as its own source."""
    return documents.groupBy("source").agg(
        expr("sum(greatest(size, 0)) AS source_size")
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, ordered by name with nulls last."""
    ranked = with_row_number(sources, [], [asc_nulls_last("source")])
    cycle = array(*(lit(float(weight)) for weight in weights))
    return ranked.select(
        *sources.columns,
        cycle[expr(f"int((position - 1) % {len(weights)})")].alias("weight"),
    )


def with_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``, allocating ``fraction`` of the total size by weight.

    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight until
    no source exceeds its cap. A null weight counts as 0. Only aggregates are collected to the driver, so this scales
    to any number of sources.
    """
    sources = materialize(
        sources.withColumn("weight", expr("greatest(double(weight), 0D)"))
    )
    max_target = col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = max_target <= col("weight") * scale
        remaining = fraction * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        # Allow for floating-point error: sums of fractional weights can differ slightly between iterations.
        if next_scale is None or next_scale <= scale * (1 + 1e-14):
            return sources.withColumn(
                "target", least(max_target.cast("double"), col("weight") * scale)
            )
        scale = next_scale


def sample_copy_counts(
    documents: DataFrame,
    targets: DataFrame,
    weight: Column | None = None,
    seed: int = 0,
    trials: int = 16,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``documents(doc_id, source, size, ...)``.

    Within a source, inclusion odds are proportional to ``weight`` and scaled so that the expected word count equals
    the target in ``targets(source, source_size, target)``. A fixed-size sample still varies in word count, so
    ``trials`` samples are drawn and each source keeps the one closest to its target. The random draws depend only on
    ids, sizes and ``seed``, so results are deterministic regardless of partitioning.

    A document gets no copies if its size is null or 0, or if its source has no target. A null or non-positive weight
    is treated as the minimum. Duplicate rows are ranked consecutively, so the cutoff may select only some of them.
    Existing columns with the three output names are overwritten, and empty input gives empty output. The input is
    materialized once, so drop unneeded wide columns first.
    """
    log_weight = log(
        lit(1.0) if weight is None else nanvl(weight.cast("double"), lit(0.0))
    )
    tier = F.round(
        _TIERS * least(greatest(log_weight, lit(-_LOG_RANGE)), lit(_LOG_RANGE))
    )
    exprs = (
        "struct(source) AS pool",
        "bigint(greatest(size, 0)) AS size",
        "monotonically_increasing_id() AS serial",
    )
    digest = xxhash64("doc_id", "size", lit(seed))
    rows = materialize(
        wrap_row(
            documents,
            *map(expr, exprs),
            (tier / _TIERS).alias("leaning"),
            digest.alias("lot"),
        )
    )

    planned = lookup_join(
        rows, _build_sampling_designs(rows, targets), "pool", "serial"
    )
    draws = planned.filter("size > 0 AND sample_size > 0").selectExpr(
        "*", f"explode(sequence(1, {trials:d})) AS trial"
    )
    cutoffs = _select_cutoffs(draws.drop("row").withColumn("rank", _pareto_rank()))
    is_sampled = coalesce(
        struct(_pareto_rank().alias("rank"), "serial") <= col("cut"), lit(False)
    )
    copies = when(
        col("size") > 0, coalesce("certain", lit(0)) + is_sampled.cast("bigint")
    ).otherwise(0)
    with_copies = lookup_join(planned, cutoffs, "pool", "serial").withColumn(
        "copies", copies
    )
    return unwrap_row(with_copies, "source_size", "target", "copies")


def explode_copies(documents: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return documents.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _build_sampling_designs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's guaranteed copies (``certain``), ``remainder`` in words and ``sample_size``.

    The sample is sized so that its expected word count matches the remainder. A document's log inclusion odds are
    its log weight (``leaning``) plus the source's ``shift``, which is found by bisection.
    """

    def expected_sum_sql(field: str, shift: str) -> str:
        return f"aggregate(tiers, 0D, (total, tier) -> total + tier.{field} / (1 + exp(-tier.leaning - ({shift}))))"

    max_shift = 4 * _LOG_RANGE
    midpoint = f"low + {2 * max_shift}D / pow(2, step)"
    shift = (
        f"aggregate(sequence(1, {_BISECTIONS}), -{max_shift}D, "
        f"(low, step) -> if({expected_sum_sql('words', midpoint)} <= remainder, {midpoint}, low))"
    )
    return (
        rows.filter("size > 0")
        .groupBy("pool", "leaning")
        .agg(expr("count(*) AS documents"), expr("sum(size) AS words"))
        .groupBy("pool")
        .agg(
            expr("sort_array(collect_list(struct(leaning, documents, words))) AS tiers")
        )
        .join(
            targets.selectExpr("struct(source) AS pool", "source_size", "target"),
            "pool",
            "right",
        )
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS certain"
        )
        .selectExpr("*", "target - certain * source_size AS remainder")
        .selectExpr("*", f"{shift} AS shift")
        .selectExpr(
            "* EXCEPT (tiers)",
            f"bigint(round({expected_sum_sql('documents', 'shift')})) AS sample_size",
        )
    )


def _pareto_rank() -> Column:
    """Return the log ratio of a document's random odds in a ``trial`` to its inclusion odds."""
    uniform = "((shiftrightunsigned(xxhash64(lot, trial), 12) + 0.5D) / pow(2, 52))"
    return expr(f"ln({uniform} / (1 - {uniform})) - leaning - shift")


def _select_cutoffs(draws: DataFrame) -> DataFrame:
    """Select each source's best ``trial`` and its ``cut``: the rank and serial number of the last sampled document."""
    draws = draws.withColumn(
        "bin",
        expr(f"int(sign(rank) * greatest(floor(log2(abs(rank))) + {_FINEST_BIN}, 1))"),
    )
    bin_window = "OVER (PARTITION BY pool, trial ORDER BY bin)"
    cut_bins = (
        draws.groupBy("pool", "trial", "bin", "sample_size")
        .agg(expr("count(*) AS documents"), expr("sum(size) AS words"))
        .selectExpr(
            "struct(pool, trial, bin) AS border",
            f"sample_size - sum(documents) {bin_window} + documents AS lacking",
            f"sum(words) {bin_window} - words AS earlier_words",
            "documents",
        )
        .filter("lacking BETWEEN 1 AND documents")
    )
    rank_window = (
        "OVER (PARTITION BY pool, trial ORDER BY rank, serial ROWS UNBOUNDED PRECEDING)"
    )
    return (
        lookup_join(
            draws.selectExpr("*", "struct(pool, trial, bin) AS border"),
            cut_bins,
            "border",
            "serial",
            "inner",
        )
        .selectExpr(
            "*",
            f"count(*) {rank_window} AS place",
            f"earlier_words + sum(size) {rank_window} AS words",
        )
        .filter("place = lacking")
        .groupBy("pool")
        .agg(
            expr(
                "min(struct(abs(words - remainder), trial, struct(rank, serial) AS cut)) AS best"
            )
        )
        .select("pool", "best.trial", "best.cut")
    )
