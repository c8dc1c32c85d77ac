import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit

from newsflow.llm import jobs
from newsflow.llm.mixing import (
    assign_cyclic_weights,
    sample_copy_counts,
    explode_copies,
    source_sizes,
    with_source_targets,
    word_count,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, run_sql, table
from tests.support import as_pandas, collect_sorted_rows

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
TARGETS_SCHEMA = "source string, source_size bigint, target double"


def compute_reference_targets(sizes: dict, share: Fraction = Fraction(1)) -> dict:
    """Allocate targets by weight, cap them at 3x the source size and redistribute the excess, using exact fractions."""
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    targets, excess, uncapped = (
        dict.fromkeys(sizes, 0),
        share * sum(sizes.values()),
        set(sizes),
    )
    while excess and uncapped:
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(weights[other] for other in uncapped)
            )
        excess = sum(max(targets[source] - 3 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 3 * sizes[source]) for source in sizes}
        uncapped = {source for source in sizes if targets[source] < 3 * sizes[source]}
    return {source: float(target) for source, target in targets.items()}


def words_in(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_word_count_splits_on_ascii_whitespace(spark):
    counts = collect_sorted_rows(
        table(spark, EDGE_CASE_DOCUMENTS).select("doc_id", word_count())
    )
    assert counts == [(doc_id, words_in(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize("share", [Fraction(1), Fraction(1, 4), Fraction(4)])
def test_redistributes_excess_from_capped_sources(spark, share):
    sizes = {"a": 10_000, "B": 10, "": 0, "é": 700, "￿": 250, "😀": 9000, None: 1200}
    sources = assign_cyclic_weights(
        table(spark, list(sizes.items()), "source string, source_size bigint"),
        (1, 2, 3),
    )
    targets = dict(
        collect_sorted_rows(
            with_source_targets(sources, float(share)), "source", "target"
        )
    )
    assert targets == pytest.approx(compute_reference_targets(sizes, share), rel=1e-12)


def test_sample_matches_top_of_full_pareto_ranking(spark, no_broadcasts):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 7)) AS source"
    doc_sizes = spark.range(6000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 40 AS size"
    )
    targets = source_sizes(doc_sizes).selectExpr("*", "1.3D * source_size AS target")
    uniform_expr = "shiftrightunsigned(xxhash64(xxhash64(doc_id, size, 5), 1), 12) / pow(2, 52) AS u"
    sampled = as_pandas(
        sample_copy_counts(
            doc_sizes, targets, exp(col("doc_id") % 2), seed=5, trials=1
        ).selectExpr("*", uniform_expr)
    )
    for _, group in sampled.groupby("source"):
        odds = np.geomspace(0.01, 10, 4000)[:, None] * np.exp(
            group["doc_id"].to_numpy() % 2
        )
        size_errors = np.abs(
            (odds / (1 + odds)) @ group["size"].to_numpy() - 0.3 * group["size"].sum()
        )
        odds = odds[size_errors.argmin()]
        ranked = group.iloc[
            np.argsort((group["u"] / (1 - group["u"]) / odds).to_numpy())
        ]
        num_selected = (group["copies"] == 2).sum()
        assert num_selected == pytest.approx((odds / (1 + odds)).sum(), abs=1)
        assert ranked["copies"].tolist() == [2] * num_selected + [1] * (
            len(group) - num_selected
        )
    even_rate, odd_rate = (sampled["copies"] - 1).groupby(sampled["doc_id"] % 2).mean()
    assert odd_rate / (1 - odd_rate) / (even_rate / (1 - even_rate)) == pytest.approx(
        np.e, rel=0.15
    )


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        *[(1, "same", 10)] * 100,
        *[(None, None, 5)] * 4,
        (2, "blank", 0),
        (3, "blank", None),
    ]
    doc_sizes = table(
        spark, [*rows, (4, "unlisted", 7)], DOCUMENT_SIZES_SCHEMA
    ).selectExpr("*", "'old' AS Copies", "'mine' AS rank")
    targets = table(
        spark,
        [("same", 1000, 370.0), (None, 20, 50.0), ("blank", 0, 0.0)],
        TARGETS_SCHEMA,
    )
    sampled = sample_copy_counts(doc_sizes, targets, lit(None)).checkpoint()
    assert sampled.columns == [
        "doc_id",
        "source",
        "size",
        "rank",
        "source_size",
        "target",
        "copies",
    ]
    assert Counter(collect_sorted_rows(sampled, "source", "copies")) == Counter(
        {
            ("same", 1): 37,
            ("same", 0): 63,
            (None, 2): 2,
            (None, 3): 2,
            ("blank", 0): 2,
            ("unlisted", 0): 1,
        }
    )
    assert Counter(collect_sorted_rows(explode_copies(sampled), "copy")) == Counter(
        {(1,): 41, (2,): 4, (3,): 2}
    )


def test_handles_empty_input(spark):
    doc_sizes = table(spark, [], DOCUMENT_SIZES_SCHEMA)
    assert (
        sample_copy_counts(
            doc_sizes,
            with_source_targets(assign_cyclic_weights(source_sizes(doc_sizes), (1, 2))),
        ).collect()
        == []
    )


def test_job_approximates_targets_and_is_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    documents = run_sql(
        data_dir, "SELECT doc_id, source, text FROM documents"
    ).to_pandas()
    sampled = as_pandas(jobs.source_mix(spark, data_dir))
    joined = sampled.merge(documents, on="doc_id", validate="1:1")
    assert (
        len(joined) == len(documents)
        and (joined["size"] == joined["text"].map(words_in)).all()
    )
    targets = compute_reference_targets(
        joined.groupby("source")["size"].sum().to_dict()
    )
    for source, group in joined.groupby("source"):
        assert (group["source_size"] == group["size"].sum()).all() and np.allclose(
            group["target"], targets[source]
        )
        assert group["taken"].sum() == pytest.approx(
            targets[source], abs=group["size"].max() / 2
        )
        assert (group["taken"] <= 3 * group["size"]).all() and np.ptp(
            group["copies"][group["size"] > 0]
        ) <= 1

    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(jobs.source_mix(spark, str(tmp_path))) == sorted(
        sampled.itertuples(index=False, name=None)
    )
