import random
from itertools import combinations

import pytest

from newsflow.llm import jobs, near_dedup
from newsflow.llm.chosen_path import JaccardJoin
from newsflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from newsflow.operators.components import find_component_roots
from tests.llm.support import generate_words, run_sql, table
from tests.support import collect_sorted_rows

LONG_DOCUMENT_WORDS = generate_words(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two WÖRDS"),
    (5, "two  wörds"),
    (6, "wörds two"),
    (7, " ".join(LONG_DOCUMENT_WORDS)),
    (7, " ".join(LONG_DOCUMENT_WORDS)),
    (8, " ".join(LONG_DOCUMENT_WORDS[1000:])),
    (9, " ".join(LONG_DOCUMENT_WORDS[:20_000] + generate_words(2, 20_000))),
    (None, "two wörds"),
    (None, "alone"),
]


def find_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, class_id, n_links)`` for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 9 * len(left & right) >= 4 * (len(left) + len(right)):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            if clusters[left_id] is not clusters[right_id]:
                clusters.update(
                    dict.fromkeys(
                        merged := clusters[left_id] | clusters[right_id], merged
                    )
                )
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_deduplicates_edge_case_rows(spark):
    documents = table(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'mine' AS root", "'mine' AS document", "0 AS class_id"
    )
    assert collect_sorted_rows(find_near_duplicates(documents)) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 3, 2),
        (5, 4, 3, 2),
        (6, 6, 1, 0),
        (7, 7, 3, 2),
        (7, 7, 3, 2),
        (8, 7, 3, 2),
        (9, 9, 1, 0),
        (None, 4, 3, 2),
        (None, None, 1, 0),
    ]
    expected = [(*EDGE_CASE_ROWS[i], "mine", "mine", 0) for i in (0, 3, 5, 6, 9, 11)]
    assert collect_sorted_rows(drop_near_duplicates(documents)) == expected


def test_deduplication_keeps_same_rows_without_broadcast(spark, no_broadcasts):
    deduplicated_df = drop_near_duplicates(
        table(spark, EDGE_CASE_ROWS).selectExpr("*", "'mine' AS root")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*EDGE_CASE_ROWS[i], "mine") for i in (0, 3, 5, 6, 9, 11)
    ]


def test_splitting_oversized_buckets_does_not_lose_or_duplicate_links(
    spark, no_broadcasts
):
    base_words = generate_words(3, 150)
    shared_prefix = generate_words(4, 60)
    texts = [replace_random_words(base_words, seed, seed % 4) for seed in range(120)]
    texts += [
        " ".join(shared_prefix + generate_words(100 + seed // 2, 30) + [str(seed)])
        for seed in range(160)
    ]
    texts += [
        " ".join(LONG_DOCUMENT_WORDS[8 * step : 8 * step + 100]) for step in range(40)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters_df = find_near_duplicates(
        table(spark, rows), JaccardJoin(recall=1 - 1e-7, bucket_limit=12)
    )
    assert collect_sorted_rows(
        clusters_df.drop("class_size")
    ) == find_duplicates_brute_force(rows)


def test_links_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    base_words = generate_words(5, 120)
    original_fn = near_dedup._dealt
    row_counts = []
    rows = [
        (
            n,
            (
                " ".join(generate_words(n + 10, 20))
                if n % 3
                else replace_random_words(base_words, n, 1)
            ),
        )
        for n in range(9000)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_dealt",
        lambda *args: row_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    clusters = collect_sorted_rows(
        find_near_duplicates(table(spark, rows), JaccardJoin(bucket_limit=64))
    )
    assert clusters == [
        (n, n, 1, 0) if n % 3 else (n, 0, 3000, 2999) for n in range(9000)
    ]
    assert row_counts[0] < 8 * len(rows)


def test_links_loose_cluster_by_diffs_with_few_full_text_verifications(
    spark, monkeypatch
):
    base_words = generate_words(6, 300)
    original_fn = near_dedup._verified
    verified_counts = []
    rows = [
        (doc_id, replace_random_words(base_words, doc_id, 4 if doc_id % 5 else 1))
        for doc_id in range(700)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda *args: verified_counts.append(args[0].count()) or original_fn(*args),
    )
    clusters_df = find_near_duplicates(table(spark, rows), JaccardJoin(bucket_limit=64))
    assert (
        collect_sorted_rows(clusters_df.drop("class_size"))
        == find_duplicates_brute_force(rows)
        and verified_counts[0] < len(rows) / 10
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    rows = []
    for seed in range(1500):
        words = generate_words(seed, 54)
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 44 if seed < 1000 else 43])),
        ]
    link_counts = [
        row[-1]
        for row in collect_sorted_rows(
            find_near_duplicates(table(spark, rows), JaccardJoin(recall=recall))
        )
    ]
    assert sum(link_counts[:2000]) / 2000 >= recall - 0.002 and not any(
        link_counts[2000:]
    )


def test_links_borderline_documents_to_every_cluster_member(spark):
    texts = []
    for cluster_id in range(40):
        base_words = generate_words(cluster_id, 104)
        texts += [" ".join([*base_words, f"ending{member}"]) for member in range(10)]
        # Appending 17 to 24 words gives a Jaccard similarity of 0.85 to 0.80 with each cluster member.
        texts += [
            " ".join(
                base_words + generate_words(100 * (cluster_id + 1) + i, 17 + i % 8)
            )
            for i in range(20)
        ]
    rows = list(enumerate(texts))
    # The row count is 300 times the bucket limit, so buckets are split up to five levels deep.
    clusters_df = find_near_duplicates(table(spark, rows), JaccardJoin(bucket_limit=4))
    assert collect_sorted_rows(
        clusters_df.drop("class_size")
    ) == find_duplicates_brute_force(rows)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_total_miss_probability_across_depths_meets_target_recall(recall):
    join = JaccardJoin(recall=recall)
    assert (
        sum(
            (1 - join.survival**depth) ** join.runs_for(depth) for depth in range(1, 13)
        )
        <= 1 - recall
    )


def test_finds_connected_components_of_long_chain_and_skewed_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 1100)),
        (7000, 7000),
    ]
    roots = collect_sorted_rows(
        find_component_roots(table(spark, edges, "node bigint, other bigint"))
    )
    assert roots == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 1100), 5000]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        JaccardJoin(recall=1)


def test_job_matches_brute_force(spark, tiny_dir):
    rows = list(
        zip(
            *run_sql(tiny_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
    assert collect_sorted_rows(jobs.near_copies(spark, tiny_dir)) == [
        (*row, row[0] == row[1]) for row in find_duplicates_brute_force(rows)
    ]
