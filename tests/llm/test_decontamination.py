import random

import numpy as np
import pyarrow as pa
import pytest

from newsflow.llm import jobs
from newsflow.llm.decontamination import (
    MatchConfig,
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from newsflow.llm.statements import BENCHMARK_CONTAMINATION_SQL
from newsflow.llm.words import ALPHANUMERIC, Words
from tests.llm.support import run_sql, table
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (2, "one two three four five"),
    (10, "Two three four"),
    (10, "Two three four"),
    (3, "Été indien"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, "ü: ONE, two_three four; end"),
    (1, "ü: ONE, two_three four; end"),
    (2, "one two"),
    (3, "three four été indien"),
    (4, "Été  INDIEN and three four five"),
    (5, None),
    (6, ""),
    (7, "filler " * 100_000 + "nameless"),
    (None, "nameless nameless"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)


@pytest.mark.parametrize("set_bytes", [1 << 20, 80])
def test_matches_are_identical_with_one_or_multiple_window_sets(
    spark, benchmark, set_bytes
):
    documents = table(spark, ROWS).selectExpr("*", "'old' AS spans", "'mine' AS hits")
    contamination = find_contamination(documents, benchmark, MatchConfig(3, set_bytes))
    assert contamination.columns == [
        "doc_id",
        "text",
        "hits",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    ]
    assert collect_sorted_rows(
        contamination, "doc_id", "n_words", "n_hit", "item_ids", "spans.first_word"
    ) == [
        (1, 6, 4, ["10", "2"], [1]),
        (1, 6, 4, ["10", "2"], [1]),
        (2, 2, 0, [], []),
        (3, 4, 0, [], []),
        (4, 6, 5, ["2", "3"], [0, 3]),
        (5, 0, 0, [], []),
        (6, 0, 0, [], []),
        (7, 100_001, 1, [], [100_000]),
        (None, 2, 2, [], [0]),
    ]


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    documents = table(spark, ROWS).selectExpr("*", "7 AS n_hit")
    cleaned_texts = dict(
        collect_sorted_rows(
            remove_contaminated_spans(documents, benchmark, MatchConfig(3)),
            "doc_id",
            "text",
        )
    )
    assert cleaned_texts == dict(ROWS) | {
        1: "ü: ; end",
        4: " and ",
        7: "filler " * 100_000,
        None: "",
    }
    assert collect_sorted_rows(
        drop_contaminated(documents, benchmark, MatchConfig(3))
    ) == [(*ROWS[i], 7) for i in (2, 3, 5, 6)]


def test_ignores_hash_collisions_and_cross_document_windows(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    window_set = WindowSet(
        pa.table({"window": ["a b", "c d"], "item_ids": [["1"], ["2"]]})
    )
    starts, _, window_indices = window_set.occurrences(
        Words.of(pa.array(["x a", "b c, d"]), ALPHANUMERIC)
    )
    assert starts.tolist() == [3] and window_set.windows.take(
        window_indices
    ).to_pylist() == [b"c d"]


def test_handles_empty_input(spark, benchmark):
    assert find_contamination(table(spark, []), benchmark).count() == 0
    assert drop_contaminated(
        table(spark, ROWS), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_leaks(spark, data_dir), expected)


def test_matches_brute_force_search_on_random_texts(spark):
    rng, expected = random.Random(0), []
    items, texts = (
        [rng.choices("ab", k=rng.randint(7, max_words)) for _ in range(25)]
        for max_words in (13, 90)
    )
    for doc_id, words in enumerate(texts):
        ngrams = (
            (item_id, item[i : i + 10])
            for item_id, item in enumerate(items)
            for i in range(max(len(item) - 9, 1))
        )
        hits = [
            (item_id, i, i + len(ngram))
            for item_id, ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        hit_positions = {
            position for _, start, end in hits for position in range(start, end)
        }
        expected.append(
            (doc_id, len(hit_positions), sorted({str(item_id) for item_id, *_ in hits}))
        )
    document_rows, benchmark_rows = (
        list(enumerate(map(" ".join, corpus))) for corpus in (texts, items)
    )
    actual = find_contamination(
        table(spark, document_rows), table(spark, benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(actual, "doc_id", "n_hit", "item_ids") == expected
