import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from newsflow.llm import jobs
from newsflow.llm.segmentation import segment, viterbi
from newsflow.llm.urls import Rule, classify_urls, label_by_keywords
from tests.llm.support import PAGES_SCHEMA, table
from tests.support import as_pandas, collect_sorted_rows

URLS_SCHEMA = "page_id bigint, url string"
WORD_COUNTS = {
    "cheap": 9,
    "casino": 5,
    "garden": 7,
    "tips": 6,
    "now": 20,
    "here": 20,
    "nowhere": 8,
    "no": 30,
    "test": 50,
}


@pytest.fixture(scope="module")
def unigrams(spark):
    return table(spark, list(WORD_COUNTS.items()), "word string, count bigint")


@pytest.mark.parametrize(
    "name", ["nowhere", "cheapcasino", "xgardenqq", "noherenow", "z"]
)
def test_viterbi_finds_optimal_segmentation(name):
    def compute_cost(words):
        return sum(
            math.log(200 / WORD_COUNTS.get(word, 30 ** -len(word))) for word in words
        )

    candidate_splits = (
        split
        for size in range(len(name))
        for split in combinations(range(1, len(name)), size)
    )
    min_cost = min(
        compute_cost(
            [name[start:end] for start, end in pairwise([0, *split, len(name)])]
        )
        for split in candidate_splits
    )
    words = viterbi(name, WORD_COUNTS, math.log(200))
    assert "".join(words) == name and compute_cost(words) == pytest.approx(min_cost)


def test_segments_names_using_unigram_counts(spark, unigrams):
    names = [
        (name,)
        for name in ("cheapcasinoé", "cheapcasinoé", "qzx", "tips" * 2000, "", None)
    ]
    assert collect_sorted_rows(
        segment(table(spark, names, "name string"), unigrams)
    ) == [
        ("cheapcasinoé", ["cheap", "casino", "é"]),
        ("qzx", ["qzx"]),
        ("tips" * 2000, ["tips"] * 2000),
    ]


def test_segmentation_keeps_long_words_intact(spark):
    long_word = "supercalifragilisticexpialidocious"
    counts_df = table(
        spark,
        [(long_word, 2), (f"{long_word}ly", 1), ("tips", 6)],
        "word string, count bigint",
    )
    names_df = table(spark, [(f"tips{long_word}tips",), ("q" * 60,)], "name string")
    assert collect_sorted_rows(segment(names_df, counts_df), "words") == [
        (["q" * 60],),
        (["tips", long_word, "tips"],),
    ]


def test_log_odds_match_word_count_reference(spark, unigrams):
    rng = random.Random(0)
    words_per_url = [
        [*rng.choices(["cheap", "casino", "garden", "tips"], k=3), "test"]
        for _ in range(200)
    ]
    urls_df = table(
        spark,
        [
            (n, f"http://{a}{b}.{tld}/{c}/{n}")
            for n, (a, b, c, tld) in enumerate(words_per_url)
        ],
        URLS_SCHEMA,
    )
    block_counts, allow_counts = (
        Counter(word for words in group for word in words)
        for group in (words_per_url[:50], words_per_url[50:])
    )

    def compute_log_ratio(word: str) -> float:
        return math.log(
            (block_counts[word] + 0.1)
            / (block_counts.total() + 0.5)
            * (allow_counts.total() + 0.5)
            / (allow_counts[word] + 0.1)
        )

    log_odds = collect_sorted_rows(
        classify_urls(urls_df, unigrams, col("page_id") < 50), "page_id", "log_odds"
    )
    assert dict(log_odds) == pytest.approx(
        {
            n: math.log(1 / 3) + sum(map(compute_log_ratio, words))
            for n, words in enumerate(words_per_url)
        }
    )


def test_naive_bayes_classifies_concatenated_hostnames(spark, unigrams, no_broadcasts):
    # Fictional hosts under the reserved .test TLD.
    urls = ["http://cheap-casino.test/1"] * 2 + [
        f"http://garden-tips.test/{n}" for n in range(600)
    ]
    pages_df = table(
        spark,
        [
            *enumerate(urls),
            (-1, "http://cheapcasino.test/now"),
            (-2, "http://gardentips.test"),
        ],
        URLS_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        unigrams,
        label_by_keywords("url", ["casino"]) & when(col("page_id") >= 0, True),
    )
    garden_row, casino_row = collect_sorted_rows(
        classified_df.where("page_id < 0"), "page_id", "verdict", "words", "log_odds"
    )
    assert garden_row[1:3] == ("allow", ["garden", "tips", "test"])
    block_total, allow_total = 6 + 0.5, 1803 + 0.5
    expected = math.log(
        2
        / 601
        * (2.1 / block_total) ** 3
        / ((0.1 / allow_total) ** 2 * 601.1 / allow_total)
    )
    assert casino_row[1:] == (
        "block",
        ["cheap", "casino", "test", "now"],
        pytest.approx(expected),
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, unigrams):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://A.Example.COM/en/x?to=http://b.net/es/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/#/x",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://É.com?/en/", "É.com", "", None, "allow"),
        (
            "://net/fr/" + "7" * 100_000,
            "net",
            "/fr/" + "7" * 100_000,
            "net/fr/",
            "block",
        ),
        ("http://a.net:80/es/\n", "a.net:80", "/es/\n", None, "allow"),
        ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ]
    pages_df = table(
        spark, [(None, case[0]) for case in cases], URLS_SCHEMA
    ).selectExpr("*", "1 AS host", "2 AS shape")
    rules = [*jobs.URL_RULES, Rule("allow", "tie.test"), Rule("block", "tie.test")]
    classified_df = classify_urls(pages_df, unigrams, lit(False), rules)
    actual = collect_sorted_rows(
        classified_df.where("shape = 2 AND log_odds = 0"),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert sorted(actual, key=str) == sorted(cases, key=str)


def test_empty_input_returns_no_rows(spark, unigrams):
    assert (
        classify_urls(
            table(spark, [], URLS_SCHEMA),
            unigrams.limit(0),
            label_by_keywords("url", []),
        ).count()
        == 0
    )


def test_job_blocks_unwanted_sites_without_matching_rule(spark, data_dir):
    verdicts = as_pandas(jobs.url_verdicts(spark, data_dir).where("rule IS NULL"))
    has_blocklist_word = verdicts["host"].str.contains("|".join(jobs.BLOCKLIST_WORDS))
    assert (
        has_blocklist_word.any()
        and ((verdicts["verdict"] == "block") == has_blocklist_word).all()
    )


def test_job_classifies_unlabelled_concatenated_hosts_where_keyword_matching_fails(
    spark, tmp_path
):
    # Fictional hosts. Substring matching on the blocklist would block the first two; whole-word matching would block none.
    expected_verdicts = {
        "roadsbridges": "allow",
        "alphabetsschool": "allow",
        "luckycasino": "block",
        "betsbonus": "block",
    }
    training_hosts = ["lucky-casino", "bets-bonus", "old-bridges", "town-school"] * 10
    rows = [
        (n, f"http://{host}.test/", "<title>roads alphabets</title>")
        for n, host in enumerate([*expected_verdicts, *training_hosts])
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        collect_sorted_rows(
            table(spark, rows[:4], PAGES_SCHEMA).select(
                label_by_keywords("url", jobs.BLOCKLIST_WORDS)
            )
        )
        == [(None,)] * 4
    )
    assert collect_sorted_rows(
        jobs.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    )[:4] == [*enumerate(expected_verdicts.values())]
