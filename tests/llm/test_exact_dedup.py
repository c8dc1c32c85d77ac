import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from newsflow.llm import jobs
from newsflow.llm.bloom import build_duplicate_filter
from newsflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from newsflow.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import run_sql, table
from tests.support import assert_same_rows, collect_sorted_rows

LONG_TEXT = "word " * 200_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0cb"),
    (3, "a \t\r\n\x0b\x0cb"),
    (None, "a\nb"),
    (6, " a b"),
    (7, "a b"),
    (8, None),
    (9, ""),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
]


def test_normalizes_whitespace_and_keeps_one_row_per_group(spark):
    duplicates = find_exact_duplicates(
        table(spark, ROWS).selectExpr("*", "1 AS kept", "2 AS digest")
    ).checkpoint()
    assert collect_sorted_rows(duplicates.drop("text_sha256")) == [
        (3, 3, 4, False),
        (3, 3, 4, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 1, True),
        (11, 11, 1, True),
        (None, 3, 4, False),
    ]
    assert collect_sorted_rows(duplicates, "doc_id", "text_sha256")[0] == (
        3,
        hashlib.sha256(b"a b").hexdigest(),
    )


def test_deduplication_preserves_columns_and_values(spark):
    deduplicated = drop_exact_duplicates(
        table(spark, ROWS).selectExpr("*", "'d' AS digest", "map(1, 2) AS row")
    )
    assert deduplicated.columns == ["doc_id", "text", "digest", "row"]
    assert collect_sorted_rows(deduplicated.drop("row")) == [
        (*ROWS[i], "d") for i in (1, 4, 5, 6, 8, 9)
    ]


@pytest.mark.parametrize(
    ("max_bytes", "most_false_alarms"), [(1 << 20, 0.01), (0, 0.2)]
)
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, max_bytes, most_false_alarms
):
    value_expr = "CASE WHEN id < 100000 THEN -1 WHEN id >= 295000 THEN id - 195000 ELSE id END AS value"
    df = spark.range(300_000, numPartitions=5).selectExpr(
        value_expr, "unhex(sha2(string(value), 256)) AS digest"
    )
    might_be_duplicate = build_duplicate_filter(df.select("digest"), max_bytes)
    flagged = df.select(
        (col("value") < 105_000).alias("repeats"),
        might_be_duplicate("digest").cast("int").alias("flag"),
    )
    positive_rates = dict(flagged.groupBy("repeats").avg("flag").collect())
    assert positive_rates[True] == 1 and 0 < positive_rates[False] < most_false_alarms


def test_false_positives_and_hot_key_do_not_affect_results(spark, no_broadcasts):
    documents = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    is_mismatch = "keep_id != if(doc_id % 3 = 1, 1, doc_id) OR group_size != if(doc_id % 3 = 1, 30000, 1)"
    assert collect_sorted_rows(
        find_exact_duplicates(documents, 0).selectExpr(
            "count(*)", f"count_if({is_mismatch})"
        )
    ) == [(90_000, 0)]


def test_bloom_filter_false_positive_rate_stays_low_at_30x_capacity(spark):
    df = spark.range(2_000_000).selectExpr(
        "id % 1950000 AS value", "unhex(sha2(string(value), 256)) AS digest"
    )
    might_be_duplicate = build_duplicate_filter(df.select("digest"), 0)
    flagged = df.select(
        (col("value") < 50_000).alias("repeats"),
        might_be_duplicate("digest").cast("int").alias("flag"),
    )
    positive_rates = dict(flagged.groupBy("repeats").avg("flag").collect())
    assert positive_rates[True] == 1 and 0 < positive_rates[False] < 0.01


def test_results_are_correct_when_duplicates_exceed_filter_capacity(spark):
    documents = spark.range(600_000).selectExpr(
        "id AS doc_id", "string(id % 400000) AS text"
    )
    is_mismatch = "keep_id != doc_id % 400000 OR group_size != if(keep_id < 200000, 2, 1) OR kept != (doc_id < 400000)"
    assert collect_sorted_rows(
        find_exact_duplicates(documents, 0).selectExpr(
            "count(*)", f"count_if({is_mismatch})"
        )
    ) == [(600_000, 0)]


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.exact_copies(spark, data_dir), run_sql(data_dir, EXACT_DUPLICATES_SQL)
    )


def test_matches_in_memory_grouping_on_random_texts(spark):
    rng, groups = random.Random(0), defaultdict(list)
    rows = [
        (doc_id, "".join(rng.choices("aB \t\n\u00a0", k=rng.randint(0, 7))))
        for doc_id in range(2000)
    ]
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    expected = sorted(
        (doc_id, ids[0], len(ids)) for ids in groups.values() for doc_id in ids
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicates(table(spark, rows)), "doc_id", "keep_id", "group_size"
        )
        == expected
    )
    assert collect_sorted_rows(drop_exact_duplicates(table(spark, rows))) == [
        rows[ids[0]] for ids in groups.values()
    ]
