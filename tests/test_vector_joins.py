"""Vector columns are wide, so joins and repeated scans must shuffle and copy them as little as possible."""

from __future__ import annotations

import pytest
from newsflow.plans.inputs import read_article_vectors
from tests.support import collect_sorted_rows, utc


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_article_vectors_are_not_reshuffled_when_articles_exceed_broadcast_threshold(
    spark, no_broadcasts, tables
):
    data_dir = tables(
        saved_embeddings=[
            (n, "X", field, [n, 1]) for n in range(30) for field in ("title", "body")
        ]
    )
    articles_df = spark.createDataFrame(
        [(n,) for n in (None, 20, *range(20, 40))], "news_id bigint"
    )
    vectors_df = read_article_vectors(articles_df, data_dir, "body")
    assert "Exchange" not in get_executed_plan(vectors_df)
    assert collect_sorted_rows(vectors_df) == [
        (n, "body", [n, 1]) for n in (20, *range(20, 30))
    ]
