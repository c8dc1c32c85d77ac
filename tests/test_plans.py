"""Test the physical plans and storage locations that jobs rely on to run on a cluster."""

from __future__ import annotations

import re
import time
from datetime import date, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest

from newsflow import plans, runtime
from newsflow.operators.groups import (
    Groups,
    dispatch_by_group_size,
    map_small_groups,
    output_schema,
)
from newsflow.operators.joins import lookup_join
from newsflow.operators.market import (
    MarketWindow,
    lookback_trend,
    distinct_news_days,
    residuals,
    with_market_change,
)
from newsflow.plans.inputs import read_dated_articles, read_price_table
from tests.support import (
    assert_same_rows,
    make_price_bar,
    get_file_mtimes,
    collect_sorted_rows,
    session_settings,
    run_job_sql,
    utc,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_market_change_prunes_text_columns_and_broadcasts_only_benchmark(
    spark, no_broadcasts, tiny_dir, plan_of
):
    plan = plan_of(plans.article_market_change(spark, tiny_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", ",".join(re.findall("ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {"news_id", "ticker", "time", "date", "close"}
    assert "EqualTo(ticker,SPY)" in plan
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 1


def test_bucketed_prices_are_joined_without_shuffle(
    spark, no_broadcasts, awkward_dir, out_dir, plan_of
):
    sessions_df = read_price_table(spark, awkward_dir, out_dir, "SPY")
    news_days_df = distinct_news_days(read_dated_articles(spark, awkward_dir))
    results = {
        "article_market_change": plans.label_from_price_table(
            spark, awkward_dir, out_dir
        ),
        "lookback_sessions": lookback_trend(news_days_df, sessions_df, MarketWindow()),
        "forward_residuals": residuals(news_days_df, sessions_df, MarketWindow()),
    }
    for job, result_df in results.items():
        shuffled_columns = " ".join(
            re.findall(r"Exchange\nInput (.*)", plan := plan_of(result_df))
        )
        assert (
            "Bucketed: true" in plan
            and "Bucketed: false" not in plan
            and "session_bucket" not in shuffled_columns
        )
        assert_same_rows(result_df, run_job_sql(awkward_dir, job))


def test_price_table_is_rebuilt_only_when_prices_change(spark, tables, out_dir):
    def collect_market_changes(input_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            plans.label_from_price_table(spark, input_dir, f"{out_dir} 1%"),
            "market_change",
        )

    news = [(1, "X", utc("2024-01-08 12:00:00"))]
    ticker_days = [("X", 5), ("X", 8), ("SPY", 8)]
    old_dir, new_dir = (
        tables(
            news=news,
            prices=[
                make_price_bar(t, date(2024, 1, day), close) for t, day in ticker_days
            ],
        )
        for close in (1, 2)
    )
    assert collect_market_changes(old_dir) == [(4,)]
    mtimes = get_file_mtimes(f"{out_dir} 1%")
    assert (
        collect_market_changes(old_dir) == [(4,)]
        and mtimes
        and get_file_mtimes(f"{out_dir} 1%") == mtimes
    )
    assert collect_market_changes(new_dir) == [(8,)] and not spark.catalog.listTables(
        pattern="newsflow_*"
    )


@pytest.mark.parametrize("job", ["title_body_consistency"])
def test_vectors_are_not_broadcast_even_when_their_file_is_small(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(getattr(plans, job)(spark, tiny_dir))
    broadcast_columns = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert broadcast_columns and not re.search(
        r"\b(embedding|title|body)#", " ".join(broadcast_columns)
    )


def test_aqe_splits_skewed_ticker_day_partition(spark, no_broadcasts, plan_of):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
    sessions_df = spark.createDataFrame(
        [(t, day, 1.0) for t in ("0", "SPY") for day in days],
        ["ticker", "date", "close"],
    )
    articles_df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS ticker",
        "DATE '2024-01-10' AS news_date",
        "sha1(string(id)) AS body",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with session_settings(spark, skew_join_conf):
        labelled_df = with_market_change(articles_df, sessions_df, MarketWindow())
        assert labelled_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(labelled_df)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, no_broadcasts):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 997, 5)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "2 * id AS value")
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.enabled": False,
        },
    ):
        joined_df = (
            lookup_join(skewed_df, lookup_df, "key", "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .checkpoint()
        )
    assert_same_rows(joined_df.drop("task"), skewed_df.join(lookup_df, "key", "left"))
    assert max(collect_sorted_rows(joined_df.groupBy("task").count(), "count")) < (
        6000,
    )


def test_group_rows_per_task_are_roughly_bounded_by_block_size(spark, small_blocks):
    families = [0] * 2000 + [family for family in range(1, 100) for _ in range(family)]
    df = spark.createDataFrame(
        pd.DataFrame({"family": families, "news_id": range(len(families))})
    )
    schema = output_schema(df, [], "size bigint")

    def get_group_sizes(_, group_slices):
        return [
            {
                "size": [
                    group_slice.stop - group_slice.start for group_slice in group_slices
                ]
            }
        ]

    sizes = dispatch_by_group_size(
        df,
        Groups.of(df, ["family"]),
        lambda small_df, groups: map_small_groups(
            small_df, ["family"], get_group_sizes, schema, groups.rows
        ),
        lambda large_df, groups: groups.meet(
            large_df, groups.sizes, lambda block, _: {"size": [len(block)]}, schema
        ),
    )
    sizes = [size for (size,) in collect_sorted_rows(sizes)]
    assert sum(sizes) == len(families) and max(sizes) < 1.5 * 48


@pytest.mark.parametrize("job", ["model_leaderboard"])
def test_job_recovers_from_lost_shuffle_output(
    spark, small_blocks, no_broadcasts, awkward_dir, job
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss():
        # Drop shuffle output only three times, because Spark allows four attempts per stage.
        for _ in range(3):
            time.sleep(0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    result, _ = runtime.run_concurrently(
        spark,
        lambda: getattr(plans, job)(spark, awkward_dir).toArrow(),
        simulate_executor_loss,
    )
    assert_same_rows(result, run_job_sql(awkward_dir, job))


def test_lookup_side_is_broadcast_only_within_threshold(spark, no_broadcasts, plan_of):
    def get_join_plan(num_rows):
        return plan_of(
            spark.range(100).join(runtime.lookup_side(spark.range(num_rows)), "id")
        )

    assert "Broadcast" in get_join_plan(5) and "Broadcast" not in get_join_plan(6)


def test_default_output_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.output_folder(spark, None)


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
