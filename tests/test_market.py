"""Test the market change calculation against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest

from newsflow import plans
from newsflow.operators.cleaning import LengthCap, drop_incomplete, find_missing_values
from newsflow.operators.market import MarketWindow, market_band, market_sign
from newsflow.sources.csv import read_untyped_csv
from tests.support import make_price_bar, collect_sorted_rows, utc

SESSIONS = [date(2024, 1, day) for day in (2, 3, 4, 5, 8, 9, 10, 11, 12, 15)]
CLOSES = {
    "X": [10, 12, 14, 16, 20, 21, 22, 23, 24, 25],
    "Y": [1, 11, 21, 31, 30, 30, 30, 30, 30, 30],
    "SPY": [4, 4, 5, 5, 5, 5, 6, 6, 7, 8],
}
PRICES = [
    make_price_bar(ticker, day, close)
    for ticker, closes in CLOSES.items()
    for day, close in zip(SESSIONS, closes)
]


def article(news_id, ticker, day, title="title", body="body"):
    return news_id, ticker, utc(f"2024-01-{day:02} 23:30:00"), title, body


def test_market_change_and_sign(spark, tables):
    cases = {
        ("X", 8): (208, 0),  # residuals 10, 11, 10, 11 and 10; the 15th is excluded
        ("X", 6): (208, 0),  # a Saturday
        ("X", 9): (152.8, 0),  # the slope is per trading session, not per calendar day
        ("X", 3): (332, 0),  # a single lookback session gives slope 0
        ("X", 2): (None, None),  # empty lookback window
        ("X", 16): (None, None),  # empty forward window
        ("Y", 8): (-560, 1),
        ("x", 8): (None, None),  # ticker matching is case-sensitive
    }
    input_dir = tables(
        prices=PRICES * 2, news=[article(n, *case) for n, case in enumerate(cases)]
    )
    labelled = collect_sorted_rows(
        plans.label_news(spark, input_dir), "news_id", "market_change", "sign"
    )
    assert labelled == [
        pytest.approx((n, *expected)) for n, expected in enumerate(cases.values())
    ]


def test_windows_and_benchmark_are_configurable(spark, tables):
    window = MarketWindow(lookback_days=4, horizon_days=2, benchmark="Y")
    result_df = plans.article_market_change(
        spark, tables(prices=PRICES, news=[article(1, "X", 9)]), window=window
    )
    assert collect_sorted_rows(
        result_df, "n_lookback", "n_forward", "market_change"
    ) == [(2, 2, 1.5 * (21 + 22 - 4 * 60))]


@pytest.mark.parametrize(
    ("weighting", "expected"), [("flat", 208), ("ramp", 156 / 7), ("ramp_mean", 10.4)]
)
def test_weightings(spark, tables, weighting, expected):
    input_dir = tables(prices=PRICES, news=[article(1, "X", 8)])
    labelled_df = plans.article_market_change(
        spark, input_dir, window=MarketWindow(weighting=weighting)
    )
    assert labelled_df.first()["market_change"] == pytest.approx(expected)
    assert plans.ramp_weighted_change(spark, input_dir).first()[
        weighting
    ] == pytest.approx(expected)


def test_sign_and_band_boundary_values(spark):
    changes = [200.5, 200.0, 0.0, -0.0, -200.0, -200.5, None]
    df = spark.createDataFrame(
        [(change,) for change in [*changes, float("nan")]], "market_change double"
    )
    signs, bands = zip(*df.select(market_sign(), market_band()).collect())
    assert signs == (0, 0, 0, 0, 1, 1, None, None)
    assert bands[:7] == ("above", "within", "within", "within", "within", "below", None)


@pytest.mark.parametrize(
    "build", [lambda: MarketWindow(horizon_days=0), lambda: LengthCap(field="ticker")]
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError, match="must be"):
        build()


def test_every_article_is_kept_or_logged(spark, tables, out_dir):
    news = [
        article(1, "X", 8, title="a\U0001f600\u00e9 "),
        article(2, "X", 8, title=""),
        article(3, "X", 8, title="five!"),
        article(4, "X", 8, title=None),
        (5, "X", None, "too long, but incomplete", None),
    ]
    valid_df = plans.label_news(
        spark, tables(prices=PRICES, news=news), out_dir, cap=LengthCap(4, "title")
    )
    assert collect_sorted_rows(valid_df, "news_id", "title_length") == [(1, 4), (2, 0)]
    assert collect_sorted_rows(
        read_untyped_csv(spark, f"{out_dir}/long_text_log"), "news_id", "market_change"
    ) == [(3, 208)]
    missing = collect_sorted_rows(
        read_untyped_csv(spark, f"{out_dir}/null_log"), "news_id", "null_column"
    )
    assert missing == [(4, "title"), (5, "body"), (5, "time")]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame(
        [(1, 0.5, ""), (2, float("nan"), None)], "id int, score double, `a.b` string"
    )
    assert collect_sorted_rows(drop_incomplete(df, df.columns), "id") == [(1,)]
    assert collect_sorted_rows(
        find_missing_values(df, df.columns), "id", "null_column"
    ) == [(2, "a.b"), (2, "score")]


def test_backfill_overwrites_only_requested_date_range(spark, tables, out_dir):
    before = collect_sorted_rows(
        plans.market_change_backfill(spark, tables(prices=PRICES), out_dir)
    )
    doubled_prices_dir = tables(
        prices=[
            make_price_bar(ticker, day, 2 * close) for ticker, day, close, *_ in PRICES
        ]
    )
    after = collect_sorted_rows(
        plans.market_change_backfill(
            spark,
            doubled_prices_dir,
            out_dir,
            start="2024-01-08",
            end=date(2024, 1, 10),
        )
    )
    assert len(after) == len(before) == 3 * 13
    assert {new[1] for old, new in zip(before, after) if old != new} == {
        date(2024, 1, 8),
        date(2024, 1, 9),
    }

    after_empty_backfill = collect_sorted_rows(
        plans.market_change_backfill(
            spark, tables(), out_dir, start="2024-01-08", end="2024-01-10"
        )
    )
    assert after_empty_backfill == [
        row for row in before if row[1] not in (date(2024, 1, 8), date(2024, 1, 9))
    ]
