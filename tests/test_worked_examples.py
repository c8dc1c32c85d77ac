"""Small test cases with hand-calculated expected results, independent of both the jobs and their reference SQL."""

from __future__ import annotations

from datetime import date
from math import log, sqrt

import pytest

from newsflow import plans
from tests.support import make_price_bar, collect_sorted_rows, utc

LARGE, OTHER = "ext/fin-large", "ext/Other"


def day(number: int) -> date:
    return date(2024, 1, number)


def closes(ticker: str, close_by_day: dict[int, float]) -> list[tuple]:
    return [
        make_price_bar(ticker, day(number), close)
        for number, close in close_by_day.items()
    ]


def article(
    news_id: int, number: int, ticker: str = "X", title: str = "t", hour: int = 12
) -> tuple:
    return news_id, ticker, utc(f"{day(number)} {hour:02d}:00:00"), title, "b"


def make_prediction(
    news_id: int,
    label: str,
    score: float = 1.0,
    model: str = LARGE,
    title: str | None = None,
) -> tuple:
    return (
        news_id,
        model,
        title and repr({"label": title, "score": 1}),
        repr({"label": label, "score": score}),
    )


def assert_rows(df, *expected: tuple) -> None:
    assert collect_sorted_rows(df) == [
        tuple(pytest.approx(x) if type(x) is float else x for x in row)
        for row in expected
    ]


# X rises by 2 per session until the 4th. On the 8th and 10th its residuals are 30 - 2 * 10 and 10 - 2 * 20.
TRENDING_PRICES = [
    *closes("X", {2: 10, 3: 12, 4: 14, 8: 30, 9: 99, 10: 10}),
    *closes("SPY", {8: 10, 10: 20, 11: 5}) * 2,
]
# X's returns from the 2nd to the 5th are +10%, -10%, +20% and 0, while the benchmark is flat.
VOLATILE_PRICES = [
    *closes("X", {1: 100, 2: 110, 3: 99, 4: 118.8, 5: 118.8}),
    *closes("SPY", dict.fromkeys(range(1, 6), 50)),
]


def test_trend_slopes_lookback_sessions_and_forward_residuals(spark, tables):
    data_dir = tables(
        news=[article(1, 8), article(2, 8), article(3, 3, "Y")], prices=TRENDING_PRICES
    )
    no_prices_row = ("Y", day(3), 0, None, None, None, None)
    assert_rows(
        plans.trend_slopes(spark, data_dir),
        ("X", day(8), 3, day(2), day(4), 2.0, 10.0),
        no_prices_row,
    )
    expected_lookback = [
        ("X", day(8), day(2 + step), step, 10.0 + 2 * step, 10.0 + 2 * step)
        for step in range(3)
    ]
    assert_rows(plans.lookback_sessions(spark, data_dir), *expected_lookback)
    expected_residuals = ("X", day(8), day(8), 1, 30.0, 10.0, 10.0), (
        "X",
        day(8),
        day(10),
        2,
        10.0,
        20.0,
        -30.0,
    )
    assert_rows(plans.forward_residuals(spark, data_dir), *expected_residuals)


def test_shorter_horizon_flips_market_change_sign(spark, tables):
    sweep_df = plans.window_sweep(
        spark,
        tables(
            news=[article(1, 8), article(2, 8), article(3, 2)], prices=TRENDING_PRICES
        ),
    )
    metrics_by_horizon = [
        (1, 2, 0, 10.0, 2),
        (3, 2, 2, 40.0, 0),
        (7, 2, 2, 80.0, 0),
        (10, 2, 2, 110.0, 0),
    ]
    assert_rows(
        sweep_df,
        *(
            (lookback, *metrics)
            for lookback in (10, 30, 60)
            for metrics in metrics_by_horizon
        ),
    )


def test_top_market_moves_use_earliest_headline_per_day(spark, tables):
    news = [
        article(5, 8, title="late"),
        article(7, 8, title="tied", hour=9),
        article(6, 8, title="first", hour=9),
    ]
    moves_df = plans.top_market_moves(
        spark,
        tables(news=[*news, article(1, 3), article(2, 4)], prices=TRENDING_PRICES),
    )
    expected_declines = ("X", 1, 1, day(4), -80.0, 1, 2, "t"), (
        "X",
        1,
        2,
        day(8),
        -80.0,
        3,
        6,
        "first",
    )
    assert_rows(moves_df, ("X", 0, 1, day(3), 120.0, 1, 1, "t"), *expected_declines)


def test_news_volume_counts_days_without_articles_as_zero(spark, tables):
    data_dir = tables(
        news=[*(article(n, 3) for n in range(3)), article(3, 8)], prices=TRENDING_PRICES
    )
    spike_row = ("X", day(3), 3, 0.0, 0.0, None, 120.0)
    later_row = ("X", day(8), 1, 0.1, sqrt(0.3), 0.9 / sqrt(0.3), -80.0)
    assert_rows(plans.abnormal_news_volume(spark, data_dir), spike_row, later_row)


def test_word_is_counted_once_per_headline(spark, tables):
    news = [
        *(article(n, 8, title="Slump, SLUMP") for n in range(4)),
        article(4, 3, title="no slump"),
        article(5, 3),
    ]
    word_stats_df = plans.title_word_market_link(
        spark, tables(news=news, prices=TRENDING_PRICES)
    )
    assert_rows(
        word_stats_df, ("slump", 4, 1, 1, -40.0, log(4.5 / 0.5) - log(1.5 / 1.5))
    )


def test_abnormal_return_is_market_model_residual(spark, tables):
    # Benchmark returns are +10%, -10%, 0 and +10%. The stock returns twice that plus 1%, except for 25% on the last day.
    prices = closes("SPY", {1: 100, 2: 110, 3: 99, 4: 99, 8: 108.9})
    prices += closes("X", {1: 100, 2: 121, 3: 98.01, 4: 98.9901, 8: 98.9901 * 1.25})
    returns_df = plans.beta_abnormal_return(
        spark, tables(news=[article(1, 4), article(2, 8)], prices=prices)
    )
    assert_rows(
        returns_df,
        ("X", day(4), 2, None, None, None),
        ("X", day(8), 3, 0.01, 2.0, 0.04),
    )


def test_price_gaps_are_counted_in_benchmark_sessions(spark, tables):
    prices = closes("SPY", dict.fromkeys([1, 2, 4, 5, 8, 9, 10, 11, 12], 1)) + closes(
        "X", {2: 1, 6: 1, 9: 1, 11: 1}
    )
    audit_df = plans.price_gap_audit(
        spark, tables(news=[article(1, 1, "Y")], prices=prices)
    )
    assert_rows(
        audit_df, ("X", 4, day(2), day(11), 4, 3, 1), ("Y", 0, None, None, 0, 0, 0)
    )


def test_rolling_weekly_sentiment_weights_articles_equally(spark, tables):
    news = [article(1, 1), article(2, 1), article(3, 7), article(4, 8), article(5, 8)]
    predictions = [
        make_prediction(1, "positive", 0.9),
        make_prediction(2, "negative", 0.3),
        make_prediction(3, "neutral"),
        make_prediction(4, "negative"),
        make_prediction(5, "?"),
    ]
    assert_rows(
        plans.daily_sentiment_index(
            spark, tables(news=news, saved_predictions=predictions * 2)
        ),
        (LARGE, "X", day(1), 2, 1, 1, 0.3, 2, 0.3),
        (LARGE, "X", day(7), 1, 0, 0, 0.0, 3, 0.2),
        (LARGE, "X", day(8), 1, 0, 1, -1.0, 2, -0.5),
    )


def test_event_study_excess_returns_and_lagged_correlations(spark, tables):
    predictions = [make_prediction(1, "positive", 0.5), make_prediction(2, "positive")]
    data_dir = tables(
        news=[article(1, 2), article(2, 3)],
        saved_predictions=predictions,
        prices=VOLATILE_PRICES,
    )
    expected_means = [
        (-1, 1, 0.1, 0.1),
        (0, 2, 0.0, 0.1),
        (1, 2, 0.05, 0.15),
        (2, 2, 0.1, 0.25),
        (3, 1, 0.0, 0.25),
    ]
    assert_rows(
        plans.sentiment_event_study(spark, data_dir),
        *((1, *row) for row in expected_means),
    )
    expected_correlations = [
        (-1, 1, None),
        (0, 2, -1.0),
        (1, 2, 1.0),
        (2, 2, -1.0),
        (3, 1, None),
    ]
    assert_rows(
        plans.sentiment_return_lags(spark, data_dir),
        *((LARGE, *row) for row in expected_correlations),
    )


def test_backtest_trades_only_on_previous_day_news(spark, tables):
    news = [
        article(1, 1),
        article(2, 2),
        article(3, 2, "GONE"),
        article(4, 3),
        article(5, 3),
        article(6, 4),
    ]
    predictions = [
        make_prediction(n, "negative" if n in (2, 4) else "positive")
        for n in range(1, 7)
    ]
    data_dir = tables(
        news=news,
        saved_predictions=predictions,
        prices=VOLATILE_PRICES + closes("GONE", {3: 5}),
    )
    assert_rows(
        plans.sentiment_backtest(spark, data_dir),
        (LARGE, day(2), 1, 0, -0.1, 0.0, 0.9, 0.1),
        (LARGE, day(3), 1, 1, -0.1, 0.0, 0.81, 0.19),
        (LARGE, day(4), 0, 0, 0.0, 0.0, 0.81, 0.19),
    )


def test_calibration_accumulates_in_descending_confidence_order(spark, tables):
    predictions = [
        make_prediction(1, "negative"),
        make_prediction(2, "positive", 0.9),
        make_prediction(3, "negative", 0.55),
        make_prediction(4, "neutral"),
    ]
    data_dir = tables(
        news=[article(n, 8) for n in range(1, 5)],
        saved_predictions=predictions,
        prices=TRENDING_PRICES,
    )
    expected_bins = (LARGE, "body", 5, 1, 0.55, 1.0, 1.0, 2 / 3), (
        LARGE,
        "body",
        9,
        2,
        0.95,
        0.5,
        2 / 3,
        0.5,
    )
    assert_rows(plans.confidence_calibration(spark, data_dir), *expected_bins)


def test_kappa_corrects_for_chance_agreement(spark, tables):
    label_pairs = [
        ("positive", "positive"),
        ("positive", "negative"),
        ("negative", "negative"),
        ("neutral", "negative"),
    ]
    predictions = [
        make_prediction(n, label, model=model)
        for n, pair in enumerate(label_pairs)
        for label, model in zip(pair, (OTHER, LARGE))
    ]
    agreement_df = plans.model_agreement(
        spark, tables(saved_predictions=[*predictions, make_prediction(9, "positive")])
    )
    assert_rows(agreement_df, ("body", OTHER, LARGE, 4, 0.5, 1, (8 - 5) / (16 - 5)))


def test_title_body_consistency_compares_embeddings_and_sentiment(spark, tables):
    vectors = {
        (1, "title"): [3, 4],
        (1, "body"): [4, 3],
        (2, "title"): [0, 0],
        (2, "body"): [1, 0],
    }
    vectors[3, "body"] = [1, 0]
    data_dir = tables(
        saved_embeddings=[
            (news_id, "X", field, vector)
            for (news_id, field), vector in vectors.items()
        ],
        saved_predictions=[
            make_prediction(1, "negative", title="positive"),
            make_prediction(2, "neutral"),
        ],
    )
    assert_rows(
        plans.title_body_consistency(spark, data_dir),
        (1, 24 / 25, 1, -1, True),
        (2, None, None, 0, None),
    )


def test_run_settings_audit_reports_all_validation_errors(spark, tables):
    runs = [
        (1, "X", 7, 9, "title_Length", 384, 1, "local/fin-base"),
        (2, "X", 0, 9, "body_length", 385, 1, LARGE),
    ]
    expected_errors = "period is not positive; length_col is unknown; nb_comp is out of range; model_name is unknown"
    audit_df = plans.run_settings_audit(spark, tables(run_settings=runs))
    assert collect_sorted_rows(audit_df, "run_id", "problems") == [
        (1, None),
        (2, expected_errors),
    ]
