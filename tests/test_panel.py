"""Compare fixed-effects estimates with least squares using ticker and day dummy variables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from newsflow import plans
from newsflow.operators.panel import fit_two_way_fixed_effects
from tests.support import collect_sorted_rows, run_sql, run_job_sql


def fit_dummy_variable_regression(rows: pd.DataFrame) -> tuple:
    dummies = pd.get_dummies(rows[["ticker", "news_date"]].astype(str)).to_numpy(float)
    values = rows[["polarity", "market_change"]].to_numpy(float)
    x, y = (values - dummies @ np.linalg.lstsq(dummies, values)[0]).T
    counts = (len(rows), rows["ticker"].nunique(), rows["news_date"].nunique())
    if x @ x < 1e-6:
        return (*counts, None, None)
    slope = x @ y / (x @ x)
    cluster_scores = (
        pd.Series(x * (y - slope * x)).groupby(rows["ticker"].to_numpy()).sum()
    )
    return (
        *counts,
        slope,
        np.linalg.norm(cluster_scores) / (x @ x) if counts[1] > 1 else None,
    )


def test_skewed_disconnected_and_degenerate_panels(spark, any_blocks):
    rng = np.random.default_rng(0)
    tickers = rng.integers(1, 120, 900) * (rng.random(900) < 0.66)
    days = rng.integers(30, size=900)
    polarity = rng.integers(-1, 2, 900)
    panel = pd.DataFrame(
        {"ticker": tickers.astype(str), "day": days, "polarity": polarity}
    )
    panel["market_change"] = (
        3 * polarity + 1000 * tickers + 50 * np.sin(days) + rng.normal(size=900)
    )
    panels = {
        "apart": panel.assign(day=days + 100 * (tickers % 3)),
        "explained": panel.assign(polarity=tickers % 2 - days % 2),
        "hot": panel,
        "lone": panel[tickers == 0],
        "single": panel[:1],
    }
    rows = pd.concat(panels, names=["name"]).reset_index("name")
    rows["news_date"] = [date(1969, 12, 20) + timedelta(day) for day in rows["day"]]
    actual = collect_sorted_rows(
        fit_two_way_fixed_effects(
            spark.createDataFrame(rows), ["name"], "polarity", "market_change"
        )
    )
    assert actual == [
        pytest.approx((name, *fit_dummy_variable_regression(group)))
        for name, group in rows.groupby("name")
    ]
    assert actual[2][4] == pytest.approx(3, abs=3 * actual[2][5])


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_sentiment_panel_regression_matches_reference_per_model(spark, request, folder):
    folder = request.getfixturevalue(folder)
    labelled = (
        run_job_sql(folder, "label_news").to_pandas().dropna(subset="market_change")
    )
    rows = run_job_sql(folder, "split_saved_predictions").to_pandas().merge(labelled)
    rows["news_date"], expected = rows["time"].dt.date, []
    for field in ("body", "title"):
        rows_with_polarity = rows.assign(label=rows[f"label_{field}"]).merge(
            run_sql(folder, "FROM model_labels").to_pandas()
        )
        expected += [
            (model, field, *fit_dummy_variable_regression(group))
            for model, group in rows_with_polarity.groupby("model")
        ]
    assert collect_sorted_rows(plans.sentiment_panel_regression(spark, folder)) == list(
        map(pytest.approx, sorted(expected))
    )
