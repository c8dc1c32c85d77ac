"""Test ranking operators across many range partitions, with a third of the values tied."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from newsflow.operators import ranking
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def values() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    value = np.where(rng.random(500) < 1 / 3, 0, rng.integers(-30, 30, 500)) / 4
    family = np.where(
        np.arange(500) == 0, "alone", rng.choice(["hot", "hot", "hot", "a", "b"], 500)
    )
    noisy = value + rng.integers(9, size=500)
    return pd.DataFrame(
        {
            "news_id": rng.permutation(500),
            "family": family,
            "value": value,
            "noisy": noisy,
        }
    )


def test_row_numbers_and_running_aggregates(spark, values):
    df = spark.createDataFrame(values)
    order_by = ["value", "news_id"]
    values = values.sort_values(order_by)
    groups = values.groupby("family")["noisy"]
    row_numbers = collect_sorted_rows(
        ranking.with_row_number(df, ["family"], order_by),
        "news_id",
        "position",
        "group_size",
    )
    assert row_numbers == sorted(
        zip(values["news_id"], groups.cumcount() + 1, groups.transform("size"))
    )
    totals = collect_sorted_rows(
        ranking.running_total(df, ["family"], order_by, "noisy"),
        "news_id",
        "running_total",
    )
    assert totals == sorted(zip(values["news_id"], groups.cumsum()))
    minima = collect_sorted_rows(
        ranking.running_minimum(df, ["family"], order_by, "noisy"),
        "news_id",
        "running_minimum",
    )
    assert minima == sorted(zip(values["news_id"], groups.cummin()))


def test_medians(spark, values):
    medians_df = ranking.exact_medians(
        spark.createDataFrame(values), ["family"], "value"
    )
    assert (
        dict(collect_sorted_rows(medians_df))
        == values.groupby("family")["value"].median().to_dict()
    )


@pytest.mark.parametrize("size", [1, 37, 200])
def test_systematic_sample(spark, values, size):
    expected = []
    for _, group in values.sort_values(["value", "news_id"]).groupby("family"):
        sample_size = min(size, len(group))
        expected += [
            (
                group["news_id"].iloc[j * len(group) // sample_size],
                len(group) / sample_size,
            )
            for j in range(sample_size)
        ]
    sample_df = ranking.systematic_sample(
        spark.createDataFrame(values), ["family"], ["value", "news_id"], size
    )
    assert collect_sorted_rows(sample_df, "news_id", "weight") == sorted(expected)


def test_roc_auc_matches_pairwise_concordance(spark, values):
    auc_by_family = dict(
        collect_sorted_rows(
            ranking.roc_auc_by_group(
                spark.createDataFrame(values), ["family"], "value", "noisy > 4"
            )
        )
    )
    assert auc_by_family.pop("alone") is None
    for family, auc in auc_by_family.items():
        group = values[values["family"] == family]
        scores = group["value"].to_numpy()
        is_positive = group["noisy"] > 4
        margins = np.subtract.outer(scores[is_positive], scores[~is_positive])
        assert auc == pytest.approx((np.sign(margins).mean() + 1) / 2)


def test_rank_correlation(spark, values):
    expected = np.corrcoef(values["value"].rank(), values["noisy"].rank())[0, 1]
    correlation_df = ranking.rank_correlation(
        spark.createDataFrame(values), "value", "noisy"
    )
    assert correlation_df.first()["spearman"] == pytest.approx(expected)
