"""The first enrichment stage: clean articles and label them with subsequent market changes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from newsflow.operators.cleaning import (
    LengthCap,
    drop_incomplete,
    find_missing_values,
    filter_over_cap,
    with_lengths,
    filter_within_cap,
)
from newsflow.operators.market import join_day_lookup


class LabellingResult(NamedTuple):
    """Valid and rejected articles. Each is in exactly one DataFrame; ``missing`` has one row per missing field."""

    kept: DataFrame
    too_long: DataFrame
    missing: DataFrame


def label_articles(
    articles: DataFrame, market_changes: DataFrame, cap: LengthCap
) -> LabellingResult:
    """Separate out invalid articles. Add both text lengths to complete ones and join ``market_changes`` by day.

    ``market_changes`` comes from :func:`~newsflow.operators.market.build_day_lookup`. Prefer building it from the
    articles before cleaning, which avoids reading the text columns.
    """
    labelled = with_lengths(join_day_lookup(drop_incomplete(articles), market_changes))
    return LabellingResult(
        filter_within_cap(labelled, cap),
        filter_over_cap(labelled, cap),
        find_missing_values(articles),
    )
