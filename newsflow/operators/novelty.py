"""Novelty: the embedding distance from each story to the nearest recent story for the same ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.functions.vectors import vector_digest
from newsflow.operators.block_search import LagRange, SearchConfig
from newsflow.operators.groups import Groups
from newsflow.operators.neighbours import find_neighbours_in_each
from newsflow.operators.ranking import running_minimum, running_total
from newsflow.runtime import materialize
from newsflow.session import get_block_rows


def compute_novelty(stories: DataFrame, lookback: int) -> DataFrame:
    """Compare each story with the same ticker's stories whose ``stamp`` is earlier by at most ``lookback``.

    ``stories`` has ``ticker``, ``id``, ``stamp`` and ``embedding``. Returns ``ticker``, ``id``, the number of
    those ``predecessors``, and the nearest one as ``neighbour`` and ``distance``; ties go to the smaller id.
    """
    search = SearchConfig(k=1, lag=LagRange(least=1, most=lookback))
    stories = stories.withColumn("story", vector_digest("embedding"))
    duplicate_groups = Groups.of(stories, ["ticker", "story"], "id")
    skew_threshold = get_block_rows(stories.sparkSession) // 4
    if duplicate_groups.largest <= skew_threshold:
        nearest = find_neighbours_in_each(stories, ["ticker"], search)
    else:
        # Handle heavily duplicated stories separately to avoid pairwise comparisons that all yield distance 0.
        skewed_groups = duplicate_groups.larger_than(skew_threshold)
        duplicates = materialize(
            _find_recent_duplicates(
                skewed_groups.attach(stories, skewed_groups.sizes, "semi"), lookback
            )
        )
        flagged_stories = stories.join(duplicates, ["ticker", "id"], "left").selectExpr(
            "*", "neighbour IS NULL AS seeks"
        )
        nearest = find_neighbours_in_each(
            flagged_stories, ["ticker"], search
        ).unionByName(duplicates, allowMissingColumns=True)
    return _count_predecessors(stories, lookback).join(
        nearest.drop("rank"), ["ticker", "id"], "left"
    )


def _count_predecessors(stories: DataFrame, lookback: int) -> DataFrame:
    """Count each story's predecessors in the look-back window using a running total of events.

    Each story emits +1 just after its stamp, -1 when it leaves the window, and 0 at its stamp to read the count.
    """
    events = stories.selectExpr(
        "ticker",
        "id",
        f"stack(3, stamp + 1, 1, stamp + {lookback + 1}, -1, stamp, 0) AS (moment, change)",
    )
    totals = running_total(
        events, ["ticker"], ["moment", expr("change = 0"), "id"], "change"
    )
    return totals.filter("change = 0").selectExpr(
        "ticker", "id", "running_total AS predecessors"
    )


def _find_recent_duplicates(stories: DataFrame, lookback: int) -> DataFrame:
    """Return the stories that have a duplicate among their predecessors, with the smallest such id as ``neighbour``.

    With periods of length ``lookback``, the predecessors span a prefix of the story's period and a suffix of the
    previous one. A forward running minimum over the prefix and a backward one over the suffix give the smallest id.
    """
    periods = stories.selectExpr(
        "ticker", "story", "id", "stamp", f"stamp - pmod(stamp, {lookback}) AS start"
    )
    # `turn` breaks ties on `moment`: duplicates with the same stamp are excluded, those at the window start included.
    events = periods.selectExpr(
        "ticker",
        "story",
        "id",
        f"""stack(4, 'forwards', start, stamp, 0, NULL,
                     'forwards', start, stamp, 1, id,
                     'backwards', start, -stamp, 0, id,
                     'backwards', start - {lookback}, {lookback} - stamp, 1, NULL)
            AS (direction, period, moment, turn, offer)""",
    )
    running_minima = running_minimum(
        events,
        ["ticker", "story", "direction", "period"],
        ["moment", "turn", "id"],
        "offer",
    )
    grouped_matches = running_minima.filter(
        "offer IS NULL AND running_minimum IS NOT NULL"
    ).groupBy("ticker", "id")
    return grouped_matches.agg(
        expr("min(running_minimum) AS neighbour"), expr("0D AS distance")
    )
