"""Panel regression with ticker and day fixed effects, and standard errors clustered by ticker.

The number of tickers is unbounded, but days are limited by the calendar. Ticker effects are therefore removed by
demeaning within each ticker, leaving a small linear system for the day effects. It is solved exactly after one pass;
a second pass computes each ticker's residual sums. Articles are read by a single aggregation with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from newsflow.arrays import to_matrix
from newsflow.operators.groups import (
    Columns,
    Groups,
    build_output_columns,
    output_schema,
)
from newsflow.runtime import materialize

# Below this residual variation, the regressor is treated as collinear with the fixed effects and the slope is null.
_MIN_VARIATION = 1e-6
_TICKERS_PER_PRODUCT = 512


def fit_two_way_fixed_effects(
    rows: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Estimate the ``slope`` of ``y`` on ``x`` and its ``std_error`` for each group of ``keys``.

    ``rows`` has the ``keys``, ``ticker``, ``news_date``, ``x`` and ``y``. Also counts the ``articles``, ``tickers``
    and ``days``. Both estimates are null if the fixed effects absorb ``x``, and the standard error is null with a
    single ticker. The ticker-day graph need not be connected.
    """
    within_cell_sums = (
        f"count(*) * var_pop({x}) AS xx",
        f"count(*) * covar_pop({x}, {y}) AS xy",
    )
    cells = rows.groupBy(*keys, "ticker", expr("unix_date(news_date) AS day")).agg(
        *map(
            expr,
            (
                "count(*) AS articles",
                f"array(avg({x}), avg({y})) AS means",
                *within_cell_sums,
            ),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("articles", "xx", "xy"))
    cell_list = expr("collect_list(struct(day, articles, means)) AS cells")
    tickers = materialize(cells.groupBy(*keys, "ticker").agg(cell_list, *totals))

    groups = Groups.of(tickers, keys, "ticker")
    day_effects = materialize(
        groups.aggregate(
            tickers,
            _DayNormalEquations.of,
            "days array<int>, effects array<array<double>>",
        )
    )
    schema = output_schema(tickers, [*keys, "articles", "xx", "xy"], "days bigint")
    residual_sums = materialize(
        groups.map(tickers, day_effects, _residual_sums, schema)
    )
    slopes = residual_sums.groupBy(*keys).agg(
        expr(f"if(sum(xx) >= {_MIN_VARIATION}, sum(xy) / sum(xx), NULL) AS slope")
    )
    return (
        groups.attach(residual_sums, slopes)
        .groupBy(*keys)
        .agg(
            expr("sum(articles) AS articles"),
            expr("count(*) AS tickers"),
            expr("max(days) AS days"),
            expr("max(slope) AS slope"),
            expr(
                "if(count(*) > 1, try_divide(sqrt(sum(pow(xy - slope * xx, 2))), sum(xx)), NULL) AS std_error"
            ),
        )
    )


class _PanelCells(NamedTuple):
    """Ticker-day cells for a block of tickers, with their article counts and means of x and y."""

    ticker: np.ndarray
    day: np.ndarray
    articles: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _PanelCells:
        cell_lists = block["cells"].combine_chunks()
        day, articles, means = cell_lists.flatten().flatten()
        return cls(
            pc.list_parent_indices(cell_lists).to_numpy(),
            day.to_numpy(),
            articles.to_numpy(),
            to_matrix(means),
        )

    def summed(self, values: np.ndarray, group_indices: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(group_indices, self.articles * column) for column in values.T],
            axis=1,
        )

    def less_ticker_means(self, values: np.ndarray) -> np.ndarray:
        means = (
            self.summed(values, self.ticker)
            / np.bincount(self.ticker, self.articles)[:, None]
        )
        return values - means[self.ticker]


class _DayNormalEquations(NamedTuple):
    """Normal equations for the day effects of x and y, after eliminating the ticker effects."""

    days: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, _: None) -> _DayNormalEquations:
        cells = _PanelCells.of(block)
        days, day_indices = np.unique(cells.day, return_inverse=True)
        lhs = np.diag(np.bincount(day_indices, cells.articles))
        scaled_counts = (
            cells.articles
            / np.sqrt(np.bincount(cells.ticker, cells.articles))[cells.ticker]
        )
        for batch_start in range(0, len(block), _TICKERS_PER_PRODUCT):
            batch_slice = slice(
                *np.searchsorted(
                    cells.ticker, [batch_start, batch_start + _TICKERS_PER_PRODUCT]
                )
            )
            ticker_day_matrix = np.zeros((_TICKERS_PER_PRODUCT, len(days)))
            ticker_day_matrix[
                cells.ticker[batch_slice] - batch_start, day_indices[batch_slice]
            ] = scaled_counts[batch_slice]
            lhs -= ticker_day_matrix.T @ ticker_day_matrix
        return cls(
            days, lhs, cells.summed(cells.less_ticker_means(cells.means), day_indices)
        )

    def merge(self, other: _DayNormalEquations) -> _DayNormalEquations:
        days = np.union1d(self.days, other.days)
        merged = _DayNormalEquations(
            days, np.zeros((len(days), len(days))), np.zeros((len(days), 2))
        )
        for equations in (self, other):
            day_indices = np.searchsorted(days, equations.days)
            merged.left[np.ix_(day_indices, day_indices)] += equations.left
            merged.right[day_indices] += equations.right
        return merged

    def result(self) -> Columns:
        # Effects are identified only up to a constant per connected set of days; any choice gives the same residuals.
        return {
            "days": self.days,
            "effects": np.linalg.lstsq(self.left, self.right, rcond=1e-12)[0].tolist(),
        }


def _residual_sums(block: pa.Table, model: pa.Table) -> Columns:
    cells = _PanelCells.of(block)
    days = model["days"][0].values.to_numpy()
    day_effects = to_matrix(model["effects"][0].values)[
        np.searchsorted(days, cells.day)
    ]
    residuals = cells.less_ticker_means(cells.means - day_effects)
    xx, xy = cells.summed(residuals * residuals[:, :1], cells.ticker).T
    within_cell_sums = {name: block[name].to_numpy() for name in ("xx", "xy")}
    return build_output_columns(
        block,
        xx=within_cell_sums["xx"] + xx,
        xy=within_cell_sums["xy"] + xy,
        days=np.full(len(block), len(days)),
    )
