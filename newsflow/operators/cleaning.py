"""Data quality filters for articles, and reporting on rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from newsflow.functions.text import TEXT_FIELDS
from newsflow.functions.times import dataset_name
from newsflow.operators.joins import lookup_join

REQUIRED_FIELDS = ("time", "title", "body")


@dataclass(frozen=True)
class LengthCap:
    """The maximum length, in code points, of an article's ``field``. Text is never truncated."""

    max_length: int = 1000
    field: str = "body"

    def __post_init__(self) -> None:
        if self.field not in TEXT_FIELDS:
            raise ValueError(
                f"The capped field must be one of {TEXT_FIELDS}, not {self.field!r}."
            )

    @property
    def exceeded(self) -> str:
        """The SQL predicate for rows that exceed the length cap."""
        return f"length({self.field}) > {self.max_length:d}"


def drop_incomplete(
    rows: DataFrame, required_cols: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``required_cols``. Empty strings do not count as missing."""
    return rows.filter(
        f"NOT ({' OR '.join(_missing_value_predicates(rows, required_cols).values())})"
    )


def find_missing_values(
    rows: DataFrame, required_cols: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return rows dropped by :func:`drop_incomplete`, once per missing value, with its column in ``null_column``."""
    predicates = _missing_value_predicates(rows, required_cols)
    null_column_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    incomplete = rows.filter(" OR ".join(predicates.values()))
    return incomplete.selectExpr(
        "*", f"explode(array_compact(array({null_column_exprs}))) AS null_column"
    )


def filter_within_cap(articles: DataFrame, cap: LengthCap) -> DataFrame:
    """Return the articles within the length cap."""
    return articles.filter(f"NOT {cap.exceeded}")


def filter_over_cap(articles: DataFrame, cap: LengthCap) -> DataFrame:
    """Return the articles that exceed the length cap."""
    return articles.filter(cap.exceeded)


def route(cap: LengthCap) -> Column:
    """Return a column with each article's cleaning outcome: ``missing``, ``long`` or ``kept``."""
    is_missing = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    return expr(
        f"CASE WHEN {is_missing} THEN 'missing' WHEN {cap.exceeded} THEN 'long' ELSE 'kept' END"
    )


def with_lengths(articles: DataFrame) -> DataFrame:
    """Add ``body_length`` and ``title_length``, in code points."""
    return articles.selectExpr(
        "*", "length(body) AS body_length", "length(title) AS title_length"
    )


def with_dataset_name(articles: DataFrame, dataset_names: DataFrame) -> DataFrame:
    """Add each ticker's ``dataset_name`` from :func:`build_dataset_names`."""
    return lookup_join(articles, dataset_names, "ticker", "news_id").select(
        *articles.columns, "dataset_name"
    )


def build_dataset_names(articles: DataFrame) -> DataFrame:
    """Return each ``ticker`` with its article ``count`` and a ``dataset_name`` that encodes their time range."""
    name_col = dataset_name("min(time)", "max(time)").alias("dataset_name")
    return articles.groupBy("ticker").agg(name_col, expr("count(*) AS count"))


def _missing_value_predicates(
    rows: DataFrame, required_cols: Sequence[str]
) -> dict[str, str]:
    float_cols = {name for name, dtype in rows.dtypes if dtype in ("float", "double")}
    return {
        name: (
            f"(`{name}` IS NULL OR isnan(`{name}`))"
            if name in float_cols
            else f"`{name}` IS NULL"
        )
        for name in required_cols
    }
