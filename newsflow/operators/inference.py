"""Apply classifiers and encoders to the text fields of articles."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from newsflow.functions.predictions import (
    mask_nested_values,
    prediction_from_parts,
    prediction_parts,
)
from newsflow.functions.text import TEXT_FIELDS, unpivot_text_fields
from newsflow.models import Classifier, Encoder


def model_suffix(name: str) -> str:
    """The ending that marks a model's columns, such as ``_local_fin_base_5d41402a`` for ``local/fin-base``.

    A name that is not a valid column name gets a short digest, so that similar names stay apart and a model's
    columns never depend on which other models share the table.
    """
    slug = re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
    return (
        f"_{slug}"
        if slug == name
        else f"_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def with_predictions(
    articles: DataFrame, classifier: Classifier, suffix: str = ""
) -> DataFrame:
    """Add ``prediction_title`` and ``prediction_body``, with ``suffix`` appended to each name."""
    for field in TEXT_FIELDS:
        articles = classifier.classify(articles, field, f"prediction_{field}{suffix}")
    return articles


def split_predictions(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Add a label and a score column for each of the two prediction columns, keeping the originals.

    Predictions may be structs or strings. Null or unparseable strings give the label ``error`` and score 1.
    """
    dtypes = dict(rows.dtypes)
    source_columns = {field: f"prediction_{field}{suffix}" for field in TEXT_FIELDS}
    parsed_columns = {
        field: f"parsed_{field}"
        for field in TEXT_FIELDS
        if dtypes[source_columns[field]] == "string"
    }
    if parsed_columns:
        rows = rows.withColumns(
            {
                name: mask_nested_values(source_columns[field])
                for field, name in parsed_columns.items()
            }
        )
        for step in (prediction_parts, prediction_from_parts):
            rows = rows.withColumns(
                {name: step(name) for name in parsed_columns.values()}
            )
    select_exprs = [
        f"{source}.{part} AS {part}_{field}{suffix}"
        for field, source in (source_columns | parsed_columns).items()
        for part in ("label", "score")
    ]
    return rows.selectExpr(*(f"`{name}`" for name in dtypes), *select_exprs)


def classify_articles(
    articles: DataFrame, classifier: Classifier, suffix: str = ""
) -> DataFrame:
    """Add ``label_title``, ``score_title``, ``label_body`` and ``score_body``, with ``suffix`` appended to each name."""
    predicted = split_predictions(
        with_predictions(articles, classifier, suffix), suffix
    )
    return predicted.drop(*(f"prediction_{field}{suffix}" for field in TEXT_FIELDS))


def classify_with_all(
    articles: DataFrame, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Add every classifier's labels and scores, in columns ending with its :func:`model_suffix`."""
    for classifier in classifiers:
        articles = classify_articles(
            articles, classifier, model_suffix(classifier.name)
        )
    return articles


def unpivot_models(
    wide_df: DataFrame,
    suffixes: Mapping[str, str],
    keep_columns: Sequence[str] = ("news_id",),
) -> DataFrame:
    """Unpivot each model's columns, identified by suffix, into ``model``, ``field``, ``label`` and ``score``."""
    prediction_structs = [
        struct(
            lit(name).alias("model"),
            lit(field).alias("field"),
            col(f"label_{field}{suffix}").alias("label"),
            col(f"score_{field}{suffix}").alias("score"),
        )
        for name, suffix in suffixes.items()
        for field in TEXT_FIELDS
    ]
    return wide_df.select(*keep_columns, inline(array(prediction_structs)))


def field_texts(
    articles: DataFrame, keep_columns: Sequence[str] = ("news_id",)
) -> DataFrame:
    """Return one row per non-null text field, with ``keep_columns``, ``field`` and ``text``."""
    return articles.select(*keep_columns, unpivot_text_fields(text="{field}")).filter(
        "text IS NOT NULL"
    )


def embed_articles(
    articles: DataFrame, encoder: Encoder, keep_columns: Sequence[str] = ("news_id",)
) -> DataFrame:
    """Return one row per non-null text field, with ``keep_columns``, ``field``, ``n_tokens`` and ``embedding``."""
    return encoder.embed(field_texts(articles, keep_columns), "text").drop("text")
