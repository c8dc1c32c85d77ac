"""Tests for column functions on hand-picked values. The malformed documents and cells are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from newsflow.functions import text, times, vectors
from newsflow.operators.inference import split_predictions
from tests.support import utc


def evaluate(spark, values, data_type, *columns) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.select(*columns).toArrow().column(0).to_pylist()


def test_parse_time_accepts_only_iso_formats(spark):
    valid = {
        "2025-02-07": "2025-02-07 00:00:00",
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        "2025-02-07T10:11:12.5Z": "2025-02-07 10:11:12.500000",
        "2025-02-07 01:00:00.000001+05:30": "2025-02-06 19:30:00.000001",
        "2024-02-29T23:59:59-05:00": "2024-03-01 04:59:59",
    }
    invalid = [
        *(
            None,
            "",
            "now",
            "2025",
            "2025-2-7",
            "2025-02-30",
            "0000-01-01",
            " 2025-02-07",
            "2025-02-07\n",
        ),
        *(
            "2025-02-07Z",
            "2025-02-07T10:11",
            "2025-02-07T24:00:00",
            "2025-02-07T23:59:60",
            "2025-02-07t10:11:12",
        ),
        *(
            "2025-02-07T10:11:12.",
            "2025-02-07T10:11:12.1234567",
            "2025-02-07T10:11:12+0530",
        ),
        *("2025-02-07T10:11:12+05:75", "\uff12025-02-07"),
    ]
    parsed = evaluate(spark, [*valid, *invalid], "string", times.parse_time("x"))
    assert parsed == [*map(utc, valid.values()), *[None] * len(invalid)]


def test_dates_and_formatted_timestamps_use_utc(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.999999"),
        utc("2025-03-09 02:30:59"),
        utc("2025-01-01 00:00:00"),
        None,
    ]
    expected_dates = [date(1969, 12, 31), date(2025, 3, 9), date(2025, 1, 1), None]
    expected_strings = [
        "1969-12-31-23-59",
        "2025-03-09-02-30",
        "2025-01-01-00-00",
        None,
    ]
    assert (
        evaluate(spark, timestamps, "timestamp", times.utc_date("x")) == expected_dates
    )
    assert (
        evaluate(spark, timestamps, "timestamp", times.format_utc_minute("x"))
        == expected_strings
    )


def test_market_close_cutoff_respects_daylight_saving(spark):
    cases = {
        "2024-11-01 19:59:59.999999": date(2024, 11, 1),
        "2024-11-01 20:00:00": date(2024, 11, 2),
        "2024-11-02 20:00:00": date(2024, 11, 3),
        "2024-11-04 20:59:59": date(2024, 11, 4),
        "2024-11-04 21:00:00": date(2024, 11, 5),
        "2024-11-05 03:00:00": date(2024, 11, 5),
    }
    column = times.to_exchange_date("x", "America/New_York", 16)
    assert evaluate(spark, map(utc, cases), "timestamp", column) == list(cases.values())


def test_tokens_are_lowercase_ascii_alphanumeric(spark):
    cases = {
        "Q3: up 4.5%_OK": ["q3", "up", "4", "5", "ok"],
        "\u212aelvin \u0130s na\u00efve": ["elvin", "s", "na", "ve"],
    }
    assert evaluate(spark, [*cases, "", None], "string", text.tokens("x")) == [
        *cases.values(),
        [],
        None,
    ]


def test_pooling_ignores_padding_and_keeps_zero_vectors(spark):
    rows = [
        ([[2.0, 2.0], [4.0, 6.0], [9.0, 9.0]], [1, 1, 0]),
        ([[2.0, 2.0]], [0]),
        ([], []),
    ]
    pooled_df = (
        spark.createDataFrame(rows, "states array<array<float>>, mask array<int>")
        .select(vectors.mean_pool("states", "mask", 2).alias("mean"))
        .withColumn("length", vectors.norm("mean"))
        .select(
            "mean",
            vectors.unit_vector("mean", "length"),
            vectors.cosine("mean", "array(1, 0)"),
        )
    )
    assert pooled_df.collect() == [
        ([3, 4], [0.6, 0.8], 0.6),
        ([0, 0], [0, 0], None),
        ([0, 0], [0, 0], None),
    ]


def test_split_predictions_parses_valid_values_and_flags_malformed(spark):
    valid = {
        "{'label': 'Positive', 'score': 0.95}": ("Positive", 0.95),
        ' {\n"score" :-1E-2 , "label":"5 stars"} ': ("5 stars", -0.01),
        "{'label': '', 'score': .5,}": ("", 0.5),
        """{'label': "it's, {odd}", 'score': 1}""": ("it's, {odd}", 1.0),
        r"{'label': 'a\'b\u00e9', 'score': 2.}": ("a'b\u00e9", 2.0),
        "{'ok': True, 'top': [{'label': 'x', 'score': 9}], 'label': 'y', 'id': None, 'score': 0}": (
            "y",
            0.0,
        ),
        """{'note': "'label': 'x'", 'label': 'y', 'score': 0.5}""": ("y", 0.5),
        "{'deep': "
        + "[{'a': (" * 50
        + "'])'"
        + ",)}]" * 50
        + ", 'label': 'y', 'score': 0.5}": ("y", 0.5),
        r"{'label': 'a\xa0b\\xa0\101\U0001f600', 'score': 0.5}": (
            "a\xa0b\\xa0A\U0001f600",
            0.5,
        ),
        "{'pad': '" + "\\n" * 100_000 + "', 'label': 'y', 'score': 0.5}": ("y", 0.5),
    }
    malformed = [
        *(
            None,
            "",
            "nan",
            "<NA>",
            "{}",
            "label: Neutral, score: 0.95",
            "{'label': 'x'}",
            "{'label': 'x', 'sco",
        ),
        *(
            "{'label': 'x', 'score': nan}",
            "{'label': 'x', 'score': NaN}",
            "{'label': 'x', 'score': 1e999}",
        ),
        *(
            "{'label': 'x', 'score': '0.5'}",
            "{'label': 7, 'score': 0.5}",
            "{label: 'x', score: 0.5}",
        ),
        *(
            "{'Label': 'x', 'score': 0.5}",
            "{'label': 'x', 'score': 0.5} !",
            "[{'label': 'x', 'score': 0.5}]",
        ),
        *(
            "{'label': 'x', 'score': 0.5f}",
            "{'label': 'x' 'score': 0.5}",
            "{'top': {'label': 'x', 'score': 0.5}}",
        ),
        *("__import__('os').getpid()", "{" * 50_000),
        *("{'label': 'x', 'score': [1]}", "{'label': 'x', 'score': 1, 2: [}"),
    ]
    raw_df = spark.createDataFrame(
        [(value,) for value in [*valid, *malformed]], "prediction_title string"
    )
    parsed_df = split_predictions(
        raw_df.withColumn("prediction_body", col("prediction_title"))
    )
    expected = [*valid.values(), *[("error", 1.0)] * len(malformed)]
    assert parsed_df.select("label_title", "score_body").collect() == expected
