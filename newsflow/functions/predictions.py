"""Predictions stored as text, such as ``{'label': 'positive', 'score': 0.87}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    get_json_object,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

PREDICTION_TYPE = "struct<label: string, score: double>"

# Fallback values for cells that cannot be parsed.
PARSE_ERROR_LABEL = "error"
PARSE_ERROR_SCORE = 1.0

_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ATOM = rf"""(?:{_QUOTED}|[^'"\[\]{{}}(),:\s]++)"""
_LABEL = rf"""(?:'label'|"label")\s*+:\s*+({_QUOTED})"""
_SCORE = rf"""(?:'score'|"score")\s*+:\s*+({_NUMBER})"""
# Matches a complete flat record in JSON or Python syntax. Group 1 is the quoted label and group 2 is the score.
_RECORD = rf"(?s)\A\s*+\{{\s*+(?:(?:{_LABEL}|{_SCORE}|{_ATOM}\s*+:\s*+{_ATOM})\s*+(?:,\s*+|(?=\}})))*+\}}\s*+\z"
_TOKEN = rf"""(?s){_QUOTED}|[^'"\[\]{{}}()]++|."""
_LABEL_PIECE = r"(?s)\\x\p{XDigit}{2}|\\U00(?:0\p{XDigit}|10)\p{XDigit}{4}|\\[0-7]{1,3}|\\.|[^\\]++"


def prediction_parts(cell: str) -> Column:
    """Extract the quoted ``label`` (empty if missing) and the ``score`` (null if missing) from a flat record."""
    return struct(
        regexp_extract(cell, _RECORD, 1).alias("label"),
        regexp_extract(cell, _RECORD, 2).try_cast("double").alias("score"),
    )


def mask_nested_values(cell: str) -> Column:
    """Replace each list, tuple or dict nested in the cell with a dash, regardless of nesting depth."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin(*"[{(").cast("int")
            - token.isin(*"]})").cast("int")
        )
        masked_token = (
            when(acc["depth"] > 1, "").when(depth > 1, " - ").otherwise(token)
        )
        return struct(
            depth.alias("depth"), concat(acc["text"], masked_token).alias("text")
        )

    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    masked_text = aggregate(
        regexp_extract_all(cell, lit(_TOKEN), 0), initial_state, consume_token
    )["text"]
    is_nested = (
        (locate("{", cell, 2) > 0) | col(cell).contains("[") | col(cell).contains("(")
    )
    return when(is_nested, masked_text).otherwise(col(cell))


def prediction_from_parts(parts: str) -> Column:
    """Convert a :func:`prediction_parts` column to a prediction, using the parse-error values if it is invalid."""
    quoted = col(parts)["label"]
    score = col(parts)["score"]
    as_json = array_join(
        transform(regexp_extract_all(quoted, lit(_LABEL_PIECE), 0), _to_json_escape), ""
    )
    unescaped = when(
        quoted.contains("\\"),
        get_json_object(concat(lit("["), as_json, lit("]")), "$[0]"),
    )
    label = coalesce(unescaped, substring(quoted, 2, length(quoted) - 2))
    fallback = struct(
        lit(PARSE_ERROR_LABEL).alias("label"), lit(PARSE_ERROR_SCORE).alias("score")
    )
    is_valid = (quoted != "") & (F.abs(score) < float("inf"))
    return when(is_valid, struct(label.alias("label"), score.alias("score"))).otherwise(
        fallback
    )


def _to_json_escape(piece: Column) -> Column:
    """Convert a Python hex, octal or 32-bit Unicode escape to JSON, leaving other label fragments unchanged."""
    code = (
        when(piece.rlike(r"\A\\[xU]."), conv(substring(piece, 3, 8), 16, 10))
        .when(piece.rlike(r"\A\\[0-7]"), conv(substring(piece, 2, 3), 8, 10))
        .cast("int")
    )
    surrogates = format_string(
        r"\u%04x\u%04x", shiftright(code - 0x10000, 10) + 0xD800, code % 0x400 + 0xDC00
    )
    return (
        when(code > 0xFFFF, surrogates)
        .when(code >= 0, format_string(r"\u%04x", code))
        .otherwise(piece)
    )
