"""Column expressions for reshaping article text fields, tokenizing text and filtering by name."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, translate

TEXT_FIELDS = ("title", "body")

# Selects tickers, models or datasets: a single name, a sequence of names, or None for all.
Names = str | Sequence[str] | None


def tokens(text: Column | str) -> Column:
    """Split ``text`` into lowercase tokens, each a maximal run of ASCII letters and digits.

    Only ASCII is lowercased, because Unicode rules map a few symbols, such as the Kelvin sign, to ASCII letters.
    """
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit("[a-z0-9]+"), 0)


def matches_names(column: str, names: Names) -> Column:
    """Return a predicate that checks whether ``column`` is in ``names``. ``None`` matches every row."""
    return lit(True) if names is None else col(column).isin(as_list(names))


def as_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def unpivot_text_fields(**templates: str) -> Column:
    """Unpivot the text fields to one row each, with a ``field`` column and one column per SQL template.

    ``unpivot_text_fields(size="length({field})")`` yields ``('title', length(title))`` and ``('body', length(body))``.
    """

    def build_struct_sql(field: str) -> str:
        struct_args = ", ".join(
            f"'{name}', {template.format(field=field)}"
            for name, template in templates.items()
        )
        return f"named_struct('field', '{field}', {struct_args})"

    return expr(
        f"inline(array({', '.join(build_struct_sql(field) for field in TEXT_FIELDS)}))"
    )


def pivot_text_fields(**values: str) -> list[Column]:
    """Return aggregate expressions that reverse :func:`unpivot_text_fields`.

    Each SQL expression in ``values`` produces the columns ``{name}_title`` and ``{name}_body``.
    """
    return [
        expr(f"first({value}) FILTER (WHERE field = '{field}') AS {name}_{field}")
        for field in TEXT_FIELDS
        for name, value in values.items()
    ]
