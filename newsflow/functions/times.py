"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    convert_timezone,
    expr,
    length,
    lit,
    substring,
    timestamp_add,
    translate,
    trunc,
    when,
)

# An ISO date, optionally followed by a time with up to six fractional digits and a UTC offset.
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?{_OFFSET}?)?\z"


def to_utc_ntz(time_col: str) -> Column:
    """Convert a timestamp column to ``TIMESTAMP_NTZ`` in UTC."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({time_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({time_col}) / 86400) AS INT))"
    )


def to_exchange_date(time_col: str, time_zone: str, closing_hour: int) -> Column:
    """Return the exchange-local date, rolling timestamps at or after ``closing_hour`` over to the next day."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), to_utc_ntz(time_col))
    return timestamp_add("HOUR", lit(24 - closing_hour), local_time).cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def format_utc_minute(time_col: str) -> Column:
    """Format a timestamp column as a filename-safe ``yyyy-MM-dd-HH-mm`` string in UTC."""
    return translate(substring(to_utc_ntz(time_col).cast("string"), 1, 16), " :", "--")


def dataset_name(start_col: str, end_col: str) -> Column:
    """Build the name ``{ticker}_{start}_{end}_`` at minute precision, or ``{ticker}_`` if both timestamps are null."""
    return concat_ws(
        "_", "ticker", format_utc_minute(start_col), format_utc_minute(end_col), lit("")
    )


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset. Return null for any other input."""
    text = col(text) if isinstance(text, str) else text
    suffix = (
        when(length(text) == 10, "T00:00:00Z")
        .when(text.rlike(rf"{_OFFSET}\z"), "")
        .otherwise("Z")
    )
    return when(text.rlike(_ISO_TIME), concat(text, suffix).try_cast("timestamp"))
