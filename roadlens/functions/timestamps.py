"""Timestamp parsing and calendar fields that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAS_OFFSET = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_FIRST = r"^\d{4}-\d{2}-\d{2}([T ].+)?$"
_NO_SECONDS = r"^(.{10}[T ]\d{2}:\d{2})((?:Z|z|[+-]\d{2}(?::?\d{2})?)?)$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text to a timestamp, NULL when invalid (such as Feb 30).

    A date alone means midnight, an offset or Z converts to UTC, and text without an
    offset is read as UTC whatever the session time zone is. Seconds may be left out; a
    time without a date is invalid.
    """
    value = F.regexp_replace(F.trim(text), _NO_SECONDS, "$1:00$2")
    normalised = (
        F.when(value.rlike(_DATE_ONLY), F.concat(value, F.lit("T00:00:00Z")))
        .when(value.rlike(_HAS_OFFSET), value)
        .otherwise(F.concat(value, F.lit("Z")))
    )
    return F.when(value.rlike(_DATE_FIRST), normalised.try_cast("timestamp"))


def _as_utc_wall_clock(ts: Column) -> Column:
    # Shift so that field extraction in the session zone yields the UTC fields.
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(_as_utc_wall_clock(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_as_utc_wall_clock(ts)), "month")
