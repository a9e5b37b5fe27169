"""Date and time helpers for timezone-naive timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofweek,
    get,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    rpad,
    split,
    trunc,
)

from shopmill.schema import TIMESTAMP_TYPE

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def at(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def years_before(timestamp: datetime, years: int) -> Column:
    return at(timestamp) - make_ym_interval(lit(years))


def to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return to_day(column).cast(TIMESTAMP_TYPE) + make_dt_interval(hours=hour(column))


def day_number(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(to_day(column)) - 1


def weekday_name(day_of_week: Column) -> Column:
    """Return the English weekday name, right-padded with spaces to the longest name's length."""
    width = max(map(len, WEEKDAYS))
    return get(lit([name.ljust(width) for name in WEEKDAYS]), day_of_week)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    parts = split(timestamp.cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat(parts[0], lit("."), fraction)
