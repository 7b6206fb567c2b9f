"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
    year,
)

from quotemill.functions import ColumnOrName, as_column

_MICROS_PER_DAY = 86_400_000_000
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def in_date_range(
    date_col: ColumnOrName, start: date | str, end: date | str | None = None
) -> Column:
    """Check whether the date is between ``start`` and the optional ``end``, inclusive."""
    date_col = as_column(date_col)
    return date_col >= start if end is None else date_col.between(start, end)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def calendar_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return ``year``, ``quarter`` and ``month`` expressions to pass to ``withColumns``."""
    extractors = {"year": year, "quarter": quarter, "month": month}
    return {
        name: extract(date_col).cast("bigint") for name, extract in extractors.items()
    }


def is_weekday(date_col: ColumnOrName) -> Column:
    """Check whether the date is Monday to Friday. Every weekday counts as a trading day; holidays are ignored."""
    return weekday(date_col) < 5


def weekday_number(date_col: ColumnOrName) -> Column:
    """Return a sequential business-day index in which Monday directly follows the previous Friday."""
    day_of_week = weekday(date_col)
    return floor((unix_date(date_col) - day_of_week) / 7) * 5 + day_of_week


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return all dates from ``start`` to ``end``, or null for a reversed range, where ``sequence`` would descend."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))


def time_range_conditions(
    timestamp: ColumnOrName, boundaries: Iterable[datetime]
) -> list[Column]:
    """Return ordered predicates for the [start, end) ranges split at ``boundaries``. The outer ranges are unbounded."""
    timestamp, boundaries = as_column(timestamp), sorted(set(boundaries))
    lower_bounds = [lit(True), *(timestamp >= boundary for boundary in boundaries)]
    upper_bounds = [*(timestamp < boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
