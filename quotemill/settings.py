"""Run configuration: date range, price providers and symbol limit."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

HISTORY_START = date(2020, 1, 1)
DEFAULT_MARKET = "US"
TODAY_VARIABLE = "QUOTEMILL_TODAY"


def utc_now() -> datetime:
    """Return the current UTC timestamp."""
    return datetime.now(timezone.utc)


def today() -> date:
    """Return the current UTC date, or the environment override used to reproduce a past run."""
    override = os.environ.get(TODAY_VARIABLE)
    return date.fromisoformat(override) if override else utc_now().date()


def utc_midnight(day: date) -> datetime:
    """Return the UTC timestamp for the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``until``. If ``until`` is unset, the end tracks ``today``.

    Its length bounds the size of every deduplicated series and every table with one row per day, regardless of
    data volume. This makes it safe to partition windows by ticker and to broadcast tables keyed by date.
    """

    start: date
    until: date | None = None

    @property
    def end(self) -> date:
        """The inclusive end date, or today if the range is open-ended."""
        return self.until or today()

    def fixed(self) -> DateRange:
        """Return a copy with the end date pinned, so it cannot change at midnight or differ between machines."""
        return DateRange(self.start, self.end)

    @property
    def length(self) -> int:
        """The number of days, or 0 if the range ends before it starts."""
        return max((self.end - self.start).days + 1, 0)


# Date range used by reports unless the caller overrides it.
DEFAULT_DATE_RANGE = DateRange(HISTORY_START)


@dataclass(frozen=True)
class RunSettings:
    """Settings for a collection or refresh run.

    Attributes:
        start: First date to collect, and the start of the calendar.
        end: Last date to collect. ``None`` collects all landed data and ends the calendar on ``run_day``.
        symbol_cap: Maximum number of tickers to collect prices for, in roster order. 0 means no limit.
        providers: Price providers to accept. ``None`` accepts all that have a parser.
        run_day: Logical date of the run, used as the current date.
    """

    start: date = HISTORY_START
    end: date | None = None
    symbol_cap: int = 0
    providers: tuple[str, ...] | None = None
    run_day: date = field(default_factory=today)

    def __post_init__(self) -> None:
        if self.symbol_cap < 0:
            raise ValueError(f"symbol_cap must not be negative, got {self.symbol_cap}")

    @property
    def calendar(self) -> DateRange:
        """The date range covered by the star schema."""
        return DateRange(self.start, self.end or self.run_day)
