"""Time range types: half-open date ranges for reads and closed periods for reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from gridmarket.functions import clock
from gridmarket.market import MARKET_ZONE

DateLike = date | str
TimeLike = datetime | date | str


def market_now() -> datetime:
    """Return the current time in the market time zone as a naive datetime."""
    return datetime.now(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None)


def as_date(value: DateLike) -> date:
    """Convert a date or ISO string to a date."""
    return as_wall_clock(value).date()


def as_wall_clock(value: TimeLike) -> datetime:
    """Convert an ISO string, date (at midnight) or datetime to a naive market-local datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        return value.astimezone(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None)
    return value


def next_month(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


@dataclass(frozen=True)
class DateRange:
    """A half-open date range from ``first`` (inclusive) to ``final`` (exclusive)."""

    first: date
    final: date

    @classmethod
    def of(cls, first: DateLike, final: DateLike | None = None) -> DateRange:
        """Create a range. ``final`` defaults to today, which excludes today's incomplete data."""
        return cls(as_date(first), as_date(final or market_now()))

    @classmethod
    def day(cls, day: DateLike) -> DateRange:
        return cls(as_date(day), as_date(day) + timedelta(days=1))

    @classmethod
    def month(cls, day: DateLike) -> DateRange:
        """Return the calendar month containing ``day``."""
        return cls(as_date(day).replace(day=1), next_month(as_date(day)))

    def covers(self, other: DateRange) -> bool:
        return self.first <= other.first and other.final <= self.final

    def on_wall_clock(self) -> Period:
        """Convert to a half-open ``Period`` with bounds at local midnight."""
        return Period.of(
            f"{self.first}..{self.final}", self.first, self.final, closed=False
        )

    def has_date(self, day: Column) -> Column:
        return (day >= self.first) & (day < self.final)

    def has_instant(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` is in the range, with bounds at UTC midnight."""
        start_ts = clock.timestamp_literal(
            datetime.combine(self.first, time.min, timezone.utc)
        )
        end_ts = clock.timestamp_literal(
            datetime.combine(self.final, time.min, timezone.utc)
        )
        return (timestamp >= start_ts) & (timestamp < end_ts)


@dataclass(frozen=True)
class Period:
    """A named time range in market local time.

    Both bounds are inclusive. An end given as a date means midnight at the start of that day, so
    only the day's first interval is included. Set ``closed=False`` to make the end exclusive.
    """

    name: str
    start: datetime
    end: datetime
    closed: bool = True

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period {self.name!r} ends before it starts")

    @classmethod
    def of(
        cls,
        name: str,
        start: TimeLike,
        end: TimeLike | None = None,
        closed: bool = True,
    ) -> Period:
        """Create a period. ``end`` defaults to the current market time."""
        return cls(
            name, as_wall_clock(start), as_wall_clock(end or market_now()), closed
        )

    @property
    def elapsed_days(self) -> int:
        """Number of whole days between ``start`` and ``end``."""
        return (self.end - self.start).days

    def label(self, separator: str) -> str:
        """The bounds for a heading, such as 'Jan 01, 2024 to Jun 30, 2024'."""
        return f"{self.start:%b %d, %Y}{separator}{self.end:%b %d, %Y}"

    def has_instant(self, timestamp: Column) -> Column:
        return clock.local_time_at_or_after(
            timestamp, self.start
        ) & clock.local_time_until(timestamp, self.end, inclusive=self.closed)


def in_any_period(periods: Sequence[Period]) -> Column:
    """Return whether ``ts_utc`` is in any period. Timestamp bounds allow predicate pushdown."""
    return reduce(or_, (period.has_instant(col("ts_utc")) for period in periods))


def tag_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter to rows whose ``ts_utc`` is in a period and add its name as a ``period`` column.

    Periods may overlap: a row is emitted once for each period that contains it.
    """
    names = [period.name for period in periods]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"periods need distinct names, got {names}")
    tags = (when(period.has_instant(col("ts_utc")), period.name) for period in periods)
    return (
        df.filter(in_any_period(periods))
        .withColumn("period", explode(array(*tags)))
        .filter(col("period").isNotNull())
    )
