"""Date and time expressions that are independent of the session time zone.

Instants are ``timestamp`` columns and local (wall-clock) times are ``timestamp_ntz``. Spark's casts
between the two, as well as ``date_trunc``, ``date_format`` and ``convert_timezone``, all go through
the session time zone, so this module uses epoch arithmetic instead. This is also several times
faster than ``convert_timezone``, which looks up both time zones for every row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from gridmarket.market import MARKET_ZONE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a ``timestamp`` literal."""
    return timestamp_micros(lit((dt - _EPOCH) // timedelta(microseconds=1)))


def local_time_from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return (
        expr("TIMESTAMP_NTZ'1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def local_time(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert a timestamp to local time. Both occurrences of the DST fall-back hour are equal."""
    return local_time_from_micros(unix_micros(from_utc_timestamp(ts, zone)))


def time_join_key(name: str) -> Column:
    """Return the join key for matching intervals, derived from ``ts_utc``.

    The two occurrences of the DST fall-back hour share a key with 'local_time' and stay distinct
    with 'ts_utc'.
    """
    if name not in ("local_time", "ts_utc"):
        raise ValueError(
            f"cannot match intervals on {name!r}: expected 'local_time' or 'ts_utc'"
        )
    return local_time("ts_utc").alias(name) if name == "local_time" else col(name)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    return utc_date(from_utc_timestamp(ts, zone))


def local_month(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the first day of the timestamp's local month."""
    return trunc(local_date(ts, zone), "month")


def local_hour(ts: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the timestamp's local hour of day (0 to 23)."""
    seconds = pmod(unix_seconds(from_utc_timestamp(ts, zone)), SECONDS_PER_DAY)
    return floor(seconds / SECONDS_PER_HOUR).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, regardless of DST transitions."""
    elapsed_micros = lit(minutes).cast("long") * MICROS_PER_MINUTE
    return timestamp_micros(unix_micros(ts) + elapsed_micros)


def _get_utc_candidates(local_dt: datetime, zone: str) -> tuple[datetime, datetime]:
    """Return a local time's earliest and latest UTC time, which differ only at DST transitions."""
    first, second = (
        local_dt.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(timezone.utc)
        for fold in (0, 1)
    )
    return min(first, second), max(first, second)


def _timestamp_ntz_literal(local_dt: datetime) -> Column:
    return lit(local_dt.isoformat()).cast("timestamp_ntz")


def local_time_at_or_after(
    ts: Column, start: datetime, zone: str = MARKET_ZONE
) -> Column:
    """Build ``local_time(ts) >= start`` with predicate pushdown for Parquet and JDBC."""
    earliest, latest = _get_utc_candidates(start, zone)
    predicate = ts >= timestamp_literal(earliest)
    return (
        predicate
        if earliest == latest
        else predicate & (local_time(ts, zone) >= _timestamp_ntz_literal(start))
    )


def local_time_until(
    ts: Column, end: datetime, inclusive: bool = True, zone: str = MARKET_ZONE
) -> Column:
    """Build ``local_time(ts) <= end`` with predicate pushdown for Parquet and JDBC."""
    upper_bound = end if inclusive else end - timedelta(microseconds=1)
    earliest, latest = _get_utc_candidates(upper_bound, zone)
    predicate = ts <= timestamp_literal(latest)
    return (
        predicate
        if earliest == latest
        else predicate & (local_time(ts, zone) <= _timestamp_ntz_literal(upper_bound))
    )


def parse_leading_date(text: Column | str) -> Column:
    """Parse the first ten characters (yyyy-MM-dd) as a date, or return null if invalid."""
    return regexp_extract(text, rf"^({_DATE_PATTERN})", 1).try_cast("date")


def parse_local_time_prefix(text: Column | str) -> Column:
    """Parse the first 19 characters (yyyy-MM-ddTHH:mm:ss) as local time, or return null if invalid.

    A trailing UTC offset is discarded, not applied.
    """
    return regexp_extract(text, rf"^({_DATE_PATTERN}T{_TIME_PATTERN})", 1).try_cast(
        "timestamp_ntz"
    )


def parse_registry_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss[offset]' as local time, or return null if invalid.

    Leading and trailing spaces are ignored. The UTC offset is discarded, not applied.
    """
    trimmed = trim(text)
    well_formed = trimmed.rlike(
        rf"^{_DATE_PATTERN}( {_TIME_PATTERN}{_OFFSET_PATTERN}?)?\z"
    )
    return when(well_formed, substring(trimmed, 1, 19).try_cast("timestamp_ntz"))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. A missing offset defaults to UTC."""
    trimmed = trim(text)
    datetime_pattern = rf"^{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    with_offset = (
        when(trimmed.rlike(rf"{datetime_pattern}{_OFFSET_PATTERN}\z"), trimmed)
        .when(trimmed.rlike(rf"{datetime_pattern}\z"), concat(trimmed, lit("Z")))
        .when(trimmed.rlike(rf"^{_DATE_PATTERN}\z"), concat(trimmed, lit("T00:00Z")))
    )
    # Spark only accepts an offset after the seconds field, so add seconds if they are missing.
    padded = regexp_replace(with_offset, r"^(.{16})(?!:)", "$1:00")
    return padded.try_cast("timestamp")
