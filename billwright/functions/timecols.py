"""Time arithmetic as native column expressions, independent of the session time zone.

All figures are computed on epoch microseconds, so the answer does not depend on
``spark.sql.session.timeZone`` and no daylight-saving shift can creep in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400

UTC = dt.timezone.utc


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def epoch_micros(value: dt.datetime | dt.date | str) -> int:
    """Exact microseconds since the epoch of a UTC instant."""
    delta = as_instant(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * SECONDS_PER_DAY + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def midnight_micros(as_of: dt.date | str) -> int:
    """Epoch microseconds of 00:00:00 UTC on ``as_of``."""
    return epoch_micros(as_date(as_of))


def instant_lit(value: dt.datetime | dt.date | str) -> Column:
    """Timestamp literal of a UTC instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def hours_since(ts: Column | str, as_of: dt.date | str) -> Column:
    """Whole hours from ``ts`` to midnight UTC of ``as_of``, truncated toward zero.

    47 h 59 min gives 47; a departure after that midnight gives a negative count;
    a NULL timestamp gives NULL.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return hours_between(col, F.lit(midnight_micros(as_of)))


def hours_between(start: Column, end_micros: Column) -> Column:
    """Whole hours from ``start`` to the epoch-microsecond column ``end_micros``."""
    diff = end_micros - F.unix_micros(start)
    return _exact_div(diff, MICROS_PER_HOUR)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return _exact_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_MINUTE)


def _exact_div(numerator: Column, divisor: int) -> Column:
    # SQL ``div``: long division truncating toward zero.
    return F.call_function("div", numerator, F.lit(divisor))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))
