"""Column expressions over event times (timestamp_ntz), the same in every session time zone.

Functions that convert to a zoned timestamp on the way, such as ``date_format``, shift times that a
clock change skips; these expressions use the fields of the local time only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_minute(ts: Column) -> Column:
    return (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def seconds_of_day(ts: str | Column = "ts") -> Column:
    """Whole seconds since midnight of the timestamp's own day."""
    ts = _col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def day_start(ts: str | Column = "ts") -> Column:
    """Midnight of the timestamp's day, as timestamp_ntz."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def clock_window_start(ts: str | Column = "ts", minutes: int = 3) -> Column:
    """`ts` rounded down to a multiple of `minutes` counted from its own midnight.

    Windows are half-open and never cross midnight, also for widths that do
    not divide a day.
    """
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    ts = _col(ts)
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    start_minute = F.floor(minute_of_day / F.lit(minutes)) * F.lit(minutes)
    return F.timestamp_add("MINUTE", start_minute.cast("int"), day_start(ts))


def truncate_millis(ts: str | Column = "ts") -> Column:
    """`ts` cut to whole milliseconds."""
    ts = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(_micros_of_minute(ts), F.lit(1000)), ts)


def clock_text(ts: str | Column = "ts") -> Column:
    """`HH:mm:ss.SSS` of the timestamp, milliseconds cut."""
    ts = _col(ts)
    micros = _micros_of_minute(ts)
    two = lambda c: F.lpad(c.cast("string"), 2, "0")
    millis = F.lpad(F.floor(F.pmod(micros, F.lit(1_000_000)) / 1000).cast("string"), 3, "0")
    return F.concat(two(F.hour(ts)), F.lit(":"), two(F.minute(ts)), F.lit(":"), two(F.second(ts)), F.lit("."), millis)


def interval_label(interval_start: str | Column = "interval_start", minutes: int = 3) -> Column:
    """Report label of an interval: its start clock and width, e.g. `10:23:35.0323min block`."""
    return F.concat(clock_text(interval_start), F.lit(f"{minutes}min block"))


def epoch_micros(ts: str | Column = "ts") -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz (zone-free)."""
    ts = _col(ts)
    minutes = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + _micros_of_minute(ts)


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """`later - earlier` in whole milliseconds, rounded down (zone-free)."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(1000)).cast("long")
