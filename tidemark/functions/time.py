"""Time conversions and window arithmetic on epoch numbers.

Windows are computed on BIGINT epoch milliseconds with plain arithmetic, which keeps
them inside generated code and supports shapes Spark's ``window`` rejects (a slide
larger than the size, where rows in the gaps belong to no window).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

_UNIT_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(value: int | str) -> int:
    """A duration as milliseconds: an int is taken as ms, text as '<n> <unit>'."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _UNIT_MS:
        raise ValueError(f"not a duration: {value!r}")
    return int(match.group(1)) * _UNIT_MS[match.group(2).lower()]


def epoch_ms(col: Column | str, unit: str) -> Column:
    """Epoch seconds or milliseconds as epoch milliseconds."""
    col = F.col(col) if isinstance(col, str) else col
    if unit in ("s", "seconds"):
        return col * F.lit(1000)
    if unit in ("ms", "milliseconds"):
        return col
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def ms_to_timestamp(col: Column | str) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def window_start_ms(t_ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window of ``size_ms`` shifted by ``offset_ms`` holding ``t_ms``."""
    return t_ms - F.pmod(t_ms - F.lit(offset_ms), F.lit(size_ms))


def utc_date(t_ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-ms time, whatever the session time zone."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return F.date_from_unix_date(F.floor(t / F.lit(86_400_000)).cast("int"))


def utc_hour_text(t_ms: Column | str) -> Column:
    """The UTC hour of an epoch-ms time as text ``yyyyMMdd HH``, whatever the session
    time zone."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    hour = F.pmod(F.floor(t / F.lit(3_600_000)), F.lit(24))
    return F.concat(F.date_format(utc_date(t), "yyyyMMdd"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def utc_time_text(t_ms: Column | str) -> Column:
    """An epoch-ms time as UTC text ``yyyy-MM-dd HH:mm:ss``, whatever the session time zone."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    secs = F.pmod(F.floor(t / F.lit(1000)), F.lit(86_400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(utc_date(t), "yyyy-MM-dd"), F.lit(" "), two(F.floor(secs / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(secs, F.lit(60))))
