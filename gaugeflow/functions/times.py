"""Device times, arrival seconds and alert ticks on zone-naive timestamps.

All arithmetic is done in microseconds from 1970-01-01 00:00, computed from the date and
time-of-day fields of the TIMESTAMP_NTZ value itself, so the session time zone (and its daylight
saving shifts) never applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Y-M-D before the separator, H:M:S after it up to the first dot; anything after the dot is ignored.
DEVICE_TIME = r"(?s)^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})%s([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\..*)?\z"

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    frac = F.extract(F.lit("SECOND"), ts) * F.lit(MICROS)
    return days * F.lit(86400 * MICROS) + secs * F.lit(MICROS) + frac.cast("long")


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH))


def epoch_seconds(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(MICROS))


def from_epoch_seconds(s: Column) -> Column:
    return from_epoch_micros(s * F.lit(MICROS))


def to_second(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to whole seconds."""
    return from_epoch_seconds(epoch_seconds(ts))


def device_time(s: Column, separator: str = "T") -> Column:
    """A device's text of date, ``separator`` and time as a TIMESTAMP_NTZ in whole seconds, NULL when invalid.

    Fields may be padded or not (``2026-2-3T4:5:6.7Z``); the fraction and any zone or offset after
    the first dot are ignored. The fields must form a real calendar date and time of years 1-9999.
    """
    ok = s.rlike(DEVICE_TIME % separator)
    parts = F.split(F.translate(F.substring_index(s, ".", 1), f"-{separator}:", ",,,"), ",")
    y, mo, d, h, mi, se = (F.get(parts, i).try_cast("int") for i in range(6))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, se)
    return F.when(ok & (y >= F.lit(1)), ts)


def tick_at_or_after(ts: Column, seconds: int) -> Column:
    """The first instant at or after ``ts`` that is a whole multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS
    us = epoch_micros(ts)
    return from_epoch_micros(F.ceil(us / F.lit(step)) * F.lit(step))


def slot_of_day(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long slot of the day holding ``ts``, counted from midnight."""
    us = epoch_micros(ts)
    return F.floor(F.pmod(us, F.lit(86400 * MICROS)) / F.lit(seconds * MICROS)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (truncated toward negative infinity)."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now_second():
    """The current UTC wall-clock time in whole seconds, as a naive datetime."""
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
