"""Time arithmetic on epoch-millisecond BIGINT columns.

Floors use ``pmod`` rather than division so that times before 1970 round
down, not toward zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
SLOTS = 60  # minutes in one hourly timeline


def _lit(n: int) -> Column:
    return F.lit(n).cast("bigint")


def floor_to(t: Column, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` not above ``t``."""
    return t - F.pmod(t, _lit(unit_ms))


def floor_div(t: Column, unit_ms: int) -> Column:
    """``floor(t / unit_ms)`` in exact integer arithmetic."""
    return ((t - F.pmod(t, _lit(unit_ms))) / unit_ms).cast("bigint")


def hour_floor(t: Column) -> Column:
    """Start of the UTC hour holding ``t``."""
    return floor_to(t, HOUR_MS)


def minute_of_hour(t: Column) -> Column:
    """Minute 0..59 of ``t`` within its UTC hour."""
    return floor_div(F.pmod(t, _lit(HOUR_MS)), MINUTE_MS).cast("int")


def day_of(t: Column) -> Column:
    """UTC calendar date of ``t``."""
    return F.date_from_unix_date(floor_div(t, DAY_MS).cast("int"))


def _zone_offset_ms(t: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC at instant ``t``, in ms."""
    utc = F.timestamp_millis(t)
    local = F.from_utc_timestamp(utc, zone)
    return F.unix_millis(local) - F.unix_millis(utc)


def hour_floor_in_zone(t: Column, zone: str) -> Column:
    """Instant at which ``t``'s local hour began in ``zone``.

    The local wall clock is ``t + offset(t)``; its hour is floored and the
    same offset taken off again.  Where the clocks changed since then, the hour
    began with the change, which is found to the minute.
    """
    off = _zone_offset_ms(t, zone)
    start = floor_to(t + off, HOUR_MS) - off
    minutes = F.sequence(start, t, _lit(MINUTE_MS))
    changed = F.get(F.filter(minutes, lambda m: _zone_offset_ms(m, zone) == off), 0)
    return F.when(_zone_offset_ms(start, zone) == off, start).otherwise(F.coalesce(changed, t))


def next_hour_in_zone(hour: Column, zone: str) -> Column:
    """When the local hour that began at ``hour`` ends: after an hour, or
    earlier if the clocks change by half an hour."""
    half = hour_floor_in_zone(hour + HOUR_MS // 2, zone)
    return F.when(half > hour, half).otherwise(hour + HOUR_MS)
