"""Expressions on hourly timelines: 60 per-minute counts of one room-hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS, MINUTE_MS, SLOTS


def clip_to_hour(start: Column, end: Column, hour: Column):
    """First and last minute index (0..59) that the interval
    ``[start, end]`` covers inside the hour starting at ``hour``.

    Both ends are inclusive: a period counts in every minute it touches.
    An inverted period inside one hour gives ``lo > hi``.
    """
    lo = F.floor((F.greatest(start, hour) - hour) / MINUTE_MS).cast("int")
    hi = F.floor((F.least(end, hour + (HOUR_MS - 1)) - hour) / MINUTE_MS).cast("int")
    return lo, hi


def overlaps_hour(start: Column, end: Column, hour: Column) -> Column:
    """Whether ``[start, end]`` touches the hour starting at ``hour``
    (``start < hour + 1h`` and ``end >= hour``); used before clipping when
    hours are not generated from the period itself."""
    return (start < hour + HOUR_MS) & (end >= hour)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def occupancy_counts(lo: str, hi: str, weight: str | None = None) -> Column:
    """Aggregate expression: the 60-entry INT array whose entry i counts the
    rows with ``lo <= i <= hi`` (or sums column ``weight`` over them).

    Built as one SQL expression, so defining it costs a single call into the
    JVM rather than one per minute.
    """
    lo, hi = _q(lo), _q(hi)
    if weight is None:
        parts = [f"CAST(count_if({lo} <= {i} AND {hi} >= {i}) AS INT)" for i in range(SLOTS)]
    else:
        w = _q(weight)
        parts = [f"CAST(sum(CASE WHEN {lo} <= {i} AND {hi} >= {i} THEN {w} ELSE 0 END) AS INT)"
                 for i in range(SLOTS)]
    return F.expr("array(" + ", ".join(parts) + ")")


def vector_sums(vector: str) -> Column:
    """Aggregate expression: the minute-by-minute sum of a column of
    60-entry vectors, as one 60-entry INT array."""
    v = _q(vector)
    return F.expr("array(" + ", ".join(f"CAST(sum({v}[{i}]) AS INT)" for i in range(SLOTS)) + ")")


def zero_vector() -> Column:
    return F.array_repeat(F.lit(0), SLOTS)


def add_presence(vector: Column, lo: Column, hi: Column) -> Column:
    """Add one person to minutes ``lo..hi`` of ``vector`` (60 zeros if null)."""
    base = F.coalesce(vector, zero_vector())
    return F.transform(base, lambda x, i: x + F.when((i >= lo) & (i <= hi), 1).otherwise(0))


def array_sum(arr: Column) -> Column:
    """Sum of an integer array as BIGINT."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def count_above(arr: Column, threshold: int = 0) -> Column:
    """Number of entries strictly above ``threshold``."""
    return F.size(F.filter(arr, lambda x: x > threshold))


def first_index_of_max(arr: Column) -> Column:
    """0-based position of the first largest entry."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def timeline_id(room: Column, hour: Column) -> Column:
    """Storage key ``<room>_<hour ms>``; a null room is written ``null``."""
    return F.concat(F.coalesce(room, F.lit("null")), F.lit("_"), hour.cast("string"))


def timeline_csv_line(room: Column, hour: Column, occupancies: Column) -> Column:
    """Unquoted ``room,hour,m0,...,m59`` line of the timeline CSV export."""
    return F.concat_ws(",", F.coalesce(room, F.lit("null")), hour.cast("string"),
                       occupancies.cast("array<string>"))
