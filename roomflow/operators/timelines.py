"""Hourly room timelines: 60 per-minute counts of the periods covering them.

The count is built in two steps.  ``period_hours`` fans each complete period
out to the hours it touches (one row per period-hour, with the first and last
minute covered there); ``hourly_timelines`` then groups by (room, hour) and
counts, for each of the 60 minutes, the period-hours covering it.  Both steps
fuse into one stage before the shuffle, and the 60 counts are partially
aggregated on the map side, so a busy room costs one pre-aggregated row per
map partition and hour rather than one row per period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS, hour_floor, hour_floor_in_zone, next_hour_in_zone
from roomflow.functions.timeline import clip_to_hour, occupancy_counts, vector_sums

TIMELINE_KEYS = ["room_id", "hour_ms"]


def period_hours(periods: DataFrame, zone: str | None = None,
                 keep: tuple = ("corr_id",)) -> DataFrame:
    """One row per (complete period, hour it touches).

    A period reaches every hour from the hour of its start to the hour of its
    end, both included, and none when the first is later than the last.  In
    each hour it covers minutes ``first_minute..last_minute``; an inverted
    period inside one hour keeps its row with ``first_minute > last_minute``.
    ``zone`` takes hours on that zone's local clock instead of UTC.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    floor = (lambda c: hour_floor_in_zone(c, zone)) if zone else hour_floor
    h0, h1 = floor(start), floor(end)
    hours = F.sequence("_h0", "_h1", F.lit(HOUR_MS // 2 if zone else HOUR_MS).cast("bigint"))
    if zone:
        # A local hour lasts at least half an hour, so half-hour steps miss none.
        hours = F.array_distinct(F.transform(hours, lambda t: hour_floor_in_zone(t, zone)))
    reached = (periods
               .where(start.isNotNull() & end.isNotNull())
               .select(*keep, "room_id", "start_ms", "end_ms",
                       h0.alias("_h0"), h1.alias("_h1"))
               .where(F.col("_h0") <= F.col("_h1"))
               .select(*keep, "room_id", "start_ms", "end_ms", F.explode(hours).alias("hour_ms")))
    hour = F.col("hour_ms")
    if zone:
        end = F.least(end, next_hour_in_zone(hour, zone) - 1)
    lo, hi = clip_to_hour(start, end, hour)
    return reached.select(*keep, "hour_ms", "room_id",
                          lo.alias("first_minute"), hi.alias("last_minute"))


def hourly_timelines(hours: DataFrame, weight: str | None = None) -> DataFrame:
    """Group period-hours by (room, hour) into 60 per-minute counts.

    ``room_id`` is compared exactly and null forms its own group.  ``weight``
    names a column (e.g. +1/-1 for change deltas) summed instead of counting
    rows.
    """
    counts = occupancy_counts("first_minute", "last_minute", weight)
    return hours.groupBy(*TIMELINE_KEYS).agg(counts.alias("occupancies"))


def timelines_from_periods(periods: DataFrame, zone: str | None = None) -> DataFrame:
    """Timelines of every (room, hour) that at least one complete period
    reaches, from a period table (any table with room_id, start_ms, end_ms)."""
    return hourly_timelines(period_hours(periods, zone=zone, keep=()))


def add_timelines(*tables: DataFrame) -> DataFrame:
    """Add several timeline tables minute by minute, per (room, hour).

    One shuffle: the inputs are unioned and their vectors summed entry by
    entry with map-side partial aggregation.  A key in any input appears in
    the result; missing sides count as zeros.
    """
    union = tables[0].select(*TIMELINE_KEYS, "occupancies")
    for t in tables[1:]:
        union = union.unionByName(t.select(*TIMELINE_KEYS, "occupancies"))
    return union.groupBy(*TIMELINE_KEYS).agg(vector_sums("occupancies").alias("occupancies"))


def timeline_deltas(hours: DataFrame, weight: str) -> DataFrame:
    """Signed change of timelines from weighted period-hours (+1 for a
    period value that now counts, -1 for one that no longer does).

    ``reach`` is the change in the number of periods reaching the room-hour;
    a room-hour exists while its summed reach is positive, which keeps the
    all-zero rows of inverted periods and drops rows no period reaches.
    """
    counts = occupancy_counts("first_minute", "last_minute", weight)
    return (hours.groupBy(*TIMELINE_KEYS)
            .agg(F.sum(weight).cast("bigint").alias("reach"), counts.alias("occupancies")))

