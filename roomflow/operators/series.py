"""Minute series derived from hourly timelines: flattening, numbering,
gap filling, smoothing and crowding runs.

A room's minute series is bounded by the time span it covers (at most
525,600 minutes a year), not by the number of events, so per-room windows
over minutes stay small whatever the event volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS, MINUTE_MS, SLOTS
from roomflow.functions.timeline import zero_vector

SMOOTHING_MINUTES = 15


def sort_timelines(timelines: DataFrame) -> DataFrame:
    """Timelines ordered by room, then hour (a range-partitioned sort)."""
    return timelines.orderBy("room_id", "hour_ms")


def minute_rows(timelines: DataFrame) -> DataFrame:
    """One row per (room, minute) of every timeline row."""
    return timelines.select(
        "room_id", "hour_ms", F.posexplode("occupancies").alias("_slot", "occupancy")
    ).select("room_id", (F.col("hour_ms") + F.col("_slot").cast("bigint") * MINUTE_MS).alias("minute_ms"),
             F.col("occupancy").cast("int").alias("occupancy"))


def number_minutes(minutes: DataFrame) -> DataFrame:
    """Add ``minute_index``: 1-based position of each minute within its room.
    Missing hours are not filled, so the index closes up across gaps."""
    w = Window.partitionBy("room_id").orderBy("minute_ms")
    return minutes.withColumn("minute_index", F.row_number().over(w).cast("int"))


def all_rooms_minute_series(timelines: DataFrame) -> DataFrame:
    return number_minutes(minute_rows(timelines)).select(
        "room_id", "minute_ms", "occupancy", "minute_index")


def room_minute_series(timelines: DataFrame, room: str) -> DataFrame:
    """One room's minute series, numbered from 1 in time order; the room
    filter runs before the flattening."""
    one = timelines.where(F.col("room_id") == F.lit(room))
    return all_rooms_minute_series(one)


def densify_timelines(timelines: DataFrame) -> DataFrame:
    """Fill each named room's missing hours between its first and last
    counted hour with 60 zeros."""
    named = timelines.where(F.col("room_id").isNotNull())
    span = (named.groupBy("room_id").agg(F.min("hour_ms").alias("_h0"), F.max("hour_ms").alias("_h1"))
            .select("room_id", F.explode(F.sequence("_h0", "_h1", F.lit(HOUR_MS).cast("bigint"))).alias("hour_ms")))
    return (span.join(named, ["room_id", "hour_ms"], "left")
            .select("room_id", "hour_ms", F.coalesce("occupancies", zero_vector()).alias("occupancies")))


def occupancy_rolling_average(timelines: DataFrame, minutes: int = SMOOTHING_MINUTES) -> DataFrame:
    """Trailing ``minutes``-minute mean of every minute's occupancy, across
    hour boundaries; minutes of hours without a row count as zeros.

    The window runs over hours, not minutes: each hour takes the last counts of
    the hour before it, if that has a row, so ``minutes`` is at most 61.
    """
    before = minutes - 1
    if not 1 <= before <= SLOTS:
        raise ValueError(f"minutes must be between 2 and {SLOTS + 1}")
    w = Window.partitionBy("room_id").orderBy("hour_ms")
    adjacent = F.lag("hour_ms").over(w) == F.col("hour_ms") - HOUR_MS
    tail = F.when(adjacent, F.slice(F.lag("occupancies").over(w), SLOTS - before + 1, before)).otherwise(
        F.array_repeat(F.lit(0), before))
    rows = timelines.select("room_id", "hour_ms", "occupancies", F.concat(tail, "occupancies").alias("_series")).select(
        "room_id", "hour_ms", "_series", F.posexplode("occupancies").alias("_slot", "occupancy"))
    total = reduce(Column.__add__, [F.col("_series")[F.col("_slot") + i].cast("bigint") for i in range(minutes)])
    return rows.select("room_id", (F.col("hour_ms") + F.col("_slot").cast("bigint") * MINUTE_MS).alias("minute_ms"),
                       "occupancy", (total / float(minutes)).alias("avg_15m"))


def crowding_runs(timelines: DataFrame, threshold: int = 10) -> DataFrame:
    """Maximal runs of consecutive minutes (across hours) in which a room's
    count stayed at or above ``threshold``; minutes of missing hours are 0.

    Gaps-and-islands: among qualifying minutes, ``minute_ms`` minus the
    running position is constant along a run.
    """
    hot = minute_rows(timelines).where(F.col("occupancy") >= threshold)
    w = Window.partitionBy("room_id").orderBy("minute_ms")
    grp = F.col("minute_ms") - F.row_number().over(w).cast("bigint") * MINUTE_MS
    return (hot.withColumn("_g", grp).groupBy("room_id", "_g").agg(
                F.min("minute_ms").alias("run_start_ms"),
                F.max("minute_ms").alias("run_end_ms"),
                F.count(F.lit(1)).alias("minutes"),
                F.max("occupancy").alias("peak"))
            .drop("_g"))
