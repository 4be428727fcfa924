"""Per-person and per-room reports over visits (complete, non-inverted
periods).  Users and rooms are compared exactly; null users or rooms are
left out where a report is about people or named rooms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, HOUR_MS, floor_div, floor_to
from roomflow.operators.periods import visits
from roomflow.operators.quantiles import exact_quantiles

def duration():
    """Visit length in ms."""
    return F.col("end_ms") - F.col("start_ms")

# Lower edges, in minutes, of the visit-length classes of the histogram.
DURATION_EDGES_MIN = [0, 5, 15, 30, 60, 120, 480, 1440]


def user_visit_summary(periods: DataFrame) -> DataFrame:
    """Per person: visits, total time present, distinct rooms, first entry
    and last exit.  Overlapping visits each count in full."""
    return (visits(periods).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("visits"),
                F.sum(duration()).alias("total_ms"),
                F.countDistinct("room_id").alias("rooms"),
                F.min("start_ms").alias("first_start_ms"),
                F.max("end_ms").alias("last_end_ms")))


def visit_days(v: DataFrame) -> DataFrame:
    """One row per (visit, UTC day it touches), with ``day_start`` in ms."""
    d0, d1 = floor_div(F.col("start_ms"), DAY_MS), floor_div(F.col("end_ms"), DAY_MS)
    return v.withColumn("_day", F.explode(F.sequence(d0, d1))) \
            .withColumn("day_start", F.col("_day") * DAY_MS) \
            .withColumn("day", F.date_from_unix_date(F.col("_day").cast("int")))


def user_daily_dwell(periods: DataFrame) -> DataFrame:
    """Per person and UTC day: visits touching the day and the time present
    that day, visits crossing midnight being split."""
    days = visit_days(visits(periods).where(F.col("user_id").isNotNull()))
    dwell = (F.least("end_ms", F.col("day_start") + DAY_MS)
             - F.greatest("start_ms", "day_start"))
    return days.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(dwell).alias("dwell_ms"))


def daily_unique_visitors(periods: DataFrame) -> DataFrame:
    """Distinct people and visits per room and UTC day touched."""
    v = visits(periods).where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull())
    return visit_days(v).groupBy("room_id", "day").agg(
        F.countDistinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("visits"))


def room_transitions(periods: DataFrame) -> DataFrame:
    """Counts of moves from one visit's room to the same person's next visit's
    room (visits ordered by start, then corr_id).

    Ordering a person's whole history in one window would put a shared badge
    with a large share of all visits into one task.  The order is instead
    taken inside (person, start hour) buckets, and the first visit of each
    bucket gets its predecessor from the last visit of the person's previous
    non-empty bucket, found on a small per-bucket summary.
    """
    v = (visits(periods).where(F.col("user_id").isNotNull())
         .select("user_id", "corr_id", "room_id", "start_ms",
                 floor_to(F.col("start_ms"), HOUR_MS).alias("_b")))
    inner = Window.partitionBy("user_id", "_b").orderBy("start_ms", "corr_id")
    v = (v.withColumn("_prev", F.lag("room_id").over(inner))
          .withColumn("_rn", F.row_number().over(inner)))
    last = (v.groupBy("user_id", "_b")
            .agg(F.max_by("room_id", F.struct("start_ms", "corr_id")).alias("_last")))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_b")))
             .select("user_id", "_b", "_carry"))
    moves = (v.join(carry, ["user_id", "_b"], "left")
             .select("user_id", "room_id",
                     F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev")).alias("from_room")))
    return (moves.where(F.col("from_room").isNotNull() & F.col("room_id").isNotNull())
            .groupBy("from_room", F.col("room_id").alias("to_room"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users")))


def current_room_headcount(periods: DataFrame, at_ms: int) -> DataFrame:
    """People present in each room at instant ``at_ms``, counting those who
    entered and have not left."""
    at = F.lit(at_ms).cast("bigint")
    present = periods.where(F.col("start_ms").isNotNull() & (F.col("start_ms") <= at)
                            & (F.col("end_ms").isNull() | (F.col("end_ms") >= at)))
    return present.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("people"), F.countDistinct("user_id").alias("users"))


def room_dwell_percentiles(periods: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile visit length per room (the smallest
    length with at least ceil(p*n) lengths at or below it)."""
    v = visits(periods).where(F.col("room_id").isNotNull()).select("room_id", duration().alias("d"))
    q = exact_quantiles(v, ["room_id"], "d", {"p50_ms": 50, "p90_ms": 90})
    return q.select("room_id", F.col("n").alias("visits"), "p50_ms", "p90_ms")


def visit_duration_histogram(periods: DataFrame) -> DataFrame:
    """Visits per room and duration class (minute edges 0, 5, 15, 30, 60,
    120, 480, 1440; each class up to the next edge, exclusive)."""
    bucket = F.lit(None).cast("int")
    for edge in DURATION_EDGES_MIN:  # ascending: the last edge reached wins
        bucket = F.when(duration() >= edge * 60_000, F.lit(edge)).otherwise(bucket)
    return (visits(periods).select("room_id", bucket.alias("bucket_lo_min"))
            .groupBy("room_id", "bucket_lo_min").agg(F.count(F.lit(1)).alias("visits")))


def user_favourite_room(periods: DataFrame) -> DataFrame:
    """The room where each person spent the most time (ties: smallest room
    id in binary order), with that total."""
    per_room = (visits(periods).where(F.col("user_id").isNotNull() & F.col("room_id").isNotNull())
                .groupBy("user_id", "room_id").agg(F.sum(duration()).alias("total_ms")))
    best = F.min_by(F.struct("room_id", "total_ms"), F.struct(-F.col("total_ms"), F.col("room_id")))
    return (per_room.groupBy("user_id").agg(best.alias("_b"))
            .select("user_id", "_b.room_id", "_b.total_ms"))
