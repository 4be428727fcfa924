"""Data-quality reports over raw events: repeats, anomalies and lateness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, hour_floor
from roomflow.operators.periods import is_enter

BLOCK_ROWS = 1_000_000
EVENT_CONTENT = ["corr_id", "event_type", "user_id", "room_id", "time_ms"]
EVENT_COLUMNS = ["seq", "batch_id", "received_at", "event_id", *EVENT_CONTENT]


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids that arrived more than once: copies, seq range and whether
    all copies agree (nulls counting as equal values)."""
    content = F.struct(*EVENT_CONTENT)
    return (events.groupBy("event_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                F.min(content).alias("_lo"),
                F.max(content).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("event_id", "copies", "first_seq", "last_seq",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def dedup_events(events: DataFrame, columns=EVENT_COLUMNS) -> DataFrame:
    """Each event id's first arrival (smallest seq), all columns unchanged."""
    first = F.min_by(F.struct(*columns), "seq")
    return events.groupBy("event_id").agg(first.alias("_f")).select(
        *[F.col("_f").getField(c).alias(c) for c in columns])


def hourly_arrivals(events: DataFrame) -> DataFrame:
    """Arrivals, departures and untyped events per room and UTC hour, each
    event id counted once (first arrival)."""
    first = dedup_events(events, ["seq", "event_id", "event_type", "room_id", "time_ms"])
    t = F.col("event_type")
    return (first.groupBy("room_id", hour_floor(F.col("time_ms")).alias("hour_ms")).agg(
        F.count_if(t == "ENTER").alias("arrivals"),
        F.count_if(t == "LEAVE").alias("departures"),
        F.count_if(t.isNull()).alias("untyped")))


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per badge: first and last event time, distinct events and rooms."""
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"),
        F.countDistinct("event_id").alias("events"),
        F.countDistinct("room_id").alias("rooms")))


def period_anomalies(events: DataFrame, order: str = "seq") -> DataFrame:
    """(corr_id, issue) for every issue that applies: no_enter, no_leave,
    inverted, over_24h, room_conflict, user_conflict, repeated_bound.

    One aggregation per corr_id computes the fold and the conflict
    indicators together (min and max of the non-null values differ exactly
    when they are not all equal), so there is a single shuffle.
    """
    enter = is_enter(F.col("event_type"))
    t_in = F.when(enter, F.col("time_ms"))
    t_out = F.when(~enter, F.col("time_ms"))
    agg = events.groupBy("corr_id").agg(
        F.max_by("time_ms", F.when(enter, F.col(order))).alias("start_ms"),
        F.max_by("time_ms", F.when(~enter, F.col(order))).alias("end_ms"),
        F.min("room_id").alias("_r0"), F.max("room_id").alias("_r1"),
        F.min("user_id").alias("_u0"), F.max("user_id").alias("_u1"),
        F.min(t_in).alias("_i0"), F.max(t_in).alias("_i1"),
        F.min(t_out).alias("_o0"), F.max(t_out).alias("_o1"))
    s, e = F.col("start_ms"), F.col("end_ms")
    checks = [
        ("no_enter", s.isNull()),
        ("no_leave", e.isNull()),
        ("inverted", e < s),
        ("over_24h", (e - s) > DAY_MS),
        ("room_conflict", F.col("_r0") != F.col("_r1")),
        ("user_conflict", F.col("_u0") != F.col("_u1")),
        ("repeated_bound", (F.col("_i0") != F.col("_i1")) | (F.col("_o0") != F.col("_o1"))),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (agg.select("corr_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows with a smaller
    ``order`` (null for the first row).  ``order`` must be a unique integer.

    Rows fall into blocks of ``BLOCK_ROWS`` consecutive numbers, so no block
    holds more rows than that.  Inside a block a window takes the running
    maximum; that of all earlier blocks comes from a summary with one row each.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / BLOCK_ROWS))
    inner = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy("_block").agg(F.max(value).alias("_newest"))
              .select("_block", F.max("_newest").over(earlier).alias("_before")))
    return (blocks.withColumn("_inner", F.max(value).over(inner)).join(before, "_block")
            .withColumn(out, F.greatest("_inner", "_before")).drop("_block", "_inner", "_before"))


def late_event_report(events: DataFrame, allowed_ms: int = 3_600_000) -> DataFrame:
    """Per micro-batch: events, events later than ``allowed_ms`` behind the
    newest event time already seen (by arrival order), and the largest
    lateness.  Re-sent copies count as rows."""
    newest = running_max_before(events.select("batch_id", "seq", "time_ms"), "seq", "time_ms", "_newest")
    lateness = (F.when(F.col("_newest").isNull(), F.lit(0))
                .otherwise(F.greatest(F.col("_newest") - F.col("time_ms"), F.lit(0))))
    return (newest.select("batch_id", lateness.cast("bigint").alias("_late"))
            .groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("_late") > allowed_ms).alias("late_events"),
                F.max("_late").alias("max_lateness_ms")))
