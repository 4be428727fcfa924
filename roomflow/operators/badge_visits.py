"""Visits from badge events that carry no correlation id.

The events of one person in one room are taken in the order of time.  An entry and
the exit right after it make a visit; what is left over is half a visit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, floor_div
from roomflow.operators.periods import is_enter


def visits_without_correlation_ids(events: DataFrame) -> DataFrame:
    """``user_id, room_id, start_ms, end_ms`` from ``events (user_id, room_id,
    event_type, time_ms)``.

    Each event is in exactly one row: an entry directly followed by an exit with
    it, every other entry without an end and every other exit without a start.  At
    the same time an entry comes first.  Repeated events count once, events without
    a person or room do not count, and the order of arrival changes nothing.

    Neighbours are found within a day; only one row per day is compared with the
    next day's, so a shared badge is never sorted as a whole.
    """
    keys = ["user_id", "room_id"]
    rows = (events.where(F.col("user_id").isNotNull() & F.col("room_id").isNotNull())
            .select(*keys, "time_ms", (~is_enter(F.col("event_type"))).alias("exit")).distinct()
            .withColumns({"_day": floor_div(F.col("time_ms"), DAY_MS), "_event": F.struct("time_ms", "exit")}))
    today, days = Window.partitionBy(*keys, "_day").orderBy("_event"), Window.partitionBy(*keys).orderBy("_day")
    around = (rows.groupBy(*keys, "_day").agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"))
              .select(*keys, "_day", F.lead("_first").over(days).alias("_after"), F.lag("_last").over(days).alias("_before")))
    known = (rows.withColumns({"_next": F.lead("_event").over(today), "_previous": F.lag("_event").over(today)})
             .join(around, [*keys, "_day"])
             .withColumns({"_next": F.coalesce("_next", "_after"), "_previous": F.coalesce("_previous", "_before")}))
    ended = F.when(F.col("_next.exit"), F.col("_next.time_ms"))
    alone = F.coalesce(F.col("_previous.exit"), F.lit(True))
    return known.where(~F.col("exit") | alone).select(
        *keys, F.when(~F.col("exit"), F.col("time_ms")).alias("start_ms"),
        F.when(F.col("exit"), F.col("time_ms")).otherwise(ended).alias("end_ms"))
