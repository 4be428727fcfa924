"""Occupancy forecasting from past minute counts.

The model is a seasonal profile: a room's occupancy in a coming hour is
predicted from the same weekday and hour of day in past weeks, weighting
recent weeks more (exponential decay).  Hours without a timeline row are
observed zeros between a room's first and last counted hour.  Everything is
a grouped aggregation over (room, weekday, hour of day), so the cost grows
with the hours of history, not with events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS
from roomflow.functions.timeline import array_sum
from roomflow.operators.series import densify_timelines

WEEK_MS = 7 * 24 * HOUR_MS
HOURS_PER_WEEK = 168


def slot_of_week(hour: F.Column) -> F.Column:
    """Hour of the week, 0..167, in UTC (epoch day 0 was a Thursday; the
    offset is irrelevant as long as it is applied consistently)."""
    return F.pmod((hour / HOUR_MS).cast("bigint"), F.lit(HOURS_PER_WEEK))


def hourly_history(timelines: DataFrame) -> DataFrame:
    """Mean occupancy of every room-hour, gaps filled with zeros."""
    dense = densify_timelines(timelines)
    return dense.select("room_id", "hour_ms",
                        (array_sum(F.col("occupancies")) / 60.0).alias("mean_occupancy"))


def fit_profile(history: DataFrame, as_of_ms: int, decay: float = 0.5) -> DataFrame:
    """Per (room, hour of week): decayed mean occupancy and history depth, from
    the hours up to ``as_of_ms``."""
    past = history.where(F.col("hour_ms") <= as_of_ms)
    weight = F.pow(F.lit(decay), F.floor((F.lit(as_of_ms) - F.col("hour_ms")) / WEEK_MS))
    return (past.groupBy("room_id", slot_of_week(F.col("hour_ms")).alias("_slot"))
            .agg((F.sum(weight * F.col("mean_occupancy")) / F.sum(weight)).alias("forecast_occupancy"),
                 F.count(F.lit(1)).alias("history_weeks")))


def occupancy_forecast(timelines: DataFrame, horizon_hours: int = HOURS_PER_WEEK,
                       decay: float = 0.5, as_of_ms: int | None = None) -> DataFrame:
    """Forecast of mean minute occupancy for the ``horizon_hours`` hours after
    ``as_of_ms``, the same for all rooms; by default the last counted hour of
    any room."""
    if as_of_ms is None:
        as_of_ms = timelines.agg(F.max("hour_ms")).first()[0] or 0
    as_of_ms -= as_of_ms % HOUR_MS
    profile = fit_profile(hourly_history(timelines), as_of_ms, decay)
    hours = F.sequence(F.lit(as_of_ms + HOUR_MS), F.lit(as_of_ms + horizon_hours * HOUR_MS), F.lit(HOUR_MS).cast("bigint"))
    ahead = (profile.select("room_id").distinct().select("room_id", F.explode(hours).alias("hour_ms"))
             .withColumn("_slot", slot_of_week(F.col("hour_ms"))))
    same = ahead["room_id"].eqNullSafe(profile["room_id"]) & (ahead["_slot"] == profile["_slot"])
    return (ahead.join(profile, same, "left")
            .select(ahead["room_id"], "hour_ms",
                    F.coalesce("forecast_occupancy", F.lit(0.0)).alias("forecast_occupancy"),
                    F.coalesce("history_weeks", F.lit(0)).cast("bigint").alias("history_weeks")))
