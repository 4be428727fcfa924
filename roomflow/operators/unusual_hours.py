"""Hours in which a room was fuller or emptier than it usually is at that time of the week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.timeline import array_sum
from roomflow.operators.forecast import slot_of_week
from roomflow.operators.series import densify_timelines

MIN_SCORE = 3.0
# Unusual is at most about one hour in a hundred of a room, however uneven its use.
USUAL_SHARE = 0.992


def compared_hours(timelines: DataFrame) -> DataFrame:
    """Every hour between a room's first and last: its ``person_minutes`` beside
    the median and the mean of the same hour in all other weeks.  ``other_weeks``
    is 0, and both are the hour's own value, where there is no other week.
    """
    hours = densify_timelines(timelines).select("room_id", "hour_ms", array_sum(F.col("occupancies")).alias("person_minutes"))
    slots = (hours.groupBy("room_id", slot_of_week(F.col("hour_ms")))
             .agg(F.collect_list(F.struct("hour_ms", "person_minutes")).alias("_hours"), F.sum("person_minutes").alias("_sum"))
             .withColumn("_sorted", F.array_sort("_hours.person_minutes")))
    each = slots.select("room_id", "_sorted", "_sum", F.inline("_hours"))
    others = F.size("_sorted") - 1
    own = F.array_position("_sorted", F.col("person_minutes")) - 1

    def other(position):
        """The value at ``position`` of the sorted ones without the hour's own."""
        return F.get("_sorted", (position + (position >= own).cast("int")).cast("int"))

    median = (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2
    return each.select("room_id", "hour_ms", "person_minutes", others.alias("other_weeks"),
                       F.when(others > 0, median).otherwise(F.col("person_minutes")).alias("expected_minutes"),
                       F.when(others > 0, (F.col("_sum") - F.col("person_minutes")) / others).otherwise(F.col("person_minutes")).alias("_mean"))


def unusual_room_hours(timelines: DataFrame) -> DataFrame:
    """``room_id, hour_ms, person_minutes, expected_minutes`` of the hours that stand out.

    The expected value is the median of the same hour in the room's other weeks, so
    one odd week doesn't spoil it.  How far an hour may differ grows with the square
    root of what is usual, as counts of visits do, times the room's own unevenness:
    its squared differences by its use, leaving out the largest hundredth.  An hour is
    listed where it differs by ``MIN_SCORE`` times that, and more than ``USUAL_SHARE``
    of the room's hours do.  Hours without another week to compare with never are.
    """
    room = Window.partitionBy("room_id").orderBy("hour_ms").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    off = F.abs(F.col("person_minutes") - F.col("expected_minutes"))
    rate = F.greatest("expected_minutes", "_mean")
    usual = F.col("_off") <= F.col("_most")
    uneven = F.sum(F.when(usual, F.col("_off") * F.col("_off"))).over(room) / F.greatest(F.sum(F.when(usual, F.col("_rate"))).over(room) * 1.5, F.lit(1.0))
    # The median of few weeks is itself uncertain.
    spread = F.sqrt(F.col("_uneven") * (F.col("_rate") + F.col("_uneven")) * (1 + 1.5 / F.greatest("other_weeks", F.lit(1))))
    return (compared_hours(timelines).withColumns({"_off": off, "_rate": rate})
            .withColumn("_most", F.percentile("_off", F.lit(0.99)).over(room))
            .withColumn("_uneven", F.greatest(uneven, F.lit(1.0)))
            .withColumn("_score", F.col("_off") / spread)
            .withColumn("_limit", F.greatest(F.percentile("_score", F.lit(USUAL_SHARE)).over(room), F.lit(MIN_SCORE)))
            .where(F.col("_score") > F.col("_limit"))
            .select("room_id", "hour_ms", "person_minutes", "expected_minutes"))
