"""Distinct visitors over any range of days, from one small summary per room and day.

A summary is a sketch of the day's visitors.  Sketches of several days merge into
one, in which a person who came on several days counts once, so any range is
answered without the events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.operators.periods import visits
from roomflow.operators.visits import visit_days

# 2 ** 13 registers: a relative standard error of about 1%.
SKETCH_SIZE = 13


def visitor_summaries(periods: DataFrame) -> DataFrame:
    """``room_id, day, visitors`` with a sketch of the people in each named room on
    every UTC day with a visitor."""
    v = visits(periods).where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull())
    return visit_days(v).groupBy("room_id", "day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("visitors"))


def add_summaries(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Stored summaries with those of further visits, of new days or old ones."""
    return stored.unionByName(more).groupBy("room_id", "day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitors_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``room_id, visitors``: estimated distinct people per room from ``first_day``
    to ``last_day``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy("room_id").agg(_estimate(F.hll_union_agg("visitors")).alias("visitors"))


def trailing_visitors(summaries: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For every summary, the estimated distinct people of the room over the last
    ``n`` days up to its own, as ``visitors_<n>d``.

    Each day's sketch goes to the days whose range holds it, at most the longest
    span of them, and is merged there.
    """
    longest = max(spans)
    reached = summaries.select("room_id", F.col("day").alias("_from"), "visitors", F.explode(
        F.sequence(F.lit(0), F.lit(longest - 1))).alias("_age")).withColumn("day", F.date_add("_from", F.col("_age")))
    merged = reached.groupBy("room_id", "day").agg(
        F.max((F.col("_age") == 0).cast("int")).alias("_visited"),
        *[_estimate(F.hll_union_agg(F.when(F.col("_age") < n, F.col("visitors")))).alias(f"visitors_{n}d") for n in spans])
    return merged.where("_visited = 1").drop("_visited")


def _estimate(sketch):
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("double")
