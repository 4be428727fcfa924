"""Routes through several rooms that different people take."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, floor_div
from roomflow.operators.moves import with_previous_visit
from roomflow.operators.sessions import SESSION_GAP_MS
from roomflow.session import written_once

MIN_ROOMS = 3


def path_steps(periods: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``user_id, session, step, room_id``: the rooms each person went through.

    Steps are numbered per person.  Two rooms were entered directly after each
    other in one session where their numbers differ by one; a new session and a
    visit without a room leave a number out.  Visits are numbered within a
    person's day and shifted by the days before, as in ``with_previous_visit``.
    """
    opens = F.col("ended_ms").isNull() | (F.col("start_ms") - F.col("ended_ms") >= gap_ms)
    cut = opens | F.col("previous_room").isNull()
    entered = F.col("room_id").isNotNull() & (cut | (F.col("previous_room") != F.col("room_id")))
    advance = F.when(entered, F.when(cut, 2).otherwise(1)).otherwise(0)
    v = (with_previous_visit(periods).withColumn("_day", floor_div(F.col("start_ms"), DAY_MS))
         .withColumns({"_entered": entered, "_opens": opens.cast("int"), "_advance": advance}))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (v.groupBy("user_id", "_day").agg(F.sum("_opens").alias("_o"), F.sum("_advance").alias("_a"))
            .select("user_id", "_day", F.coalesce(F.sum("_o").over(earlier), F.lit(0)).alias("_sessions_before"),
                    F.coalesce(F.sum("_a").over(earlier), F.lit(0)).alias("_steps_before")))
    today = Window.partitionBy("user_id", "_day").orderBy("start_ms", "corr_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = v.withColumns({"_session": F.sum("_opens").over(today), "_step": F.sum("_advance").over(today)})
    return (numbered.where("_entered").join(days, ["user_id", "_day"])
            .select("user_id", (F.col("_session") + F.col("_sessions_before")).alias("session"),
                    (F.col("_step") + F.col("_steps_before")).alias("step"), "room_id"))


def _taken_by(runs: DataFrame, min_people: int) -> DataFrame:
    """``runs`` of the routes that ``min_people`` took, with ``people`` and ``sessions``."""
    counts = (runs.select("route", "user_id", "session").distinct()
              .groupBy("route", "user_id").agg(F.count("*").alias("_n"))
              .groupBy("route").agg(F.count("*").alias("people"), F.sum("_n").alias("sessions"))
              .where(F.col("people") >= min_people))
    return written_once(runs.join(counts, "route"))


def frequent_room_routes(periods: DataFrame, min_people: int = 3) -> DataFrame:
    """Every run of three or more rooms that at least ``min_people`` people took:
    ``route, people, sessions``.

    A route can only be frequent if the routes one room shorter at both its ends
    are, so each round lengthens the frequent ones by a room and counts again.
    Long paths therefore never unfold into all their parts.
    """
    runs = _taken_by(path_steps(periods).select("user_id", "session", "step", F.array("room_id").alias("route")), min_people)
    found, n_rooms = [], 1
    while n_rooms < MIN_ROOMS or not runs.isEmpty():
        if n_rooms >= MIN_ROOMS:
            found.append(runs.select("route", "people", "sessions").distinct())
        following = runs.select("user_id", (F.col("step") - 1).alias("step"), F.element_at("route", -1).alias("_next"))
        longer = (runs.drop("people", "sessions").join(following, ["user_id", "step"])
                  .withColumn("route", F.array_append("route", F.col("_next"))).drop("_next"))
        runs, n_rooms = _taken_by(longer, min_people), n_rooms + 1
    return reduce(DataFrame.unionByName, found, runs.select("route", "people", "sessions"))
