"""Moves of people between rooms, and how many to expect in the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, HOUR_MS, floor_div, hour_floor
from roomflow.operators.forecast import HOURS_PER_WEEK, slot_of_week
from roomflow.operators.periods import visits
from roomflow.operators.sessions import SESSION_GAP_MS

# A room's own rhythm replaces the common one once it has far more moves than this.
PRIOR_MOVES = 10


def with_previous_visit(periods: DataFrame) -> DataFrame:
    """Every person's visits with ``previous_room``, that of the visit before, and
    ``ended_ms``, when the last of all visits before ended.

    Visits are ordered by start, then corr_id.  They are compared within a person's
    day; only one row per day is carried over to the next, so a badge that thousands
    share never brings all its visits into one task.
    """
    v = (visits(periods).where(F.col("user_id").isNotNull()).select("user_id", "corr_id", "room_id", "start_ms", "end_ms")
         .withColumn("_day", floor_div(F.col("start_ms"), DAY_MS)))
    order = F.struct("start_ms", "corr_id")
    days = v.groupBy("user_id", "_day").agg(F.max_by(F.struct("room_id"), order).alias("_last"), F.max("end_ms").alias("_end"))
    before = Window.partitionBy("user_id").orderBy("_day")
    carried = days.select("user_id", "_day", F.lag("_last").over(before).alias("_last"),
                          F.max("_end").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("_end"))
    today = Window.partitionBy("user_id", "_day").orderBy("start_ms", "corr_id")
    own = v.withColumns({"_room": F.lag(F.struct("room_id")).over(today),
                         "_ended": F.max("end_ms").over(today.rowsBetween(Window.unboundedPreceding, -1))})
    return own.join(carried, ["user_id", "_day"]).select(
        "user_id", "corr_id", "room_id", "start_ms", "end_ms", F.coalesce("_room", "_last")["room_id"].alias("previous_room"),
        F.greatest("_ended", "_end").alias("ended_ms"))


def hourly_moves(periods: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``from_room, to_room, hour_ms, people``: distinct people who went from one
    named room to another within a session, by the hour they arrived in."""
    moved = (with_previous_visit(periods)
             .where((F.col("start_ms") - F.col("ended_ms") < gap_ms) & (F.col("previous_room") != F.col("room_id"))))
    return (moved.groupBy(F.col("previous_room").alias("from_room"), F.col("room_id").alias("to_room"), hour_floor(F.col("start_ms")).alias("hour_ms"))
            .agg(F.countDistinct("user_id").alias("people")))


def _hours(first_ms: int, count: int) -> Column:
    return F.explode(F.sequence(F.lit(first_ms).cast("bigint"), F.lit(first_ms + (count - 1) * HOUR_MS).cast("bigint"), F.lit(HOUR_MS).cast("bigint")))


def forecast_moves(moves: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """Expected people for every pair of rooms with a move, in each of the 168 hours
    after ``last_ms``, from the ``moves`` of the hours ``first_ms`` to ``last_ms``.

    A pair's average per hour is spread over the week by the rhythm of the room
    that people leave: its moves in each hour of the week, shrunk towards the
    rhythm of all rooms by ``PRIOR_MOVES``.
    """
    spark = moves.sparkSession
    n_hours = (last_ms - first_ms) // HOUR_MS + 1
    slots = (spark.range(1).select(_hours(first_ms, n_hours).alias("hour_ms"))
             .groupBy(slot_of_week(F.col("hour_ms")).alias("slot")).agg(F.count("*").alias("n_hours")))
    week = spark.range(HOURS_PER_WEEK).select(F.col("id").alias("slot")).join(slots, "slot", "left").fillna(0, ["n_hours"])
    by_slot = moves.groupBy("from_room", slot_of_week(F.col("hour_ms")).alias("slot")).agg(F.sum("people").alias("people"))
    total = moves.agg(F.sum("people")).first()[0] or 0
    common = (week.join(by_slot.groupBy("slot").agg(F.sum("people").alias("people")), "slot", "left")
              .select("slot", "n_hours", ((F.coalesce("people", F.lit(0)) + 0.5) / (F.col("n_hours") * (total / n_hours) + 0.5)).alias("common")))

    pairs = moves.groupBy("from_room", "to_room").agg((F.sum("people") / n_hours).alias("mean"))
    rooms = pairs.groupBy("from_room").agg(F.sum("mean").alias("room_mean"))
    usual = F.col("room_mean") * F.col("n_hours") * F.col("common")
    every_slot = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_WEEK - 1).cast("bigint")))
    rhythm = (rooms.withColumn("slot", every_slot).join(F.broadcast(common), "slot").join(by_slot, ["from_room", "slot"], "left")
              .select("from_room", "slot", (F.col("common") * (F.coalesce("people", F.lit(0)) + PRIOR_MOVES) / (usual + PRIOR_MOVES)).alias("rhythm")))
    ahead = spark.range(1).select(_hours(last_ms + HOUR_MS, HOURS_PER_WEEK).alias("hour_ms")).withColumn("slot", slot_of_week(F.col("hour_ms")))
    return (pairs.join(rhythm, "from_room").join(F.broadcast(ahead), "slot")
            .select("from_room", "to_room", "hour_ms", (F.col("mean") * F.col("rhythm")).alias("expected_people")))


def _span(periods: DataFrame) -> tuple[int, int] | None:
    """First and last hour in which a visit starts."""
    first, last = visits(periods).where(F.col("user_id").isNotNull()).agg(
        hour_floor(F.min("start_ms")), hour_floor(F.max("start_ms"))).first()
    return None if first is None else (first, last)


def room_move_forecast(periods: DataFrame) -> DataFrame:
    """Expected people moving between each two rooms in each hour of the week after
    the latest visit."""
    return forecast_moves(hourly_moves(periods), *(_span(periods) or (0, 0)))


def move_forecast_error(periods: DataFrame) -> DataFrame:
    """How well the last 168 hours would have been forecast: ``people`` who moved,
    the forecast's ``error`` and the ``mean_error`` of each pair's plain average.
    Both are Poisson deviances; smaller is better."""
    first, last = _span(periods) or (0, 0)
    cut = last - HOURS_PER_WEEK * HOUR_MS
    past = hourly_moves(periods.where(F.col("start_ms") < cut + HOUR_MS))
    plain = past.groupBy("from_room", "to_room").agg((F.sum("people") / ((cut - first) // HOUR_MS + 1)).alias("mean"))
    both = (forecast_moves(past, first, cut).join(plain, ["from_room", "to_room"])
            .join(hourly_moves(periods), ["from_room", "to_room", "hour_ms"], "left").fillna(0, ["people"]))

    def deviance(expected: str) -> Column:
        y, f = F.col("people"), F.col(expected)
        return F.sum(F.when(y > 0, y * F.log(y / f) - y + f).otherwise(f))

    return both.agg(F.sum("people").alias("people"), deviance("expected_people").alias("error"), deviance("mean").alias("mean_error"))
