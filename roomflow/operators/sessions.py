"""A person's visits joined into sessions, and exits that were never recorded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, floor_div
from roomflow.operators.periods import open_periods, visits
from roomflow.operators.visits import room_dwell_percentiles

SESSION_GAP_MS = 600_000
MIN_ROOM_VISITS = 30


def _number_runs(rows: DataFrame, keys: list[str], order: list[str], end: str, gap_ms: int, name: str) -> DataFrame:
    """Number the runs of rows, in ``order``, whose starts lie less than
    ``gap_ms`` after everything before them has ended."""
    in_order = Window.partitionBy(*keys).orderBy(*order)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col(order[0]) - before >= gap_ms).cast("int"), F.lit(0))
    return (rows.withColumn("_opens", opens)
            .withColumn(name, F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens"))


def visit_sessions(periods: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: visits of a person that overlap, touch or follow
    each other within ``gap_ms``, with the rooms in the order they were entered.

    Visits are first joined per person and day.  What is left of a day is at most
    one row per room and gap, so a badge that thousands share never brings all
    its visits into one task.
    """
    v = visits(periods).where(F.col("user_id").isNotNull()).withColumn("_day", floor_div(F.col("start_ms"), DAY_MS))
    days = _number_runs(v, ["user_id", "_day"], ["start_ms", "corr_id"], "end_ms", gap_ms, "_run")
    stays = days.groupBy("user_id", "_day", "_run", "room_id").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.count(F.lit(1)).alias("visits"))
    sessions = _number_runs(stays, ["user_id"], ["start_ms", "room_id"], "end_ms", gap_ms, "_session")
    entered = F.array_sort(F.collect_list(F.when(F.col("room_id").isNotNull(), F.struct("start_ms", "room_id"))))
    return (sessions.groupBy("user_id", "_session").agg(
                F.min("start_ms").alias("session_start_ms"), F.max("end_ms").alias("session_end_ms"),
                F.sum("visits").alias("visits"), F.array_distinct(F.transform(entered, lambda x: x["room_id"])).alias("rooms"))
            .drop("_session"))


def estimate_missing_exits(periods: DataFrame) -> DataFrame:
    """Open periods with an estimated exit: the start plus the median visit of
    the room, or of all rooms where it has fewer than ``MIN_ROOM_VISITS``."""
    by_room = (room_dwell_percentiles(periods).where(F.col("visits") >= MIN_ROOM_VISITS)
               .select("room_id", F.col("p50_ms").alias("_stay")))
    overall = room_dwell_percentiles(periods.withColumn("room_id", F.lit("all"))).select("p50_ms").first()
    stay = F.round(F.coalesce("_stay", F.lit(float(overall[0]) if overall else 0.0))).cast("bigint")
    return (open_periods(periods).join(by_room, "room_id", "left")
            .select("corr_id", "user_id", "room_id", "start_ms", (F.col("start_ms") + stay).alias("end_ms")))


def missing_exit_error(periods: DataFrame) -> DataFrame:
    """How far estimated exits are off: hides the exits of a fifth of all visits,
    chosen by a hash, and estimates them from the rest.  Returns the number of
    ``visits`` judged, the mean absolute ``error_ms`` and, to compare, the
    ``median_error_ms`` of adding one median to every start."""
    hidden = F.pmod(F.xxhash64("corr_id"), F.lit(5)) == 0
    known = visits(periods)
    shown = known.withColumn("end_ms", F.when(~hidden, F.col("end_ms")))
    overall = room_dwell_percentiles(shown.withColumn("room_id", F.lit("all"))).select("p50_ms").first()
    median = F.lit(float(overall[0]) if overall else 0.0)
    truth = known.where(hidden).select("corr_id", F.col("end_ms").alias("_true"))
    return (estimate_missing_exits(shown).join(truth, "corr_id")
            .agg(F.count("*").alias("visits"), F.avg(F.abs(F.col("end_ms") - F.col("_true"))).alias("error_ms"),
                 F.avg(F.abs(F.col("start_ms") + median - F.col("_true"))).alias("median_error_ms")))
