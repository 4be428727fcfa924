"""Reports over hourly timelines.  Each timeline row carries its own
summary (sum, peak, occupied minutes) computed with array expressions, so
the reports aggregate one pre-summarised row per room-hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, day_of
from roomflow.functions.timeline import array_sum, count_above, first_index_of_max


def with_hour_summary(timelines: DataFrame) -> DataFrame:
    occ = F.col("occupancies")
    return timelines.select(
        "room_id", "hour_ms", "occupancies",
        array_sum(occ).alias("person_minutes"),
        F.array_max(occ).alias("peak"),
        first_index_of_max(occ).alias("_peak_slot"),
        count_above(occ, 0).alias("occupied_minutes"),
    )


def hourly_occupancy_stats(timelines: DataFrame) -> DataFrame:
    """Per room-hour: person-minutes, peak, mean occupancy, occupied minutes."""
    s = with_hour_summary(timelines)
    return s.select("room_id", "hour_ms", "person_minutes", "peak",
                    (F.col("person_minutes") / 60.0).alias("mean_occupancy"),
                    F.col("occupied_minutes").cast("int").alias("occupied_minutes"))


def room_peak_occupancy(timelines: DataFrame) -> DataFrame:
    """Per room: peak minute count, the first minute it was reached,
    person-minutes and number of timeline rows."""
    s = with_hour_summary(timelines).withColumn(
        "_peak_minute", F.col("hour_ms") + F.col("_peak_slot").cast("bigint") * MINUTE_MS)
    best = F.max(F.struct(F.col("peak"), (-F.col("_peak_minute")).alias("_neg")))
    return (s.groupBy("room_id").agg(
                best.alias("_best"),
                F.sum("person_minutes").alias("person_minutes"),
                F.count(F.lit(1)).alias("hours"))
            .select("room_id", F.col("_best.peak").alias("peak"),
                    (-F.col("_best._neg")).alias("peak_minute_ms"),
                    "person_minutes", "hours"))


def daily_room_utilisation(timelines: DataFrame) -> DataFrame:
    """Per room and UTC day: person-minutes, peak, minutes with anyone present."""
    s = with_hour_summary(timelines)
    return (s.groupBy("room_id", day_of(F.col("hour_ms")).alias("day"))
            .agg(F.sum("person_minutes").alias("person_minutes"),
                 F.max("peak").alias("peak"),
                 F.sum("occupied_minutes").cast("bigint").alias("occupied_minutes")))


def room_person_minutes(timelines: DataFrame) -> DataFrame:
    return (with_hour_summary(timelines).where(F.col("room_id").isNotNull())
            .groupBy("room_id").agg(F.sum("person_minutes").alias("person_minutes")))


def busiest_rooms_top_k(timelines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rooms with most person-minutes (ties: smaller room id),
    ranked 1..k.  The limit is applied as a distributed top-k before the
    ranking, so only ``k`` rows reach the final single-partition step."""
    order = [F.col("person_minutes").desc(), F.col("room_id").asc()]
    top = room_person_minutes(timelines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "room_id", "person_minutes")


def busiest_hours_per_room(timelines: DataFrame, k: int = 3) -> DataFrame:
    """Each room's ``k`` hours with the most person-minutes (ties: earlier
    hour).  The rank filter lets Spark keep a top-k per room before the
    shuffle."""
    w = Window.partitionBy("room_id").orderBy(F.col("person_minutes").desc(), F.col("hour_ms").asc())
    s = with_hour_summary(timelines).where(F.col("room_id").isNotNull())
    return (s.select("room_id", "hour_ms", "person_minutes",
                     F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k)
            .select("room_id", "rank", "hour_ms", "person_minutes"))


def weekly_occupancy_profile(timelines: DataFrame) -> DataFrame:
    """Per room, weekday (1 = Monday) and UTC hour of day: hours with data,
    mean minute occupancy over them and peak."""
    s = with_hour_summary(timelines)
    weekday = (F.weekday(day_of(F.col("hour_ms"))) + 1).cast("int")
    hod = (F.pmod(F.col("hour_ms"), F.lit(DAY_MS).cast("bigint")) / HOUR_MS).cast("int")
    return (s.groupBy("room_id", weekday.alias("weekday"), hod.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.sum("person_minutes").alias("_pm"),
                 F.max("peak").alias("peak"))
            .select("room_id", "weekday", "hour_of_day", "hours",
                    (F.col("_pm") / (F.col("hours") * 60.0)).alias("avg_occupancy"), "peak"))


def occupancy_histogram(timelines: DataFrame) -> DataFrame:
    """Per room: how many counted minutes had each occupancy level (minutes
    of hours without a row are not counted)."""
    return (timelines.select("room_id", F.explode("occupancies").alias("occupancy"))
            .groupBy("room_id", "occupancy").agg(F.count(F.lit(1)).alias("minutes")))


def room_capacity_alerts(timelines: DataFrame, capacities: DataFrame) -> DataFrame:
    """Every minute in which a room held more people than its capacity."""
    known = capacities.where(F.col("capacity").isNotNull()).select("room_id", "capacity")
    over = timelines.join(known, "room_id").where(F.array_max("occupancies") > F.col("capacity"))
    return (over.select("room_id", "hour_ms", "capacity", F.posexplode("occupancies").alias("_minute", "occupancy"))
            .where(F.col("occupancy") > F.col("capacity"))
            .select("room_id", (F.col("hour_ms") + F.col("_minute") * 60_000).alias("minute_ms"), "occupancy", "capacity",
                    (F.col("occupancy") - F.col("capacity")).alias("excess")))
