"""Groups of rooms that are used at the same times of the week."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.functions.timeline import array_sum
from roomflow.operators.forecast import HOURS_PER_WEEK, slot_of_week
from roomflow.session import written_once

SHARES = 1_000_000
MAX_GROUPS = 24
ALIKE = 0.5
ROUNDS = 5
EPOCH_WEEKDAY = 3  # hour 0 of the week, as ``slot_of_week`` counts, is on a Thursday


def weekly_shares(timelines: DataFrame) -> DataFrame:
    """``room_id, week``: how a room's person-minutes spread over the 168 hours of
    the week, in whole millionths, so that only the times count and not how busy
    the room is.  Rooms that nobody was counted in are left out."""
    slots = (timelines.where(F.col("room_id").isNotNull())
             .groupBy("room_id", slot_of_week(F.col("hour_ms")).cast("int").alias("slot"))
             .agg(F.sum(array_sum(F.col("occupancies"))).alias("used")).where("used > 0"))
    rooms = slots.groupBy("room_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "used"))).alias("_used"), F.sum("used").alias("_all"))
    every_slot = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    share = F.transform(every_slot, lambda s: F.call_function("div", F.coalesce(F.try_element_at("_used", s), F.lit(0)) * SHARES, F.col("_all")))
    return rooms.select("room_id", share.alias("week"))


def _smooth(weeks: np.ndarray) -> np.ndarray:
    """Each hour with half of both its neighbours, so that a use that starts an hour
    later is still close."""
    return 2 * weeks + np.roll(weeks, 1, axis=-1) + np.roll(weeks, -1, axis=-1)


def nearest_group(week: Column, centres: list[list[int]]) -> Column:
    """``likeness`` (cosine, 0 to 1) and ``group_id`` of the centre most like ``week``.
    Products are summed in whole numbers: the order of rows changes nothing."""
    c = _smooth(np.array(centres, dtype="int64"))
    c_length = np.sqrt((c * c).sum(axis=1))

    @F.pandas_udf("likeness double, group_id long")
    def nearest(weeks: pd.Series) -> pd.DataFrame:
        w = _smooth(np.stack(weeks.to_numpy()).astype("int64"))
        cosine = (w @ c.T) / np.sqrt((w * w).sum(axis=1))[:, None] / c_length
        return pd.DataFrame({"likeness": cosine.max(axis=1), "group_id": cosine.argmax(axis=1)})

    return nearest(week)


def _group_means(rooms: DataFrame) -> DataFrame:
    """``group_id, rooms, week``: the mean week of each group's rooms, in millionths."""
    sums = ", ".join(f"sum(week[{i}]) div count(*)" for i in range(HOURS_PER_WEEK))
    return rooms.groupBy("group_id").agg(F.count("*").alias("rooms"), F.expr(f"array({sums})").alias("week"))


def grouped_rooms(timelines: DataFrame) -> DataFrame:
    """``room_id, week, group_id`` of every used room.

    Centres are found first: beginning with the room that sorts first, the room least
    like all centres becomes the next one, until every room's likeness to one is at
    least ``ALIKE`` or there are ``MAX_GROUPS``.  Then the centres move to the mean of
    their rooms for a few rounds.  Only the centres pass through the driver.
    """
    rooms = written_once(weekly_shares(timelines))
    first = rooms.agg(F.min_by("week", "room_id")).first()[0]
    if first is None:
        return rooms.withColumn("group_id", F.lit(0).cast("bigint"))
    centres = [first]
    while len(centres) < MAX_GROUPS:
        near = rooms.select("room_id", "week", nearest_group(F.col("week"), centres)["likeness"].alias("likeness"))
        likeness, week = near.agg(F.min("likeness"), F.min_by("week", F.struct("likeness", "room_id"))).first()
        if likeness >= ALIKE:
            break
        centres.append(week)
    for _ in range(ROUNDS):
        grouped = rooms.withColumn("group_id", nearest_group(F.col("week"), centres)["group_id"])
        moved = [list(r["week"]) for r in _group_means(grouped).orderBy("group_id").collect()]
        if moved == centres:
            break
        centres = moved
    return rooms.withColumn("group_id", nearest_group(F.col("week"), centres)["group_id"])


def rooms_used_alike(timelines: DataFrame) -> DataFrame:
    """``room_id, group_id``: rooms whose use spreads alike over the week share a group."""
    return grouped_rooms(timelines).select("room_id", "group_id")


def typical_weeks(timelines: DataFrame) -> DataFrame:
    """``group_id, rooms, weekday, hour_of_day, share``: each group's typical week, as
    the share of its use in every UTC hour (weekday 1 is Monday)."""
    hours = _group_means(grouped_rooms(timelines)).select("group_id", "rooms", F.posexplode("week").alias("_slot", "_share"))
    return hours.select("group_id", "rooms", (F.pmod(F.floor(F.col("_slot") / 24) + EPOCH_WEEKDAY, F.lit(7)) + 1).cast("int").alias("weekday"),
                        (F.col("_slot") % 24).alias("hour_of_day"), (F.col("_share") / SHARES).alias("share"))
