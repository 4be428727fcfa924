"""Keyed table maintenance: upserts, keyed lookups and drift checks.

Upserts are expressed as one union followed by one aggregation on the key,
ordering the sides by priority, instead of a join: each key group holds at
most one row per side, the aggregation is partially combined, and null keys
group like any other value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS, SLOTS, minute_of_hour
from roomflow.functions.timeline import add_presence, occupancy_counts
from roomflow.operators.periods import PERIOD_COLUMNS, latest_values
from roomflow.operators.timelines import TIMELINE_KEYS, add_timelines, period_hours

_PERIOD_VALUES = ["user_id", "room_id", "start_ms", "end_ms"]


def upsert_periods(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored periods with every changelog key replaced, whole, by its
    current value (the row with the largest batch_id).  Idempotent."""
    old = stored.select(*PERIOD_COLUMNS, F.lit(None).cast("bigint").alias("_rank"))
    new = updates.select(*PERIOD_COLUMNS, F.col("batch_id").alias("_rank"))
    # A stored row ranks below every changelog row.
    rank = F.struct(F.col("_rank").isNotNull(), F.col("_rank"))
    best = F.max_by(F.struct(*_PERIOD_VALUES), rank)
    return (old.unionByName(new).groupBy("corr_id").agg(best.alias("_v"))
            .select("corr_id", *[F.col("_v").getField(c).alias(c) for c in _PERIOD_VALUES]))


def dedup_timelines(stored: DataFrame) -> DataFrame:
    """One stored row per (room, hour); with an ``id`` column the smallest
    id wins."""
    order = "id" if "id" in stored.columns else "hour_ms"
    return (stored.groupBy(*TIMELINE_KEYS).agg(F.min_by("occupancies", order).alias("occupancies")))


def upsert_timelines(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored timelines with every freshly computed (room, hour) replaced
    whole; other stored keys stay.  Repeating it changes nothing."""
    old = stored.select(*TIMELINE_KEYS, "occupancies", F.lit(0).alias("_p"))
    new = fresh.select(*TIMELINE_KEYS, "occupancies", F.lit(1).alias("_p"))
    return (old.unionByName(new).groupBy(*TIMELINE_KEYS)
            .agg(F.max_by("occupancies", "_p").alias("occupancies")))


def add_to_timelines(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored vectors plus freshly counted minutes, per (room, hour); keys on
    one side only keep their vector."""
    return add_timelines(stored, fresh)


def add_visit(timelines: DataFrame, room: str | None, start_ms: int, end_ms: int) -> DataFrame:
    """Timelines with one more person in ``room`` from ``start_ms`` to ``end_ms``,
    such as a visitor who was let in without a badge.  Hours without a row get one."""
    hours = list(range(start_ms - start_ms % HOUR_MS, end_ms + 1, HOUR_MS))
    visit = timelines.sparkSession.createDataFrame(
        [(room, h, max(start_ms, h), min(end_ms, h + HOUR_MS - 1)) for h in hours], "_room string, _hour long, _from long, _to long")
    same = F.col("room_id").eqNullSafe(F.col("_room")) & (F.col("hour_ms") == F.col("_hour"))
    added = add_presence(F.col("occupancies"), minute_of_hour(F.col("_from")), minute_of_hour(F.col("_to")))
    return timelines.join(F.broadcast(visit), same, "full").select(
        F.when(F.col("_hour").isNull(), F.col("room_id")).otherwise(F.col("_room")).alias("room_id"), F.coalesce("hour_ms", "_hour").alias("hour_ms"),
        F.when(F.col("_hour").isNull(), F.col("occupancies")).otherwise(added).alias("occupancies"))


def changed_values(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Old and current value of every corr_id of a period changelog."""
    current = latest_values(updates)
    old = stored.join(current.select("corr_id"), "corr_id", "left_semi")
    return old.select(*PERIOD_COLUMNS).unionByName(current.select(*PERIOD_COLUMNS))


def refresh_timelines(stored: DataFrame, periods: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored timelines with every (room, hour) that a value in ``changed``
    reaches counted anew from all ``periods``.

    A room-hour that no period reaches any more loses its row; the others stay
    as stored.  Repeating it changes nothing.  The changed keys travel as rows
    of the same aggregation that counts the minutes, so a busy room is combined
    before the shuffle and no join meets it.
    """
    counted = period_hours(periods, keep=()).withColumn("_changed", F.lit(False))
    marks = period_hours(changed, keep=()).select(
        *TIMELINE_KEYS, F.lit(None).cast("int").alias("first_minute"),
        F.lit(None).cast("int").alias("last_minute"), F.lit(True).alias("_changed"))
    fresh = (counted.unionByName(marks).groupBy(*TIMELINE_KEYS)
             .agg(F.bool_or("_changed").alias("_changed"), F.count("first_minute").alias("_reach"),
                  occupancy_counts("first_minute", "last_minute").alias("occupancies"))
             .where("_changed")
             .select(*TIMELINE_KEYS, F.when(F.col("_reach") > 0, F.col("occupancies")).alias("occupancies")))
    return upsert_timelines(stored, fresh).where(F.col("occupancies").isNotNull())


def lookup_periods(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """One answer per request: the period whose corr_id equals the requested
    key exactly, or ``found = false`` and nulls."""
    p = periods.select(F.col("corr_id").alias("_k"), *_PERIOD_VALUES, F.lit(True).alias("_hit"))
    return (requests.join(p, requests["corr_id"] == p["_k"], "left")
            .select("request_id", "corr_id", F.coalesce("_hit", F.lit(False)).alias("found"),
                    *_PERIOD_VALUES))


def lookup_timelines(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """One answer per request: the stored vector whose id is
    ``<room>_<hour>``, or null (not zeros) on a miss.  ``stored`` holds
    decoded rows with their ``id``."""
    key = F.concat(F.col("room_id"), F.lit("_"), F.col("hour_ms").cast("string"))
    s = stored.select(F.col("id").alias("_k"), F.col("occupancies"))
    return (requests.withColumn("_rk", key).join(s, F.col("_rk") == F.col("_k"), "left")
            .select("request_id", "room_id", "hour_ms", "occupancies"))


def timeline_drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Room-hours whose stored and recomputed vectors differ or exist on one
    side only, with both sums and the number of differing minutes."""
    s = stored.select(F.col("room_id").alias("_sr"), F.col("hour_ms").alias("_sh"),
                      F.col("occupancies").alias("_so"))
    c = computed.select(F.col("room_id").alias("_cr"), F.col("hour_ms").alias("_ch"),
                        F.col("occupancies").alias("_co"))
    j = s.join(c, F.col("_sr").eqNullSafe(F.col("_cr")) & (F.col("_sh") == F.col("_ch")), "full")
    zeros = F.array_repeat(F.lit(0), SLOTS)
    so, co = F.coalesce("_so", zeros), F.coalesce("_co", zeros)
    diff = F.size(F.filter(F.zip_with(so, co, lambda x, y: x != y), lambda d: d))

    def total(col):
        return F.aggregate(col, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))

    status = (F.when(F.col("_co").isNull(), F.lit("only_stored"))
              .when(F.col("_so").isNull(), F.lit("only_computed"))
              .otherwise(F.lit("different")))
    return (j.select(F.coalesce("_sr", "_cr").alias("room_id"), F.coalesce("_sh", "_ch").alias("hour_ms"),
                     status.alias("status"),
                     F.when(F.col("_so").isNotNull(), total(F.col("_so"))).alias("stored_sum"),
                     F.when(F.col("_co").isNotNull(), total(F.col("_co"))).alias("computed_sum"),
                     diff.cast("int").alias("differing_minutes"))
            .where((F.col("status") != "different") | (F.col("differing_minutes") > 0)))
