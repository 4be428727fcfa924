"""The key/JSON storage form of periods and timelines.

Stored periods are ``(id, payload)`` with payload
``{"id","userId","roomId","startTime","endTme"}`` (``endTme`` is the stored
format's spelling); stored timelines are ``(id, timeline)`` with id
``<room>_<hour ms>`` and timeline ``{"roomId","sliceStartMillis","occupancies"}``.
Rows that cannot be decoded read as absent; pass a ``pyspark.sql.Observation``
to count them while the job runs, without a second pass.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomflow.functions.json import is_json_object
from roomflow.functions.time import SLOTS
from roomflow.functions.timeline import timeline_id
from roomflow.schemas import PERIOD_PAYLOAD_JSON

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _observe(df: DataFrame, ok: Column, observation: Observation | None) -> DataFrame:
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("rows"),
                      F.count_if(~ok).alias("skipped"))


def decode_presence(presence: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed periods from stored ``(id, payload)`` rows.  ``corr_id`` is the
    id column; the payload's own id is ignored.  Null and unparseable
    payloads are skipped."""
    p = F.from_json(F.col("payload"), PERIOD_PAYLOAD_JSON)
    ok = is_json_object(F.col("payload"))
    df = _observe(presence.withColumn("_ok", ok), F.col("_ok"), observation)
    return df.where("_ok").select(
        F.col("id").alias("corr_id"),
        p.getField("userId").alias("user_id"),
        p.getField("roomId").alias("room_id"),
        p.getField("startTime").alias("start_ms"),
        p.getField("endTme").alias("end_ms"))


def encode_presence(periods: DataFrame) -> DataFrame:
    """Stored ``(id, payload)`` form of periods; null fields are written as
    JSON null."""
    obj = F.struct(F.col("corr_id").alias("id"), F.col("user_id").alias("userId"),
                   F.col("room_id").alias("roomId"), F.col("start_ms").alias("startTime"),
                   F.col("end_ms").alias("endTme"))
    return periods.select(F.col("corr_id").alias("id"),
                          F.to_json(obj, {"ignoreNullFields": "false"}).alias("payload"))


def _json_type(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` (STRING, BIGINT, DOUBLE, ARRAY<...>,
    VOID for null; null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def decode_timelines(stored: DataFrame, observation: Observation | None = None,
                     keep_id: bool = False, null_rooms: bool = False) -> DataFrame:
    """Typed timelines from stored ``(id, timeline)`` rows.  A row decodes
    when its JSON is an object with a string roomId, an integer
    sliceStartMillis and exactly 60 integer counts (each fitting an INT).
    ``null_rooms`` also reads rows whose roomId is JSON null.

    The text is parsed once into a VARIANT, whose value types are checked
    exactly (a number where a string belongs is refused, not coerced).
    """
    v = F.try_parse_json(F.col("timeline"))
    occ = F.try_variant_get(v, "$.occupancies", "array<bigint>")
    ok = is_json_object(F.col("timeline")) & F.coalesce(
        _json_type(v, "$.roomId").isin(["STRING", "VOID"] if null_rooms else ["STRING"])
        & (_json_type(v, "$.sliceStartMillis") == "BIGINT")
        & (_json_type(v, "$.occupancies") == "ARRAY<BIGINT>")
        & (F.size(occ) == SLOTS)
        & F.forall(occ, lambda x: x.isNotNull() & (x >= _INT_MIN) & (x <= _INT_MAX)),
        F.lit(False))
    df = _observe(stored.withColumn("_ok", ok), F.col("_ok"), observation)
    cols = [F.try_variant_get(v, "$.roomId", "string").alias("room_id"),
            F.try_variant_get(v, "$.sliceStartMillis", "bigint").alias("hour_ms"),
            occ.cast("array<int>").alias("occupancies")]
    if keep_id:
        cols = [F.col("id")] + cols
    return df.where("_ok").select(*cols)


def encode_timelines(timelines: DataFrame) -> DataFrame:
    """Stored ``(id, timeline)`` form; a null room is ``null`` in the id and
    JSON null in the value."""
    obj = F.struct(F.col("room_id").alias("roomId"), F.col("hour_ms").alias("sliceStartMillis"),
                   F.col("occupancies").alias("occupancies"))
    return timelines.select(timeline_id(F.col("room_id"), F.col("hour_ms")).alias("id"),
                            F.to_json(obj, {"ignoreNullFields": "false"}).alias("timeline"))
