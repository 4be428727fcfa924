"""Decoding raw JSON event lines into typed events, with a reject table.

A non-empty line decodes when it is one JSON object whose keys are only
``id, corrId, eventType, userId, roomId, time``; ``corrId`` is present and not
null; ``time`` is a JSON number or numeric string (truncated toward zero to
BIGINT); and ``eventType`` is absent, null, ``ENTER`` or ``LEAVE`` (case
matters).  Empty lines are skipped silently; every other non-empty line,
whitespace-only ones included, is a reject with the first failed check as its
reason.  All checks are column expressions, so decoding runs inside code
generation with no Python on the data path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.functions.json import is_json_object
from roomflow.schemas import EVENT_WIRE_FIELDS, EVENT_WIRE_JSON

EVENT_TYPES = ["ENTER", "LEAVE"]

REASON_BLANK = "blank line"
REASON_NOT_OBJECT = "not a JSON object"
REASON_UNKNOWN_FIELD = "unknown field"
REASON_NO_CORR_ID = "missing or null corrId"
REASON_BAD_TYPE = "eventType not ENTER or LEAVE"
REASON_NO_TIME = "missing or null time"
REASON_BAD_TIME = "time not numeric"


def _time_ms(raw: Column) -> Column:
    """Numeric text (integer, fraction or exponent) truncated toward zero."""
    return raw.try_cast("decimal(38,9)").try_cast("bigint")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_kind`` ('empty', 'event' or 'reject'), ``reason`` and the
    decoded event columns to a table with a ``value`` column."""
    value = F.col("value")
    keys = F.json_object_keys(value)
    wire = F.from_json(value, EVENT_WIRE_JSON)
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in EVENT_WIRE_FIELDS])))
    etype = wire.getField("eventType")
    raw_time = wire.getField("time")
    time_ms = _time_ms(raw_time)
    reason = (F.when(value.rlike(r"^\s*$"), F.lit(REASON_BLANK))
              .when(~is_json_object(value), F.lit(REASON_NOT_OBJECT))
              .when(unknown > 0, F.lit(REASON_UNKNOWN_FIELD))
              .when(wire.getField("corrId").isNull(), F.lit(REASON_NO_CORR_ID))
              .when(etype.isNotNull() & ~etype.isin(*EVENT_TYPES), F.lit(REASON_BAD_TYPE))
              .when(raw_time.isNull(), F.lit(REASON_NO_TIME))
              .when(time_ms.isNull(), F.lit(REASON_BAD_TIME)))
    kind = (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(reason.isNull(), F.lit("event"))
            .otherwise(F.lit("reject")))
    return lines.select(
        "*",
        kind.alias("_kind"),
        reason.alias("reason"),
        wire.getField("id").alias("event_id"),
        wire.getField("corrId").alias("corr_id"),
        etype.alias("event_type"),
        wire.getField("userId").alias("user_id"),
        wire.getField("roomId").alias("room_id"),
        time_ms.alias("time_ms"),
    )


def decode_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events of the lines that decode, keeping arrival position."""
    return (classify_lines(lines).where(F.col("_kind") == "event")
            .select("seq", "file_name", "line_no", "event_id", "corr_id",
                    "event_type", "user_id", "room_id", "time_ms"))


def rejected_event_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that fail decoding, with the first failed check."""
    return (classify_lines(lines).where(F.col("_kind") == "reject")
            .select("seq", "file_name", "line_no", "value", "reason"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines read, decoded, rejected and empty, and seq range."""
    kind = F.col("_kind")
    return (classify_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "event").alias("decoded"),
        F.count_if(kind == "reject").alias("rejected"),
        F.count_if(kind == "empty").alias("empty"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ))


def encode_event_lines(events: DataFrame) -> DataFrame:
    """Wire-format JSON line of each event (nulls written as JSON null)."""
    obj = F.struct(
        F.col("event_id").alias("id"),
        F.col("corr_id").alias("corrId"),
        F.col("event_type").alias("eventType"),
        F.col("user_id").alias("userId"),
        F.col("room_id").alias("roomId"),
        F.col("time_ms").alias("time"),
    )
    return events.select("seq", F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))
