"""Typed schemas of the tables roomflow reads and writes."""

from pyspark.sql import types as T

# Decoded ENTER/LEAVE events in arrival order.
LOCATION_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("corr_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
])

# Raw JSON lines with their arrival position.
EVENT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Events decoded from JSON lines.
INGESTED_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("corr_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
])

REJECTED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# One presence period per correlation id; either bound may be null.
PERIODS = T.StructType([
    T.StructField("corr_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
])

# A changelog of period values, one row per (batch_id, corr_id).
PERIOD_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("corr_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
])

# Minute-by-minute occupancy of one room during one hour.
TIMELINES = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("hour_ms", T.LongType()),
    T.StructField("occupancies", T.ArrayType(T.IntegerType())),
])

# The JSON payload of a stored period.  ``endTme`` is the historical spelling
# of the stored format and must be kept for compatibility.
PERIOD_PAYLOAD_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("roomId", T.StringType()),
    T.StructField("startTime", T.LongType()),
    T.StructField("endTme", T.LongType()),
])

# The wire fields of one event line.  Every field is read as text so that the
# decoder can apply its own checks (quoted or fractional times, odd types).
EVENT_WIRE_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("corrId", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("roomId", T.StringType()),
    T.StructField("time", T.StringType()),
])

EVENT_WIRE_FIELDS = ["id", "corrId", "eventType", "userId", "roomId", "time"]
