"""``foreachBatch`` bodies of the streaming jobs.

Each sink is called with one micro-batch and its epoch id.  It computes this
epoch's rows with the same DataFrame operators as the batch queries and replaces
its own epoch partitions.  What earlier micro-batches brought comes from Spark's
state store; the written tables are never read back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.operators.periods import PERIOD_COLUMNS, event_states, merge_states, running_states
from roomflow.operators.timelines import period_hours, timeline_deltas
from roomflow.sources.event_lines import classify_lines, rejected_event_lines
from roomflow.streaming.store import StreamTables, write_epoch

CHANGE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("corr_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
])

# What an epoch changed in each room-hour: its 60 counts, and ``reach``, the number of
# periods reaching it.  A room-hour's timeline is the sum of its changes and exists
# while its reach is above 0.
TIMELINE_CHANGE_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("hour_ms", T.LongType()),
    T.StructField("reach", T.LongType()),
    T.StructField("occupancies", T.ArrayType(T.IntegerType())),
])

# What an epoch changed in the number of open periods of each room.
OPEN_COUNT_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("open_periods", T.LongType()),
])

TIMELINES_CURRENT = "current"  # each period counts once, at its latest value
TIMELINES_ADDITIVE = "additive"  # every emitted period value is added again


def _weighted_hours(periods: DataFrame, weight: int) -> DataFrame:
    return period_hours(periods, keep=()).withColumn("_w", F.lit(weight))


def _is_open(df: DataFrame):
    return F.col("start_ms").isNotNull() & F.col("end_ms").isNull()


def with_history(rows: DataFrame, key: str = "corr_id") -> DataFrame:
    """A stream of every ``key`` that a micro-batch touches, with all its rows so far.

    Spark's state store keeps the rows, a handful per correlation id, so a
    micro-batch costs what it touches and not what was stored before it.  Each row
    carries the time of its micro-batch, by which ``unpack_history`` tells the new
    ones; Spark logs that time, and a replayed micro-batch has the same.
    """
    marked = rows.withColumn("_arrived", F.current_timestamp())
    row = F.struct(*[c for c in marked.columns if c != key])
    return marked.groupBy(key).agg(F.collect_list(row).alias("_history")).withColumn("_now", F.current_timestamp())


def unpack_history(touched: DataFrame) -> DataFrame:
    """The rows of all touched keys, with ``_new``: whether this micro-batch
    brought them."""
    key = touched.columns[0]
    rows = touched.select(key, "_now", F.inline("_history"))
    return rows.withColumn("_new", F.col("_arrived") == F.col("_now")).drop("_arrived", "_now")


def write_timeline_changes(new: DataFrame, old: DataFrame | None, path: str, epoch: int) -> None:
    """Add the minutes of ``new`` period values and take off those of ``old``."""
    hours = _weighted_hours(new, 1)
    if old is not None:
        hours = hours.unionByName(_weighted_hours(old, -1))
    changes = timeline_deltas(hours, "_w")
    write_epoch(changes.where((F.col("reach") != 0) | F.exists("occupancies", lambda x: x != 0)), path, epoch)


class PeriodFoldSink:
    """Folds decoded events, from ``with_history``, into periods.

    Writes, per epoch: the changelog (one row per data batch and corr_id touched,
    the value after that data batch), and optionally the changes of the timelines
    (``timelines`` is ``"current"`` or ``"additive"``) and of the per-room counts
    of open periods.  Events without a ``batch_id`` belong to the batch of their
    epoch.  Nothing written earlier is read.
    """

    def __init__(self, tables: StreamTables, timelines: str | None = TIMELINES_CURRENT, open_counts: bool = False):
        self.tables = tables
        self.timelines = timelines
        self.open_counts = open_counts

    def __call__(self, touched: DataFrame, epoch: int) -> None:
        t = self.tables
        events = unpack_history(touched)
        batch = F.col("batch_id") if "batch_id" in events.columns else F.lit(epoch).cast("bigint")
        # Earlier events have a null batch, which comes first.
        partial = merge_states(event_states(events.withColumn("batch_id", F.when(F.col("_new"), batch)), keep=("batch_id",)),
                               keys=("corr_id", "batch_id"))
        steps = running_states(partial, "corr_id", "batch_id").persist()
        try:
            changes = steps.where(F.col("batch_id").isNotNull()).select("batch_id", *PERIOD_COLUMNS)
            latest = F.max_by(F.struct(*PERIOD_COLUMNS[1:]), "batch_id")
            new = changes.groupBy("corr_id").agg(latest.alias("_v")).select("corr_id", "_v.*")
            old = steps.where(F.col("batch_id").isNull()).select(*PERIOD_COLUMNS)
            write_epoch(changes, t.period_changes, epoch)
            if self.timelines == TIMELINES_CURRENT:
                write_timeline_changes(new, old, t.timelines, epoch)
            elif self.timelines == TIMELINES_ADDITIVE:
                write_timeline_changes(changes, None, t.timelines, epoch)
            if self.open_counts:
                opened = (new.where(_is_open(new)).select("room_id", F.lit(1).alias("_d"))
                          .unionByName(old.where(_is_open(old)).select("room_id", F.lit(-1).alias("_d"))))
                counts = opened.groupBy("room_id").agg(F.sum("_d").cast("bigint").alias("open_periods"))
                write_epoch(counts.where(F.col("open_periods") != 0), t.open_counts, epoch)
        finally:
            steps.unpersist()


class LineIngestSink:
    """Decodes a micro-batch of raw event lines into the events and rejects
    tables; without ``events`` only into the rejects."""

    def __init__(self, tables: StreamTables, events: bool = True):
        self.tables = tables
        self.events = events

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        if not self.events:
            write_epoch(rejected_event_lines(lines), self.tables.rejects, epoch)
            return
        classified = classify_lines(lines).persist()
        try:
            events = classified.where(F.col("_kind") == "event").select(
                "seq", "file_name", "line_no", "event_id", "corr_id", "event_type",
                "user_id", "room_id", "time_ms")
            rejects = classified.where(F.col("_kind") == "reject").select(
                "seq", "file_name", "line_no", "value", "reason")
            write_epoch(events, self.tables.events, epoch)
            write_epoch(rejects, self.tables.rejects, epoch)
        finally:
            classified.unpersist()


class ValueSink:
    """Keeps a changelog and timelines from values computed of each key's history.

    ``value_of`` turns the rows of ``with_history`` into one period per corr_id.
    It is applied to all rows and to those before this epoch, and the timelines
    change by the difference.  ``batch_id`` is the epoch unless the values have
    their own.
    """

    def __init__(self, tables: StreamTables, value_of):
        self.tables = tables
        self.value_of = value_of

    def __call__(self, touched: DataFrame, epoch: int) -> None:
        rows = unpack_history(touched).persist()
        try:
            new, old = self.value_of(rows), self.value_of(rows.where(~F.col("_new")))
            changes = new if "batch_id" in new.columns else new.withColumn("batch_id", F.lit(epoch).cast("bigint"))
            write_epoch(changes.select(*CHANGE_SCHEMA.fieldNames()), self.tables.period_changes, epoch)
            write_timeline_changes(new, old, self.tables.timelines, epoch)
        finally:
            rows.unpersist()
