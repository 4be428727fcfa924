"""Starting the streaming jobs and reading their tables.

A job reads Parquet files arriving in a folder (``read_stream``), oldest
first, and runs one ``foreachBatch`` sink under a checkpoint.  Restarting with
the same checkpoint resumes after the last completed micro-batch; a batch
that was cut short is replayed with the same epoch id and rewrites the same
partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.functions.timeline import vector_sums
from roomflow.operators.periods import PERIOD_COLUMNS, latest_values, periods_by_time
from roomflow.operators.timelines import TIMELINE_KEYS
from roomflow.schemas import EVENT_LINES, INGESTED_EVENTS, LOCATION_EVENTS, PERIOD_UPDATES, REJECTED_LINES
from roomflow.sources.event_lines import decode_event_lines
from roomflow.sources.line_files import stream_line_files
from roomflow.streaming.sinks import (
    CHANGE_SCHEMA, OPEN_COUNT_SCHEMA, TIMELINE_CHANGE_SCHEMA, TIMELINES_ADDITIVE,
    TIMELINES_CURRENT, LineIngestSink, PeriodFoldSink, ValueSink, with_history,
)
from roomflow.streaming.store import EPOCH, StreamTables, latest_versions, read_epochs

_EPOCH_TABLES = {
    "events": INGESTED_EVENTS,
    "rejects": REJECTED_LINES,
    "period_changes": CHANGE_SCHEMA,
    "timelines": TIMELINE_CHANGE_SCHEMA,
    "open_counts": OPEN_COUNT_SCHEMA,
}


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first; at most
    ``files_per_trigger`` files per micro-batch."""
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def start(source: DataFrame, sink, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Run ``sink`` on every micro-batch of ``source`` under ``checkpoint``.
    ``available_now`` processes what has arrived and stops; otherwise the
    job keeps running with the given trigger interval."""
    w = source.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


class StartedJobs:
    """Several streaming queries that belong to one job."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def exception(self):
        return next((e for e in (q.exception() for q in self.queries) if e is not None), None)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


# What the fold needs of an event; more would only fill the state store.
_FOLDED = ["corr_id", "seq", "event_type", "user_id", "room_id", "time_ms"]


def presence_job(spark: SparkSession, events_folder: str, tables: StreamTables, checkpoint: str,
                 timelines: str | None = TIMELINES_CURRENT, open_counts: bool = False,
                 files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Decoded events (``location_events`` rows) -> the changelog of periods, and
    optionally timelines and open counts."""
    events = read_stream(spark, events_folder, LOCATION_EVENTS, files_per_trigger).select(*_FOLDED, "batch_id")
    return start(with_history(events), PeriodFoldSink(tables, timelines, open_counts), checkpoint, output_mode="update", **trigger)


def legacy_presence_job(spark, events_folder, tables, checkpoint, **kw) -> StreamingQuery:
    """As ``presence_job``, but every emitted period value is added to the
    timelines again, reproducing the original additive store."""
    return presence_job(spark, events_folder, tables, checkpoint, timelines=TIMELINES_ADDITIVE, **kw)


def line_ingest_job(spark: SparkSession, lines_folder: str, tables: StreamTables, checkpoint: str,
                    fold: bool = False, files_per_trigger: int | None = None, **trigger) -> StreamingQuery | StartedJobs:
    """Raw event lines -> typed events and rejects; with ``fold`` a second query
    turns the same lines into periods and timelines."""
    lines = read_stream(spark, lines_folder, EVENT_LINES, files_per_trigger)
    ingest = start(lines, LineIngestSink(tables), f"{checkpoint}/lines", **trigger)
    if not fold:
        return ingest
    events = with_history(decode_event_lines(lines).select(*_FOLDED))
    return StartedJobs(ingest, start(events, PeriodFoldSink(tables), f"{checkpoint}/periods", output_mode="update", **trigger))


def change_feed_job(spark: SparkSession, updates_folder: str, tables: StreamTables, checkpoint: str,
                    files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """A stream of period values -> timelines counting each corr_id once, at the
    value of its newest data batch, in whatever order they arrive."""
    updates = read_stream(spark, updates_folder, PERIOD_UPDATES, files_per_trigger)
    return start(with_history(updates), ValueSink(tables, latest_values), checkpoint, output_mode="update", **trigger)


def line_files_job(spark: SparkSession, folder: str, tables: StreamTables, checkpoint: str,
                   files_per_trigger: int | None = None, **trigger) -> StartedJobs:
    """Plain text files of JSON event lines -> the period changelog, timelines and
    rejected lines.  Such lines carry no arrival order, so ``periods_by_time``
    folds them."""
    lines = stream_line_files(spark, folder, files_per_trigger)
    events = decode_event_lines(lines).select("corr_id", "event_id", "event_type", "user_id", "room_id", "time_ms")
    return StartedJobs(
        start(with_history(events), ValueSink(tables, periods_by_time), f"{checkpoint}/periods", output_mode="update", **trigger),
        start(lines, LineIngestSink(tables, events=False), f"{checkpoint}/rejects", **trigger))


def run_to_end(query: StreamingQuery | StartedJobs) -> None:
    """Wait for an ``available_now`` job and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def reset_tables(spark: SparkSession, tables: StreamTables) -> None:
    """Replace every table of a job with an empty one.  Only on request:
    pair it with a new checkpoint."""
    for name, schema in _EPOCH_TABLES.items():
        empty = spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("bigint"))
        # Static: a session that overwrites only the partitions written would keep every old row.
        (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("epoch").parquet(tables.path(name)))


# --- current views --------------------------------------------------------

def current_periods(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every period at its latest value: that of the newest epoch, and in it of the
    last data batch."""
    versions = read_epochs(spark, tables.period_changes, CHANGE_SCHEMA, keep_epoch=True)
    return (latest_values(versions.withColumn("_order", F.struct(EPOCH, "batch_id")), order="_order")
            .select(*PERIOD_COLUMNS))


def period_changelog(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """One row per data batch and corr_id: the period's value after that
    batch.  Should a data batch arrive split over several micro-batches, the
    row written last (which has seen all of it) is kept."""
    versions = read_epochs(spark, tables.period_changes, CHANGE_SCHEMA, keep_epoch=True)
    return latest_versions(versions, ["batch_id", "corr_id"], ["user_id", "room_id", "start_ms", "end_ms"])


def current_timelines(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The timeline of every room-hour that some period reaches."""
    changes = read_epochs(spark, tables.timelines, TIMELINE_CHANGE_SCHEMA)
    return (changes.groupBy(*TIMELINE_KEYS).agg(F.sum("reach").alias("reach"), vector_sums("occupancies").alias("occupancies"))
            .where(F.col("reach") > 0).select(*TIMELINE_KEYS, "occupancies"))


def open_presence(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Live count per room of periods entered and not left."""
    changes = read_epochs(spark, tables.open_counts, OPEN_COUNT_SCHEMA)
    return (changes.groupBy("room_id").agg(F.sum("open_periods").alias("open_periods"))
            .where(F.col("open_periods") > 0))


def ingested_events(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_epochs(spark, tables.events, INGESTED_EVENTS)


def rejected_lines(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_epochs(spark, tables.rejects, REJECTED_LINES)
