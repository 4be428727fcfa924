"""Batch jobs that write tables: the query plans of ``queries.py`` with a
sink.  Each job reads whole input tables from ``tables_dir`` and writes its
output to ``out`` (Parquet unless stated).  An existing output is an error
unless ``mode="overwrite"`` is passed.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import tables as TB
from roomflow.operators.moves import move_forecast_error
from roomflow.operators.periods import periods_by_time
from roomflow.operators.room_groups import typical_weeks
from roomflow.operators.sessions import missing_exit_error
from roomflow.operators.timelines import timelines_from_periods
from roomflow.operators.visitor_summaries import visitor_summaries
from roomflow.plans import queries as Q
from roomflow.sources import payloads as PL
from roomflow.sources.event_lines import classify_lines, decode_event_lines, rejected_event_lines
from roomflow.sources.line_files import read_line_files
from roomflow.sources.tables import read_table, table_path, write_table
from roomflow.sources.timeline_csv import export_timelines_csv

log = logging.getLogger("roomflow.jobs")


def write_presence(spark: SparkSession, tables_dir: str, out: str,
                   mode: str = "errorifexists") -> None:
    """Fold location_events into the typed presence table."""
    write_table(Q.presence_periods(spark, tables_dir), out, mode=mode)


def write_timelines(spark: SparkSession, tables_dir: str, out: str,
                    mode: str = "errorifexists") -> None:
    """Count location_events' periods into the hourly timeline table."""
    write_table(Q.batch_events_to_timelines(spark, tables_dir), out, mode=mode)


def write_presence_payloads(spark: SparkSession, tables_dir: str, out: str,
                            mode: str = "errorifexists") -> None:
    """Write the key/JSON presence table of the folded periods."""
    write_table(Q.encode_presence_payloads(spark, tables_dir), out, mode=mode)


def write_timeline_payloads(spark: SparkSession, tables_dir: str, out: str,
                            mode: str = "errorifexists") -> None:
    """Write the key/JSON timeline table of the computed timelines."""
    write_table(Q.encode_timeline_payloads(spark, tables_dir), out, mode=mode)


def rebuild_timelines_from_presence(spark: SparkSession, tables_dir: str, out: str,
                                    mode: str = "errorifexists") -> None:
    """Recover the timeline table from the stored presence table alone,
    logging how many stored rows could not be decoded."""
    obs = Observation("presence_decode")
    periods = PL.decode_presence(read_table(spark, tables_dir, "presence"), observation=obs)
    write_table(timelines_from_periods(periods), out, mode=mode)
    log.info("presence rows read %(rows)s, skipped %(skipped)s", obs.get)


def decode_presence_table(spark: SparkSession, tables_dir: str, out: str,
                          mode: str = "errorifexists") -> dict:
    """Typed periods from the stored presence table; returns the counts of
    rows read and skipped."""
    obs = Observation("presence_decode")
    decoded = PL.decode_presence(read_table(spark, tables_dir, "presence"), observation=obs)
    write_table(decoded, out, mode=mode)
    log.info("presence rows read %(rows)s, skipped %(skipped)s", obs.get)
    return obs.get


def decode_timeline_table(spark: SparkSession, tables_dir: str, out: str,
                          mode: str = "errorifexists") -> dict:
    """Typed timelines from the stored timeline table; returns the counts of
    rows read and skipped."""
    obs = Observation("timeline_decode")
    decoded = PL.decode_timelines(read_table(spark, tables_dir, "room_timelines"), observation=obs)
    write_table(decoded, out, mode=mode)
    log.info("timeline rows read %(rows)s, skipped %(skipped)s", obs.get)
    return obs.get


def ingest_lines(spark: SparkSession, tables_dir: str, out_events: str, out_rejects: str,
                 mode: str = "errorifexists") -> None:
    """Decode event_lines into the typed events table and the rejects
    (quarantine) table; the lines are decoded once and both outputs written
    from the cached result."""
    c = classify_lines(read_table(spark, tables_dir, "event_lines")).persist()
    try:
        write_table(c.where(F.col("_kind") == "event").select(
            "seq", "file_name", "line_no", "event_id", "corr_id", "event_type",
            "user_id", "room_id", "time_ms"), out_events, mode=mode)
        write_table(c.where(F.col("_kind") == "reject").select(
            "seq", "file_name", "line_no", "value", "reason"), out_rejects, mode=mode)
    finally:
        c.unpersist()


def write_event_json_lines(spark: SparkSession, tables_dir: str, out: str,
                           mode: str = "errorifexists") -> None:
    """Write location_events as JSON-lines text files (wire format)."""
    Q.encode_events(spark, tables_dir).select("value").write.mode(mode).text(out)


def export_csv(spark: SparkSession, tables_dir: str, out: str,
               mode: str = "errorifexists") -> None:
    """Export the computed timelines as headerless 62-column CSV."""
    export_timelines_csv(Q.batch_events_to_timelines(spark, tables_dir), out, mode=mode)


def write_dedup_events(spark: SparkSession, tables_dir: str, out: str,
                       mode: str = "errorifexists") -> None:
    write_table(Q.dedup_location_events(spark, tables_dir), out, mode=mode)


def write_latest_snapshot(spark: SparkSession, tables_dir: str, out: str,
                          mode: str = "errorifexists") -> None:
    write_table(Q.latest_period_snapshot(spark, tables_dir), out, mode=mode)


def write_upserted_periods(spark: SparkSession, tables_dir: str, out: str,
                           mode: str = "errorifexists") -> None:
    write_table(Q.upsert_periods(spark, tables_dir), out, mode=mode)


def write_upserted_timelines(spark: SparkSession, tables_dir: str, out: str,
                             mode: str = "errorifexists") -> None:
    write_table(Q.upsert_timelines(spark, tables_dir), out, mode=mode)


def write_added_timelines(spark: SparkSession, tables_dir: str, out: str,
                          mode: str = "errorifexists") -> None:
    write_table(Q.add_periods_to_timelines(spark, tables_dir), out, mode=mode)


def write_visitor_summaries(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """A summary of the visitors of every room and day, for ``visitors_between``;
    ``add_summaries`` adds those of later days."""
    write_table(visitor_summaries(Q.periods(spark, tables_dir)), out, mode=mode)


def write_missing_exits(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    write_table(Q.estimate_missing_exits(spark, tables_dir), out, mode=mode)


def write_missing_exit_error(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """How far estimated exits are off, on visits whose exits are hidden."""
    write_table(missing_exit_error(Q.periods(spark, tables_dir)), out, mode=mode)


def write_move_forecast(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    write_table(Q.room_move_forecast(spark, tables_dir), out, mode=mode)


def write_move_forecast_error(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """How well the last week's moves would have been forecast, beside plain averages."""
    write_table(move_forecast_error(Q.periods(spark, tables_dir)), out, mode=mode)


def write_room_groups(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Rooms in groups that are used at the same times of the week."""
    write_table(Q.rooms_used_alike(spark, tables_dir), out, mode=mode)


def write_typical_weeks(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """The typical week of each of these groups."""
    write_table(typical_weeks(Q.timelines(spark, tables_dir)), out, mode=mode)


def write_badge_visits(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Visits put together from events without correlation ids."""
    write_table(Q.visits_without_correlation_ids(spark, tables_dir), out, mode=mode)


def write_badge_visit_timelines(spark: SparkSession, tables_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Hourly timelines of the complete ones among these visits."""
    write_table(timelines_from_periods(Q.visits_without_correlation_ids(spark, tables_dir)), out, mode=mode)


def erase_person(spark: SparkSession, tables_dir: str, out: str, user_id: str, mode: str = "errorifexists") -> DataFrame:
    """Write all four stored tables below ``out`` without ``user_id`` and return
    the numbers of rows removed and kept."""
    for name, rows in Q.person_marked(spark, tables_dir, user_id).items():
        write_table(rows.where("NOT _erase").drop("_erase"), table_path(out, name), mode=mode)
    return Q.erase_person(spark, tables_dir, user_id)


def ingest_event_files(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Plain text files of JSON event lines to the tables ``presence``,
    ``timelines`` and ``rejects`` below ``out``; returns the timelines."""
    lines = read_line_files(spark, folder)
    write_table(rejected_event_lines(lines).drop("seq", "line_no"), f"{out}/rejects", mode=mode)
    write_table(periods_by_time(decode_event_lines(lines)), f"{out}/presence", mode=mode)
    write_table(timelines_from_periods(spark.read.parquet(f"{out}/presence")), f"{out}/timelines", mode=mode)
    return spark.read.parquet(f"{out}/timelines")


def refresh_stored_tables(spark: SparkSession, tables_dir: str, updates_dir: str, out: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Bring the stored tables up to date with the changelog in ``updates_dir``.

    Reads ``presence`` and ``room_timelines`` from ``tables_dir`` and writes both
    in the same key/JSON form below ``out``, which is the next run's
    ``tables_dir``.  A corrected period moves its minutes; a second run with the
    same updates changes nothing.  Returns the new timelines.
    """
    old = Q.stored_periods(spark, tables_dir)
    updates = Q.period_updates(spark, updates_dir)
    write_table(PL.encode_presence(TB.upsert_periods(old, updates)), table_path(out, "presence"), mode=mode)
    stored = PL.decode_timelines(read_table(spark, tables_dir, "room_timelines"), keep_id=True, null_rooms=True)
    timelines = TB.refresh_timelines(TB.dedup_timelines(stored), Q.stored_periods(spark, out),
                                     TB.changed_values(old, updates))
    write_table(PL.encode_timelines(timelines), table_path(out, "room_timelines"), mode=mode)
    return PL.decode_timelines(read_table(spark, out, "room_timelines"), null_rooms=True)


JOBS = {
    "presence": write_presence,
    "timelines": write_timelines,
    "presence-payloads": write_presence_payloads,
    "timeline-payloads": write_timeline_payloads,
    "timelines-from-presence": rebuild_timelines_from_presence,
    "decode-presence": decode_presence_table,
    "decode-timelines": decode_timeline_table,
    "event-json-lines": write_event_json_lines,
    "export-csv": export_csv,
    "dedup-events": write_dedup_events,
    "latest-snapshot": write_latest_snapshot,
    "upsert-periods": write_upserted_periods,
    "upsert-timelines": write_upserted_timelines,
    "add-to-timelines": write_added_timelines,
    "visitor-summaries": write_visitor_summaries,
    "missing-exits": write_missing_exits,
    "missing-exit-error": write_missing_exit_error,
    "move-forecast": write_move_forecast,
    "move-forecast-error": write_move_forecast_error,
    "room-groups": write_room_groups,
    "typical-weeks": write_typical_weeks,
    "badge-visits": write_badge_visits,
    "badge-visit-timelines": write_badge_visit_timelines,
}
