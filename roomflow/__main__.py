"""Command line: ``python -m roomflow <command> ...``.

  python -m roomflow query NAME TABLES_DIR OUT     run a query, write Parquet
  python -m roomflow job NAME TABLES_DIR OUT       run a batch job
  python -m roomflow ingest TABLES_DIR EVENTS_OUT REJECTS_OUT
  python -m roomflow ingest-files FOLDER OUT       text event files to periods and timelines
  python -m roomflow refresh TABLES_DIR UPDATES_DIR OUT   stored tables plus period changes
  python -m roomflow erase TABLES_DIR OUT USER     all stored tables without one person
  python -m roomflow add-visit TIMELINES OUT ROOM START_MS END_MS   count one more visit by hand
  python -m roomflow stream EVENTS_DIR TABLES CHECKPOINT [--every "1 minute"]
  python -m roomflow stream-files FOLDER TABLES CHECKPOINT [--every "1 minute"]   the same from text files
  python -m roomflow reset TABLES                  empty a streaming job's tables
  python -m roomflow list                          list queries and jobs

Without ``--master`` the session takes its master from spark-submit.  An
existing output folder is an error unless ``--overwrite`` is given.
"""

import argparse
import logging

from roomflow.operators.tables import add_visit
from roomflow.plans import jobs, queries
from roomflow.session import build_session
from roomflow.sources.tables import write_table
from roomflow.streaming import jobs as streaming
from roomflow.streaming.store import StreamTables


def _query_names():
    return sorted(n for n, f in vars(queries).items()
                  if callable(f) and getattr(f, "__module__", "") == queries.__name__
                  and f.__code__.co_varnames[:2] == ("spark", "tables_dir"))


def main(argv=None):
    p = argparse.ArgumentParser(prog="roomflow")
    p.add_argument("--master")
    p.add_argument("--shuffle-partitions", type=int)
    p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    sub = p.add_subparsers(dest="cmd", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("out")
    j = sub.add_parser("job")
    j.add_argument("name", choices=sorted(jobs.JOBS))
    j.add_argument("tables_dir")
    j.add_argument("out")
    i = sub.add_parser("ingest")
    i.add_argument("tables_dir")
    i.add_argument("events_out")
    i.add_argument("rejects_out")
    f = sub.add_parser("ingest-files")
    f.add_argument("folder")
    f.add_argument("out")
    u = sub.add_parser("refresh", help="apply period changes to the stored tables; OUT is the next run's TABLES_DIR")
    u.add_argument("tables_dir")
    u.add_argument("updates_dir")
    u.add_argument("out")
    e = sub.add_parser("erase", help="write all stored tables without one person")
    e.add_argument("tables_dir")
    e.add_argument("out")
    e.add_argument("user_id")
    h = sub.add_parser("add-visit", help="add one visit to a written timeline table")
    h.add_argument("timelines")
    h.add_argument("out")
    h.add_argument("room")
    h.add_argument("start_ms", type=int)
    h.add_argument("end_ms", type=int)
    t = sub.add_parser("stream", help="fold arriving event files into periods and timelines")
    t.add_argument("events_dir")
    t.add_argument("tables")
    t.add_argument("checkpoint")
    t.add_argument("--every", help="keep running at this interval; else stop when all files are read")
    v = sub.add_parser("stream-files", help="fold arriving text files of event lines into periods and timelines")
    v.add_argument("folder")
    v.add_argument("tables")
    v.add_argument("checkpoint")
    v.add_argument("--every", help="keep running at this interval; else stop when all files are read")
    r = sub.add_parser("reset", help="empty a streaming job's tables; start it with a new checkpoint then")
    r.add_argument("tables")
    sub.add_parser("list")
    a = p.parse_args(argv)
    if a.cmd == "list":
        print("queries:", " ".join(_query_names()))
        print("jobs:", " ".join(sorted(jobs.JOBS)))
        return
    logging.basicConfig(level=logging.INFO)
    mode = "overwrite" if a.overwrite else "errorifexists"
    spark = build_session(a.master, shuffle_partitions=a.shuffle_partitions)
    if a.cmd == "query":
        if a.name not in _query_names():
            raise SystemExit(f"unknown query {a.name}")
        write_table(getattr(queries, a.name)(spark, a.tables_dir), a.out, mode=mode)
    elif a.cmd == "job":
        jobs.JOBS[a.name](spark, a.tables_dir, a.out, mode=mode)
    elif a.cmd == "ingest":
        jobs.ingest_lines(spark, a.tables_dir, a.events_out, a.rejects_out, mode=mode)
    elif a.cmd == "ingest-files":
        jobs.ingest_event_files(spark, a.folder, a.out, mode=mode)
    elif a.cmd == "refresh":
        jobs.refresh_stored_tables(spark, a.tables_dir, a.updates_dir, a.out, mode=mode)
    elif a.cmd == "erase":
        jobs.erase_person(spark, a.tables_dir, a.out, a.user_id, mode=mode).show()
    elif a.cmd == "add-visit":
        write_table(add_visit(spark.read.parquet(a.timelines), a.room, a.start_ms, a.end_ms), a.out, mode=mode)
    elif a.cmd == "stream":
        streaming.run_to_end(streaming.presence_job(
            spark, a.events_dir, StreamTables(a.tables), a.checkpoint, available_now=not a.every, processing_time=a.every))
    elif a.cmd == "stream-files":
        streaming.run_to_end(streaming.line_files_job(
            spark, a.folder, StreamTables(a.tables), a.checkpoint, available_now=not a.every, processing_time=a.every))
    elif a.cmd == "reset":
        streaming.reset_tables(spark, StreamTables(a.tables))
    return spark


if __name__ == "__main__":
    session = main()
    if session is not None:
        session.stop()
