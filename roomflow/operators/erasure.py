"""Erasing one person from all stored tables on request.

A visit's rows are spread over tables, and some name nobody.  A row goes if it names
the person, if it names nobody but belongs to a visit that some row says is theirs,
or if it cannot be read and its text contains their id.  Rows of the same visit that
name someone else stay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.sources.event_lines import classify_lines
from roomflow.sources.payloads import decode_presence

TABLES = ("location_events", "event_lines", "period_updates", "presence")


def _as_read(name: str, table: DataFrame) -> DataFrame:
    """``table`` with ``_user`` and ``_corr_id`` as its rows tell them, and
    ``_unread``, the text of a row that cannot be read."""
    no_text = F.lit(None).cast("string")
    if name == "event_lines":
        read = classify_lines(table)
        is_event = F.col("_kind") == "event"
        return read.select(*table.columns, F.when(is_event, F.col("user_id")).alias("_user"),
                           F.when(is_event, F.col("corr_id")).alias("_corr_id"), F.when(~is_event, F.col("value")).alias("_unread"))
    if name == "presence":
        users = decode_presence(table.select("id", "payload")).select(F.col("corr_id").alias("_id"), F.struct("user_id").alias("_read"))
        return (table.join(users, F.col("id") == F.col("_id"), "left")
                .select(*table.columns, F.col("_read.user_id").alias("_user"), F.col("id").alias("_corr_id"),
                        F.when(F.col("_read").isNull(), F.col("payload")).alias("_unread")))
    return table.select("*", F.col("user_id").alias("_user"), F.col("corr_id").alias("_corr_id"), no_text.alias("_unread"))


def mark_person(tables: dict[str, DataFrame], user_id: str) -> dict[str, DataFrame]:
    """Each of the four ``tables`` with ``_erase``: whether the row has to go.

    Ids are compared exactly.  ``presence`` has one row per id.
    """
    read = {name: _as_read(name, tables[name]) for name in TABLES}
    visits = None
    for rows in read.values():
        found = rows.where(F.col("_user") == user_id).select(F.col("_corr_id").alias("_theirs"))
        visits = found if visits is None else visits.unionByName(found)
    visits = visits.where(F.col("_theirs").isNotNull()).distinct()
    erase = (F.coalesce(F.col("_user") == user_id, F.lit(False)) | (F.col("_user").isNull() & F.col("_theirs").isNotNull())
             | F.coalesce(F.contains("_unread", F.lit(user_id)), F.lit(False)))
    return {name: rows.join(visits, F.col("_corr_id") == F.col("_theirs"), "left")
            .select(*tables[name].columns, erase.alias("_erase")) for name, rows in read.items()}


def erasure_report(marked: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows_removed, rows_kept``, also for tables that lose nothing."""
    report = None
    for name, rows in marked.items():
        counts = rows.agg(F.count_if("_erase").alias("rows_removed"), F.count_if(~F.col("_erase")).alias("rows_kept"))
        counts = counts.select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept")
        report = counts if report is None else report.unionByName(counts)
    return report
