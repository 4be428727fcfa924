"""Batch queries: each reads the tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns a lazy DataFrame.

The scans name only the columns a query uses, so Parquet reads are pruned,
and every query runs over whole tables.
"""

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import (
    approx, badge_visits, erasure, exposure, forecast, moves, occupancy, quality, room_groups, routes, series, sessions,
    unusual_hours, use_changes, visitor_summaries, visits)
from roomflow.operators import periods as P
from roomflow.operators import tables as TB
from roomflow.operators.timelines import period_hours as _period_hours
from roomflow.operators.timelines import timelines_from_periods
from roomflow.sources import event_lines as EL
from roomflow.sources import payloads as PL
from roomflow.sources.tables import read_table
from roomflow.sources.timeline_csv import csv_records, parse_timeline_csv_lines

FOLD_COLUMNS = ["seq", "corr_id", "event_type", "user_id", "room_id", "time_ms"]

# Defaults of the parameterised reports.
HEADCOUNT_AT_MS = 1771237800000  # 2026-02-16 10:30 UTC
CONTACT_INDEX_USER = "emp-000000003"
CONTACT_MIN_MINUTES = 15
CONTACT_MAX_HOPS = 3
EXPOSED_SINCE_MS = 1770595200000  # 2026-02-09 00:00 UTC
CROWDING_THRESHOLD = 10
SERIES_ROOM = "hq-atrium"
LOCAL_ZONE = "Asia/Kolkata"


# --- inputs ---------------------------------------------------------------

def location_events(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The decoded events table, optionally pruned to ``columns``."""
    return read_table(spark, tables_dir, "location_events", columns)


def periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence periods folded from ``location_events`` in arrival order."""
    return P.presence_periods(location_events(spark, tables_dir, FOLD_COLUMNS))


def timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly room timelines of the periods folded from ``location_events``."""
    return timelines_from_periods(periods(spark, tables_dir))


def stored_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored presence table, decoded."""
    return PL.decode_presence(read_table(spark, tables_dir, "presence"))


def stored_timelines(spark: SparkSession, tables_dir: str, keep_id: bool = False) -> DataFrame:
    """The stored timeline table, decoded (with its storage id if ``keep_id``)."""
    return PL.decode_timelines(read_table(spark, tables_dir, "room_timelines"), keep_id=keep_id)


def period_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period changelog table."""
    return read_table(spark, tables_dir, "period_updates")


def current_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value of every corr_id of the changelog."""
    return P.latest_values(period_updates(spark, tables_dir))


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event lines table."""
    return read_table(spark, tables_dir, "event_lines")


# --- periods and timelines ------------------------------------------------

def batch_events_to_timelines(spark, tables_dir):
    """Per-minute period counts for every room and UTC hour: the main job."""
    return timelines(spark, tables_dir)


def presence_periods(spark, tables_dir):
    """One period per corr_id folded from the events in arrival order;
    incomplete and inverted periods are kept."""
    return periods(spark, tables_dir)


def complete_periods(spark, tables_dir):
    """The periods with both an entry and an exit time (inverted ones included)."""
    return P.complete_periods(periods(spark, tables_dir))


def open_periods(spark, tables_dir):
    """People who entered a room and have not left, as of the end of the data."""
    return P.open_periods(periods(spark, tables_dir))


def period_hours(spark, tables_dir):
    """One row per complete period and UTC hour it touches, with the first and
    last minute it covers there."""
    return _period_hours(periods(spark, tables_dir))


def timelines_in_zone(spark, tables_dir, zone: str = LOCAL_ZONE):
    """Hourly timelines with hours and minutes taken on ``zone``'s local clock."""
    return timelines_from_periods(periods(spark, tables_dir), zone=zone)


def timelines_from_presence(spark, tables_dir):
    """All hourly timelines rebuilt from the stored presence table alone (recovery)."""
    return timelines_from_periods(stored_periods(spark, tables_dir))


def timelines_from_changelog(spark, tables_dir):
    """Hourly timelines from a period changelog, each corr_id counted once at
    its latest value."""
    return timelines_from_periods(current_updates(spark, tables_dir))


def legacy_changelog_timelines(spark, tables_dir):
    """Every changelog row counted as a period of its own, as the original
    additive store did."""
    return timelines_from_periods(period_updates(spark, tables_dir))


def latest_period_snapshot(spark, tables_dir):
    """The latest value of every corr_id of the period changelog (compaction)."""
    return current_updates(spark, tables_dir).select(
        "corr_id", "batch_id", "user_id", "room_id", "start_ms", "end_ms")


def periods_to_events(spark, tables_dir):
    """Stored periods unpivoted into their ENTER and LEAVE events."""
    return P.periods_to_events(stored_periods(spark, tables_dir))


# --- ingest and codecs ----------------------------------------------------

def ingest_event_lines(spark, tables_dir):
    """Raw JSON event lines decoded into typed events, keeping arrival position."""
    return EL.decode_event_lines(event_lines(spark, tables_dir))


def rejected_event_lines(spark, tables_dir):
    """Non-empty raw lines that do not decode, with the first failed check."""
    return EL.rejected_event_lines(event_lines(spark, tables_dir))


def ingest_file_audit(spark, tables_dir):
    """Per incoming file: lines read, decoded, rejected and empty, and its seq range."""
    return EL.file_audit(event_lines(spark, tables_dir))


def encode_events(spark, tables_dir):
    """Typed events written back as wire-format JSON lines."""
    return EL.encode_event_lines(location_events(spark, tables_dir))


def encode_presence_payloads(spark, tables_dir):
    """Folded periods in the stored key/JSON form."""
    return PL.encode_presence(periods(spark, tables_dir))


def encode_timeline_payloads(spark, tables_dir):
    """Computed timelines in the stored key/JSON form."""
    return PL.encode_timelines(timelines(spark, tables_dir))


def decode_presence_payloads(spark, tables_dir):
    """The stored key/JSON presence table as typed periods; unreadable rows are skipped."""
    return stored_periods(spark, tables_dir)


def decode_timeline_payloads(spark, tables_dir):
    """The stored key/JSON timeline table as typed rows; unreadable rows are skipped."""
    return stored_timelines(spark, tables_dir)


# --- keyed tables ---------------------------------------------------------

def lookup_periods(spark, tables_dir):
    """One answer per period request: the stored period or a miss with nulls."""
    return TB.lookup_periods(read_table(spark, tables_dir, "period_requests"),
                             stored_periods(spark, tables_dir))


def lookup_timelines(spark, tables_dir):
    """One answer per timeline request: the stored 60 counts or null on a miss."""
    return TB.lookup_timelines(read_table(spark, tables_dir, "timeline_requests"),
                               stored_timelines(spark, tables_dir, keep_id=True))


def upsert_periods(spark, tables_dir):
    """The stored presence table with every changelog key replaced by its current value."""
    return TB.upsert_periods(stored_periods(spark, tables_dir), period_updates(spark, tables_dir))


def upsert_timelines(spark, tables_dir):
    """Stored timelines with every room-hour the events reach replaced by the
    recomputed vector."""
    stored = TB.dedup_timelines(stored_timelines(spark, tables_dir, keep_id=True))
    return TB.upsert_timelines(stored, timelines(spark, tables_dir))


def add_periods_to_timelines(spark, tables_dir):
    """Stored timelines plus the minutes of the changelog's current periods
    (the additive updater)."""
    stored = TB.dedup_timelines(stored_timelines(spark, tables_dir, keep_id=True))
    fresh = timelines_from_periods(current_updates(spark, tables_dir))
    return TB.add_to_timelines(stored, fresh)


def timeline_drift_report(spark, tables_dir):
    """Room-hours where the stored and recomputed timelines differ or exist on one side only."""
    stored = TB.dedup_timelines(stored_timelines(spark, tables_dir, keep_id=True))
    return TB.timeline_drift(stored, timelines(spark, tables_dir))


# --- series ---------------------------------------------------------------

def room_minute_series(spark, tables_dir, room: str = SERIES_ROOM):
    """One room's minute series from exported CSV lines, numbered from 1 in time order."""
    csv = parse_timeline_csv_lines(read_table(spark, tables_dir, "timeline_csv", ["value"]))
    return series.room_minute_series(csv, room).select("room_id", "minute_ms", "occupancy", "minute_index")


def all_rooms_minute_series(spark, tables_dir):
    """Every stored timeline flattened to minutes, numbered within each room."""
    return series.all_rooms_minute_series(stored_timelines(spark, tables_dir))


def densify_timelines(spark, tables_dir):
    """Each named room's timelines with missing hours between its first and
    last filled with zeros."""
    return series.densify_timelines(timelines(spark, tables_dir))


def occupancy_rolling_average(spark, tables_dir):
    """Every minute's occupancy with its trailing 15-minute mean across hour boundaries."""
    return series.occupancy_rolling_average(timelines(spark, tables_dir))


def crowding_runs(spark, tables_dir, threshold: int = CROWDING_THRESHOLD):
    """Maximal runs of minutes in which a room's count stayed at or above ``threshold``."""
    return series.crowding_runs(timelines(spark, tables_dir), threshold)


# --- occupancy reports ----------------------------------------------------

def room_peak_occupancy(spark, tables_dir):
    """Per room: peak count, the first minute it was reached, person-minutes and hours."""
    return occupancy.room_peak_occupancy(timelines(spark, tables_dir))


def daily_room_utilisation(spark, tables_dir):
    """Per room and UTC day: person-minutes, peak and occupied minutes."""
    return occupancy.daily_room_utilisation(timelines(spark, tables_dir))


def hourly_occupancy_stats(spark, tables_dir):
    """Per room-hour: person-minutes, peak, mean occupancy and occupied minutes."""
    return occupancy.hourly_occupancy_stats(timelines(spark, tables_dir))


def busiest_rooms_top_k(spark, tables_dir, k: int = 10):
    """The ``k`` rooms with the most person-minutes, ranked."""
    return occupancy.busiest_rooms_top_k(timelines(spark, tables_dir), k)


def busiest_hours_per_room(spark, tables_dir, k: int = 3):
    """Each named room's ``k`` busiest hours by person-minutes."""
    return occupancy.busiest_hours_per_room(timelines(spark, tables_dir), k)


def occupancy_histogram(spark, tables_dir):
    """Per room, the number of counted minutes at each occupancy level."""
    return occupancy.occupancy_histogram(timelines(spark, tables_dir))


def weekly_occupancy_profile(spark, tables_dir):
    """Per room, weekday and hour of day: hours with data, mean occupancy and peak."""
    return occupancy.weekly_occupancy_profile(timelines(spark, tables_dir))


def occupancy_forecast(spark, tables_dir):
    """Next week's hourly mean occupancy per room from a decayed weekly profile."""
    return forecast.occupancy_forecast(timelines(spark, tables_dir))


# --- people and visits ----------------------------------------------------

def user_visit_summary(spark, tables_dir):
    """Per person: visits, time present, distinct rooms, first entry and last exit."""
    return visits.user_visit_summary(periods(spark, tables_dir))


def user_daily_dwell(spark, tables_dir):
    """Per person and UTC day: visits touching the day and time present, split at midnight."""
    return visits.user_daily_dwell(periods(spark, tables_dir))


def room_transitions(spark, tables_dir):
    """Counts of moves from each visit's room to the same person's next visit's room."""
    return visits.room_transitions(periods(spark, tables_dir))


def frequent_room_routes(spark, tables_dir, min_people: int = 3):
    """Routes through three or more rooms that at least ``min_people`` took."""
    return routes.frequent_room_routes(periods(spark, tables_dir), min_people)


def unusual_room_hours(spark, tables_dir):
    """Hours in which a room was fuller or emptier than usual at that time of the week."""
    return unusual_hours.unusual_room_hours(timelines(spark, tables_dir))


def room_use_changes(spark, tables_dir):
    """Days from which a room was lastingly used more or less than before."""
    return use_changes.room_use_changes(periods(spark, tables_dir))


def rooms_used_alike(spark, tables_dir):
    """Rooms in groups that are used at the same times of the week."""
    return room_groups.rooms_used_alike(timelines(spark, tables_dir))


def room_move_forecast(spark, tables_dir):
    """People expected to move between each two rooms in each hour of the coming week."""
    return moves.room_move_forecast(periods(spark, tables_dir))


def daily_unique_visitors(spark, tables_dir):
    """Distinct people and visits per room and UTC day."""
    return visits.daily_unique_visitors(periods(spark, tables_dir))


def current_room_headcount(spark, tables_dir, at_ms: int = HEADCOUNT_AT_MS):
    """People present per room at instant ``at_ms``, including those not yet left."""
    return visits.current_room_headcount(periods(spark, tables_dir), at_ms)


def room_dwell_percentiles(spark, tables_dir):
    """Exact median and 90th-percentile visit length per room."""
    return visits.room_dwell_percentiles(periods(spark, tables_dir))


def visit_duration_histogram(spark, tables_dir):
    """Visits per room and duration class."""
    return visits.visit_duration_histogram(periods(spark, tables_dir))


def user_favourite_room(spark, tables_dir):
    """Each person's room with the most time present."""
    return visits.user_favourite_room(periods(spark, tables_dir))


def exposure_spread(spark, tables_dir, index_user: str = CONTACT_INDEX_USER,
                    since_ms: int = EXPOSED_SINCE_MS, needed: int = CONTACT_MIN_MINUTES):
    """Everyone whom ``index_user``, carrying since ``since_ms``, can have exposed,
    with the earliest time and its carrier."""
    return exposure.exposure_spread(periods(spark, tables_dir), index_user, since_ms, needed)


# --- approximate ----------------------------------------------------------

def approx_daily_unique_visitors(spark, tables_dir):
    """Sketch-based distinct people per room and UTC day."""
    return approx.approx_daily_unique_visitors(periods(spark, tables_dir))


def approx_dwell_quantiles(spark, tables_dir):
    """Approximate median and 90th-percentile visit length per room with bounded rank error."""
    return approx.approx_dwell_quantiles(periods(spark, tables_dir))


def approx_frequent_badges(spark, tables_dir):
    """Badges with at least half a percent of all named events."""
    return approx.frequent_badges(location_events(spark, tables_dir, ["user_id"]))


def visitors_over_date_ranges(spark, tables_dir):
    """Per room and day with a visitor, the estimated distinct people of the last 7
    and 28 days, from daily summaries."""
    return visitor_summaries.trailing_visitors(visitor_summaries.visitor_summaries(periods(spark, tables_dir)))


# --- event quality --------------------------------------------------------

def period_anomalies(spark, tables_dir):
    """Data-quality issues per corr_id (incomplete, inverted, overlong,
    conflicting, repeated)."""
    return quality.period_anomalies(location_events(spark, tables_dir, FOLD_COLUMNS))


def duplicate_events(spark, tables_dir):
    """Events that arrived more than once, with copies, seq range and agreement."""
    return quality.duplicate_events(location_events(spark, tables_dir))


def person_marked(spark, tables_dir, user_id: str) -> dict[str, DataFrame]:
    """The stored tables with the rows to erase marked."""
    return erasure.mark_person({name: read_table(spark, tables_dir, name) for name in erasure.TABLES}, user_id)


def erase_person(spark, tables_dir, user_id: str = CONTACT_INDEX_USER):
    """How many rows of each stored table go and stay when ``user_id`` is erased."""
    return erasure.erasure_report(person_marked(spark, tables_dir, user_id))


def dedup_location_events(spark, tables_dir):
    """Each event's first arrival."""
    return quality.dedup_events(location_events(spark, tables_dir))


def late_event_report(spark, tables_dir):
    """Per micro-batch: events, late events and the largest lateness against arrival order."""
    return quality.late_event_report(location_events(spark, tables_dir, ["batch_id", "seq", "time_ms"]))


def hourly_arrivals(spark, tables_dir):
    """Arrivals, departures and untyped events per room and UTC hour, each event once."""
    return quality.hourly_arrivals(location_events(spark, tables_dir))


def user_first_last_seen(spark, tables_dir):
    """Per badge: first and last event time, distinct events and rooms."""
    return quality.user_first_last_seen(location_events(spark, tables_dir))


# --- sessions, capacities, exchange ----------------------------------------

def visit_sessions(spark, tables_dir):
    """Each person's visits joined where the gap between them is short."""
    return sessions.visit_sessions(periods(spark, tables_dir))


def visits_without_correlation_ids(spark, tables_dir):
    """Visits put together from badge events by person, room and time alone."""
    return badge_visits.visits_without_correlation_ids(
        location_events(spark, tables_dir, ["user_id", "room_id", "event_type", "time_ms"]))


def estimate_missing_exits(spark, tables_dir):
    """When people who never badged out probably left."""
    return sessions.estimate_missing_exits(periods(spark, tables_dir))


def room_capacity_alerts(spark, tables_dir):
    """Minutes in which a room held more people than its capacity."""
    return occupancy.room_capacity_alerts(timelines(spark, tables_dir), read_table(spark, tables_dir, "room_capacities"))


def timeline_csv_records(spark, tables_dir):
    """All stored timelines as records of the CSV export."""
    return csv_records(stored_timelines(spark, tables_dir))
