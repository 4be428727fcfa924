"""Presence periods: folding events by correlation id, and simple period views.

A period is the fold of all events sharing a correlation id:

* ``user_id`` and ``room_id`` come from the first event to arrive;
* ``start_ms`` is the time of the last-arriving event whose type is exactly
  ``ENTER``;
* ``end_ms`` is the time of the last-arriving other event (``LEAVE`` or
  untyped).

Arrival order (``seq``) decides, never event time, so a re-sent or corrected
event that arrives last sets its bound.  The fold is associative: partial
states (with the arrival position that set each field) merge with
``min_by``/``max_by``, which lets Spark pre-aggregate per partition before the
shuffle and lets the streaming jobs merge new events into stored state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["corr_id", "user_id", "room_id", "start_ms", "end_ms"]


def is_enter(event_type: Column) -> Column:
    """True exactly for ``ENTER``; null and every other type are exits."""
    return event_type.eqNullSafe("ENTER")


def event_states(events: DataFrame, order: str = "seq", keep=()) -> DataFrame:
    """One partial fold state per event (not yet merged); ``keep`` names
    extra columns to carry, such as the micro-batch id."""
    enter = is_enter(F.col("event_type"))
    return events.select(
        "corr_id", *keep,
        F.col(order).alias("first_seq"),
        "user_id", "room_id",
        F.when(enter, F.col(order)).alias("start_seq"),
        F.when(enter, F.col("time_ms")).alias("start_ms"),
        F.when(~enter, F.col(order)).alias("end_seq"),
        F.when(~enter, F.col("time_ms")).alias("end_ms"),
    )


def merge_state_exprs() -> list[tuple[str, Column]]:
    """(name, aggregate) pairs that merge fold states of one key into one
    state; usable in ``agg`` and, with ``over``, as running window merges."""
    return [
        ("first_seq", F.min("first_seq")),
        ("_first", F.min_by(F.struct("user_id", "room_id"), "first_seq")),
        ("start_seq", F.max("start_seq")),
        ("start_ms", F.max_by("start_ms", "start_seq")),
        ("end_seq", F.max("end_seq")),
        ("end_ms", F.max_by("end_ms", "end_seq")),
    ]


def _unpack_first(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys, "first_seq", F.col("_first.user_id").alias("user_id"),
                     F.col("_first.room_id").alias("room_id"),
                     "start_seq", "start_ms", "end_seq", "end_ms")


def merge_states(states: DataFrame, keys=("corr_id",)) -> DataFrame:
    """Merge fold states by key (one shuffle, partially aggregated)."""
    merged = states.groupBy(*keys).agg(*[e.alias(n) for n, e in merge_state_exprs()])
    return _unpack_first(merged, keys)


def running_states(states: DataFrame, key: str, order: str) -> DataFrame:
    """For every row, the merge of all states of its key up to and including
    it in ``order`` (nulls first): the value a key had after each step."""
    w = (Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ran = states.select(key, order, *[e.over(w).alias(n) for n, e in merge_state_exprs()])
    return _unpack_first(ran, (key, order))


def presence_periods(events: DataFrame, order: str = "seq") -> DataFrame:
    """Fold events into one period per ``corr_id``.

    ``order`` names a unique, sortable arrival column.  Incomplete and
    inverted periods are kept.
    """
    enter = is_enter(F.col("event_type"))
    first = F.min_by(F.struct("user_id", "room_id"), order)
    return events.groupBy("corr_id").agg(
        first.getField("user_id").alias("user_id"),
        first.getField("room_id").alias("room_id"),
        F.max_by("time_ms", F.when(enter, F.col(order))).alias("start_ms"),
        F.max_by("time_ms", F.when(~enter, F.col(order))).alias("end_ms"),
    )


def periods_by_time(events: DataFrame) -> DataFrame:
    """Periods of events without an arrival order, such as lines of plain files.

    The latest times set the bounds; person and room come from the earliest
    event, ties going to the smallest event id.  Repeating or reordering events
    changes nothing.
    """
    enter = is_enter(F.col("event_type"))
    first = F.min(F.struct("time_ms", "event_id", "room_id", "user_id"))
    return events.groupBy("corr_id").agg(
        first.getField("user_id").alias("user_id"), first.getField("room_id").alias("room_id"),
        F.max(F.when(enter, F.col("time_ms"))).alias("start_ms"), F.max(F.when(~enter, F.col("time_ms"))).alias("end_ms"))


def complete_periods(periods: DataFrame) -> DataFrame:
    """Periods with both bounds; inverted ones (end before start) stay."""
    return periods.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())


def visits(periods: DataFrame) -> DataFrame:
    """Complete, non-inverted periods: the visits used by the reports."""
    return complete_periods(periods).where(F.col("start_ms") <= F.col("end_ms"))


def open_periods(periods: DataFrame) -> DataFrame:
    """Periods that have entered and not (yet) left."""
    return (periods.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNull())
            .select("corr_id", "user_id", "room_id", "start_ms"))


def latest_values(updates: DataFrame, key: str = "corr_id", order: str = "batch_id",
                  columns=("user_id", "room_id", "start_ms", "end_ms")) -> DataFrame:
    """Current value of every key of a changelog: its row with the largest
    ``order``.  A later null replaces an earlier value."""
    latest = F.max_by(F.struct(*columns), order)
    return (updates.groupBy(key)
            .agg(F.max(order).alias(order), latest.alias("_v"))
            .select(key, order, *[F.col("_v").getField(c).alias(c) for c in columns]))


def periods_to_events(periods: DataFrame) -> DataFrame:
    """Unpivot each period into its ENTER (id + 'A') and LEAVE (id + 'B')
    events; missing bounds give no event.  Folding the result returns the
    periods."""
    both = F.array(
        F.struct(F.concat("corr_id", F.lit("A")).alias("event_id"),
                 F.lit("ENTER").alias("event_type"),
                 F.col("start_ms").alias("time_ms")),
        F.struct(F.concat("corr_id", F.lit("B")).alias("event_id"),
                 F.lit("LEAVE").alias("event_type"),
                 F.col("end_ms").alias("time_ms")),
    )
    return (periods
            .select("corr_id", "user_id", "room_id", F.inline(both))
            .where(F.col("time_ms").isNotNull())
            .select("event_id", "corr_id", "event_type", "user_id", "room_id", "time_ms"))
