"""Who can have caught something from whom: contact tracing in the order of time.

A person passes something on only after having caught it.  Exposures are followed
up to a day after the first possible one, then four days, sixteen, and so on.  Within
such a span, each round takes the people whose exposure was found or moved earlier,
and looks for others who then spent long enough with them.  An exposure only ever
moves earlier, so the rounds end with everyone's earliest one, and whoever is
exposed by the end of a span need not be looked at as a contact again.

Carriers and others are dealt into groups, and each two groups meet in one task
with all their minutes.  It adds up a pair's minutes at once, so people are
shuffled but never pairs, of which a busy room has far more.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.time import HOUR_MS, MINUTE_MS, SLOTS
from roomflow.operators.contacts import presence_masks
from roomflow.session import written_once

DAY_MS = 24 * HOUR_MS
# Carriers and others who meet in one task, and how many of their shared hours it holds at a time.
GROUP_CARRIERS, GROUP_OTHERS, STRIP_HOURS = 20_000, 100_000, 1_000_000

_EXPOSURES = "user_id string, exposed_ms long, source_user string"


def _first_minutes(count: np.ndarray) -> np.ndarray:
    """Masks of the first ``count`` minutes of an hour."""
    return (np.int64(1) << np.clip(count, 0, SLOTS).astype(np.int64)) - 1


def _hours_of(people: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Per hour that someone spent in a room: the person's position in ``people``, the
    room, the hour, the minutes there and those of them up to the person's exposure."""
    hours = pc.list_flatten(people["hours"])
    person = np.repeat(np.arange(len(people)), pc.list_value_length(people["hours"]).to_numpy())
    hour_ms, mask = (pc.struct_field(hours, name).to_numpy() for name in ("hour_ms", "mask"))
    exposed_ms = pc.fill_null(people["exposed_ms"], np.iinfo(np.int64).max // 2).to_numpy()[person]
    return person, pc.struct_field(hours, "room_id"), hour_ms, mask, mask & _first_minutes((exposed_ms - hour_ms) // MINUTE_MS + 1)


def _minute_of_nth(masks: np.ndarray, starts: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The minute of the hour in which the ``nth`` minute falls, counted over all
    masks of each group; ``starts`` are the groups' first positions."""
    sizes = np.diff(np.append(starts, len(masks)))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), SLOTS - 1)
    while (low < high).any():
        middle = (low + high) // 2
        so_far = np.add.reduceat(np.bitwise_count(masks & np.repeat(_first_minutes(middle + 1), sizes)), starts, dtype=np.int64)
        low, high = np.where(so_far >= nth, low, middle + 1), np.where(so_far >= nth, middle, high)
    return low


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal ``keys`` begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _exposures_of_groups(needed: int):
    """When each of a group of others was first exposed by one of a group of carriers."""

    def exposures(people: pa.Table) -> pa.Table:
        carriers, others = people.filter(people["carries"]), people.filter(pc.invert(people["carries"]))
        nothing = pa.table({"user_id": pa.array([], pa.string()), "exposed_ms": pa.array([], pa.int64()), "source_user": pa.array([], pa.string())})
        if not len(carriers) or not len(others):
            return nothing
        carriers = carriers.take(pc.sort_indices(carriers["user_id"]))  # in code point order
        source, source_room, source_hour, mask, before = _hours_of(carriers)
        carried = mask & ~before
        other, room, hour, _, still_open = _hours_of(others)
        rooms = pa.chunked_array(source_room.chunks + room.chunks).combine_chunks().dictionary_encode().indices.to_numpy()
        hours, hour_no = np.unique(np.concatenate([source_hour, hour]), return_inverse=True)
        places = rooms.astype(np.int64) * len(hours) + hour_no
        order = np.argsort(places[:len(source)], kind="stable")
        source, carried, source_places = source[order], carried[order], places[:len(source)][order]
        first = np.searchsorted(source_places, places[len(source):], "left")
        met = np.searchsorted(source_places, places[len(source):], "right") - first
        hour_no, parts = hour_no[len(source):], [nothing]

        # Others one after another, as many at a time as have STRIP_HOURS hours with carriers.
        strips = np.cumsum(met) // STRIP_HOURS
        ends = np.append(_starts(other)[1:], len(other))
        ends = ends[np.append(np.diff(strips[ends - 1]) > 0, True)]
        for start, end in zip(np.append(0, ends[:-1]), ends):
            n = met[start:end]
            row = np.repeat(np.arange(start, end), n)
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
            both = still_open[row] & carried[at]
            row, at, both = (x[both != 0] for x in (row, at, both))
            if not len(row):
                continue
            pair = other[row] * len(carriers) + source[at]
            order = np.lexsort((hour_no[row], pair))
            pair, both, of_hour = pair[order], both[order], hour_no[row][order]
            by_hour = _starts(pair * len(hours) + of_hour)  # a mask per room
            minutes = np.add.reduceat(np.bitwise_count(both), by_hour, dtype=np.int64)
            so_far, by_pair = np.cumsum(minutes), _starts(pair[by_hour])
            so_far -= np.repeat((so_far - minutes)[by_pair], np.diff(np.append(by_pair, len(by_hour))))
            reached = (so_far >= needed) & (so_far - minutes < needed)
            if not reached.any():
                continue
            there = np.repeat(reached, np.diff(np.append(by_hour, len(both))))
            pair, both, of_hour = pair[there], both[there], of_hour[there]
            by_hour = _starts(pair)
            pair = pair[by_hour]
            exposed = hours[of_hour[by_hour]] + MINUTE_MS * _minute_of_nth(both, by_hour, needed - (so_far - minutes)[reached])
            person, carrier = np.divmod(pair, len(carriers))
            order = np.lexsort((carrier, exposed, person))
            order = order[_starts(person[order])]
            parts.append(pa.table({"user_id": others["user_id"].take(pa.array(person[order])), "exposed_ms": exposed[order],
                                   "source_user": carriers["user_id"].take(pa.array(carrier[order]))}))
        return pa.concat_tables(parts)

    return exposures


def _dealt(people: DataFrame, carries: bool, groups: int, other_groups: int) -> DataFrame:
    """``people`` in ``groups`` groups, each once for every group of the other side."""
    own, other = ("_carriers", "_others") if carries else ("_others", "_carriers")
    return (people.where(F.size("hours") > 0)
            .select("user_id", "exposed_ms", "hours", F.lit(carries).alias("carries"),
                    F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias(own),
                    F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1))).alias(other)))


def exposures_by(carriers: DataFrame, known: DataFrame, people: DataFrame, needed: int, after_ms: int, until_ms: int,
                 carrier_groups: int = 1, other_groups: int = 1) -> DataFrame:
    """``user_id, exposed_ms, source_user``: when each other person was first exposed
    by ``carriers`` before ``until_ms``, if not later than their exposure in ``known``.
    Who was exposed before ``after_ms`` is left out."""
    exposed_ms = F.col("exposed_ms")
    theirs = (people.join(carriers.select("user_id", "exposed_ms"), "user_id")
              .withColumn("hours", F.filter("hours", lambda h: (h.hour_ms < until_ms) & (h.hour_ms + HOUR_MS > exposed_ms + MINUTE_MS))))
    others = (people.join(known.select("user_id", "exposed_ms"), "user_id", "left").where(exposed_ms.isNull() | (exposed_ms >= after_ms))
              .withColumn("hours", F.filter("hours", lambda h: (h.hour_ms < until_ms) & (exposed_ms.isNull() | (h.hour_ms <= exposed_ms)))))
    return (_dealt(theirs, True, carrier_groups, other_groups).unionByName(_dealt(others, False, other_groups, carrier_groups))
            .groupBy("_carriers", "_others").applyInArrow(_exposures_of_groups(needed), _EXPOSURES))


def exposure_spread(periods: DataFrame, index_user: str, since_ms: int, needed: int = 15,
                    group_carriers: int = GROUP_CARRIERS, group_others: int = GROUP_OTHERS) -> DataFrame:
    """Everyone whom ``index_user``, carrying since ``since_ms``, can have exposed,
    directly or through others: ``user_id, exposed_ms, source_user``.

    A carrier exposes someone in the minute in which they have shared ``needed``
    minutes since the carrier began to carry; minutes in two rooms at once count
    twice.  Others carry from the next minute on.  The earliest exposure counts,
    and of several carriers at once the one that sorts first.
    """
    spark = periods.sparkSession
    first_minute = -(-since_ms // MINUTE_MS) * MINUTE_MS
    known = spark.createDataFrame([(index_user, first_minute - MINUTE_MS, None)], _EXPOSURES)
    # Kept by person, so that the rounds do not shuffle everyone's hours to find who carries.
    by_person = periods.where(F.col("end_ms") >= first_minute).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    people = (presence_masks(by_person).where(F.col("hour_ms") + HOUR_MS > first_minute)
              .groupBy("user_id").agg(F.collect_list(F.struct("room_id", "hour_ms", "mask")).alias("hours")).persist())
    try:
        hour_ms = F.col("hours.hour_ms")
        start_ms, last_ms, n_people = people.agg(F.min(F.when(F.col("user_id") == index_user, F.array_min(hour_ms))),
                                                 F.max(F.array_max(hour_ms)), F.count("*")).first()
        after_ms, days = first_minute, 1
        while start_ms is not None and after_ms <= last_ms:
            until_ms = min(start_ms + days * DAY_MS, last_ms + HOUR_MS)
            carriers, n_carriers = known, known.count()
            while n_carriers:
                found = exposures_by(carriers, known, people, needed, after_ms, until_ms,
                                     1 + n_carriers // group_carriers, 1 + n_people // group_others)
                before = known.withColumn("_before", F.col("exposed_ms"))
                merged = written_once(before.unionByName(found.withColumn("_before", F.lit(None).cast("bigint")))
                                      .groupBy("user_id").agg(F.min(F.struct("exposed_ms", "source_user")).alias("_e"), F.min("_before").alias("_before"))
                                      .select("user_id", "_e.*", "_before"))
                known = merged.drop("_before")
                carriers = merged.where(F.col("_before").isNull() | (F.col("exposed_ms") < F.col("_before"))).drop("_before")
                n_carriers = carriers.count()
            after_ms, days = until_ms, 4 * days
        return known.where(F.col("user_id") != index_user)
    finally:
        people.unpersist()
