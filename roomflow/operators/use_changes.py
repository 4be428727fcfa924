"""Days from which a room was lastingly used more or less than before."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.time import DAY_MS, floor_div
from roomflow.operators.periods import visits

LASTING_DAYS = 7
SHUFFLES = 400
CHANCE = 0.01


def _weekday_levels(counts: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Each day's usual visits by its weekday, the overall ``level`` taken off."""
    weekday = np.arange(len(counts)) % 7
    usual = np.bincount(weekday, counts, 7) / np.maximum(np.bincount(weekday, level, 7), 1e-9)
    return usual[weekday]


def _without_odd_days(use: np.ndarray) -> np.ndarray:
    """Medians of three days in a row: single days vanish, lasting steps stay sharp."""
    padded = np.concatenate([use[..., :1], use, use[..., -1:]], axis=-1)
    return np.median(np.stack([padded[..., :-2], padded[..., 1:-1], padded[..., 2:]]), axis=0)


def _steps(use: np.ndarray, days: np.ndarray) -> np.ndarray:
    """How strongly the mean changes before each position of ``use`` that leaves
    ``LASTING_DAYS`` on both sides; ``days`` are the positions in the calendar."""
    n = use.shape[-1]
    before = np.arange(1, n)
    total = np.cumsum(use, axis=-1)
    first = total[..., :-1] / before
    second = (total[..., -1:] - total[..., :-1]) / (n - before)
    lasting = (days[1:] - days[0] >= LASTING_DAYS) & (days[-1] - days[:-1] >= LASTING_DAYS)
    return np.where(lasting, np.abs(first - second) * np.sqrt(before * (n - before) / n), 0.0)


def change_positions(counts: np.ndarray) -> list[int]:
    """Positions of the lasting changes in a room's daily visits, in order.

    The days' visits are taken relative to their weekday.  The strongest step counts
    if all but ``CHANCE`` of ``SHUFFLES`` random orders of the same days have a weaker
    one.  The parts on both sides are then searched in the same way.
    """
    n = len(counts)
    if n < 2 * LASTING_DAYS:
        return []
    usual = _weekday_levels(counts, np.ones(n))
    open_days = np.flatnonzero(usual > 0)
    if len(open_days) < 4:
        return []
    use = np.sqrt(counts[open_days] / usual[open_days])
    strongest = _steps(_without_odd_days(use), open_days).max()
    orders = np.random.default_rng(n).permuted(np.tile(use, (SHUFFLES, 1)), axis=1)
    if strongest <= 0 or (_steps(_without_odd_days(orders), open_days).max(axis=1) >= strongest).mean() >= CHANCE:
        return []
    for _ in range(3):  # the weekdays' levels and the step are found in turns
        at = int(_steps(_without_odd_days(use), open_days).argmax()) + 1
        # Of days off before the change, the middle one is taken.
        change = (open_days[at - 1] + 1 + open_days[at]) // 2
        level = np.where(np.arange(n) < change, counts[:change].mean(), counts[change:].mean())
        usual = _weekday_levels(counts, level)
        use = np.sqrt(counts[open_days] / np.maximum(usual[open_days], 1e-9))
    return change_positions(counts[:change]) + [change] + [change + c for c in change_positions(counts[change:])]


def _changes_of_room(days: pd.DataFrame) -> pd.DataFrame:
    first = days["day"].min()
    counts = np.bincount(days["day"] - first, days["visits"])
    at = change_positions(counts)
    means = [float(part.mean()) for part in np.split(counts, at)]
    return pd.DataFrame({"room_id": days["room_id"].iloc[0], "day": np.array(at, dtype="int64") + first,
                         "visits_before": means[:-1], "visits_after": means[1:]})


def room_use_changes(periods: DataFrame) -> DataFrame:
    """``room_id, change_day, visits_before, visits_after``: the daily visits of the
    stretches before and from each lasting change.

    Visits are counted on the date they start.  Only one row per room and day goes to
    the search, so a busy room costs as much as a quiet one.  Changes less than a week
    from another, or from the room's first or last date, are not looked for.
    """
    daily = (visits(periods).where(F.col("room_id").isNotNull())
             .groupBy("room_id", floor_div(F.col("start_ms"), DAY_MS).alias("day")).agg(F.count("*").alias("visits")))
    found = daily.groupBy("room_id").applyInPandas(_changes_of_room, "room_id string, day long, visits_before double, visits_after double")
    return found.select("room_id", F.date_from_unix_date(F.col("day").cast("int")).alias("change_day"), "visits_before", "visits_after")
