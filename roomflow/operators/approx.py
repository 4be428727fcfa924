"""Approximate reports with stated error bounds, built on Spark's mergeable
sketches (HyperLogLog and the Greenwald-Khanna quantile summary), which
are combined partially on the map side and never hold a group's values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.operators.periods import visits
from roomflow.operators.visits import duration, visit_days

# Relative standard deviation of the distinct-count sketch; keeps almost all
# estimates within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The frequent-items sketch names at least so many items, and can track so many at most.
MIN_FREQUENT, MAX_TRACKED = 1000, 1_000_000


def approx_daily_unique_visitors(periods: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people per room and UTC day (same keys as the exact
    report), with a relative standard deviation of at most ``rsd``.

    Most rooms have few visitors a day.  Their sketches stay small, unlike those of
    ``approx_count_distinct``, which take 13 KB each in every task.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    v = visits(periods).where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull())
    return (visit_days(v).groupBy("room_id", "day")
            .agg(F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)), F.lit(1)).cast("double")
                 .alias("visitors_estimate")))


def approx_dwell_quantiles(periods: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per room: exact visit count and approximate median and 90th-percentile
    visit length (values taken from the data, rank error <= n/accuracy)."""
    v = visits(periods).where(F.col("room_id").isNotNull())
    q = F.percentile_approx(duration(), [0.5, 0.9], accuracy)
    return (v.groupBy("room_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("room_id", "visits", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")))


def frequent_badges(events: DataFrame, support: float = 0.005) -> DataFrame:
    """Badges with at least ``support`` of all events that name a badge.

    A frequent-items sketch finds the candidates; only those are then counted, so
    no task keeps a counter for every badge.  At most 1 / ``support`` badges can
    qualify.  The sketch names twice as many, as its estimates can put rarer ones
    first, and tracks ten times those; a support too small for that is refused.
    """
    candidates = max(MIN_FREQUENT, math.ceil(2 / support)) if support > 0 else math.inf
    if 10 * candidates > MAX_TRACKED:
        raise ValueError(f"support must be at least {20 / MAX_TRACKED}")
    named = events.where(F.col("user_id").isNotNull())
    found = named.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(user_id, {candidates}, {10 * candidates})").alias("top")).first()
    candidates = [x["item"] for x in found["top"] or []]
    return (named.where(F.col("user_id").isin(candidates)).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events_estimate"))
            .where(F.col("events_estimate") >= support * found["total"]))
