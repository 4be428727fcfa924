"""Exact per-group rank selection without gathering a group in one task.

``exact_quantiles`` returns, per group, the smallest value ``v`` with at least
``ceil(p * n)`` values ``<= v``.  Collecting each group's values (as
``percentile`` or a window sort would) puts a whole hot group into one task.
Instead the values are first counted per (group, value) with map-side
combining, then the target rank is located by radix selection: three passes
over 21-bit digits of the 64-bit value, each a bucket histogram, a running sum
over at most 2**22 buckets and a pick.  Every pass joins on (group, parent
bucket), so a hot group spreads over many keys, and no window ever holds more
than one bucket range of one group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = [(42, None), (21, 42), (0, 21)]  # (shift of this digit, shift of the parent)


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    percents: dict[str, int]) -> DataFrame:
    """Exact lower quantiles of ``value`` per ``keys``.

    ``percents`` maps output column names to whole percentages, e.g.
    ``{"p50_ms": 50, "p90_ms": 90}``.  Rows whose value is null are ignored.
    The result has ``keys``, ``n`` (the count) and one column per percent.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("_q"),
                                F.floor((F.col("n") * pct + 99) / 100).cast("bigint").alias("_need"))
                       for name, pct in percents.items()])
    state = sizes.select(*keys, F.inline(wanted)).withColumn("_prefix", F.lit(None).cast("bigint"))

    for shift, parent in _LEVELS:
        hist = counts.groupBy(*keys, F.shiftright("_v", shift).alias("_b")).agg(F.sum("_c").alias("_bc"))
        if parent is None:
            cand = hist.join(state.drop("_prefix"), list(keys))
        else:
            hist = hist.withColumn("_prefix", F.shiftright("_b", parent - shift))
            cand = hist.join(state, [*keys, "_prefix"])
        w = (Window.partitionBy(*keys, "_q").orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cand = cand.withColumn("_cum", F.sum("_bc").over(w))
        state = (cand.where((F.col("_cum") >= F.col("_need"))
                            & (F.col("_cum") - F.col("_bc") < F.col("_need")))
                 .select(*keys, "_q",
                         (F.col("_need") - (F.col("_cum") - F.col("_bc"))).alias("_need"),
                         F.col("_b").alias("_prefix")))

    picked = state.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_prefix"))).alias(name) for name in percents])
    return sizes.join(picked, list(keys)).select(*keys, "n", *percents.keys())
