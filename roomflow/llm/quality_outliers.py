"""Quality rules and multivariate outliers of text statistics.

Fixed rules drop very short and repetitive texts.  The others are compared with
their peers, the texts of the same language and source: four statistics make a
vector, and a text is an outlier if its vector is far from the peers' centre,
measured by their covariance.  Centre and covariance are minimum-covariance-
determinant estimates: they come from the tightest half of the peers, so that
bad texts cannot hide by widening the spread while they are the smaller part.
Few peers tell little, so their estimates lean on those of the whole language,
and these on those of all texts, the more the fewer there are.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import let, stored
from roomflow.llm.text import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
# What the wider group's estimate counts for, in texts of a group's core.
PRIOR_TEXTS = 50
CORE_SHARE, STEPS = 0.5, 4
BROADCAST_GROUPS = 50_000
REJECT_PROBABILITY = 1e-6
# Differences this small never matter, however much the peers agree.
VECTOR = {"word_length": 0.08, "symbols": 0.05, "repeated_lines": 0.08, "repeated_words": 0.1}
PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none.

    ``n_words`` and ``word_chars``: words between ASCII white space and their
    characters.  ``n_symbols``: characters of ``SYMBOLS``.  ``n_lines`` and
    ``n_dup_lines``: lines with a word, and those equal to an earlier one.
    ``n_repeat_words``: words in five-word windows that occur more than once.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def without(chars: str) -> Column:
        return F.char_length(F.translate(text, chars, ""))

    return {
        "word_chars": without(WHITE_SPACE).cast("long"),
        "n_symbols": (F.char_length(text) - without(SYMBOLS)).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "word_counts": let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                     _repeated_words(w).cast("long").alias("n_repeat_words"))),
    }


def _repeated_words(words: Column) -> Column:
    last = F.size(words) - REPEAT_WINDOW
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)])))

    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = let(in_order, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))), lambda x: x["at"])))
        steps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(REPEAT_WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.coalesce(F.when(last >= 0, found), F.lit(0))


def chi_square_tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable of even degree exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(tail: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, degrees) > tail else (low, middle)
    return high


def measured(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``: the squared Mahalanobis distance from their
    peers' centre, by forward substitution through the Cholesky factor."""
    joined = rows.join(estimates, "peers")
    solved: list[Column] = []
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.col(f"centre_{i}")
        for j in range(i):
            rest = rest - F.col(f"factor_{i}{j}") * F.col(f"_z{j}")
        joined = joined.withColumn(f"_z{i}", rest / F.col(f"factor_{i}{i}"))
        solved.append(F.pow(F.col(f"_z{i}"), 2))
    limit = [c for c in estimates.columns if c == "limit"]
    return joined.withColumn("distance", reduce(Column.__add__, solved)).select(*rows.columns, *limit, "distance")


def _to_join(groups: DataFrame) -> DataFrame:
    """A table with a row for each group, stored and sent to all tasks if its
    size allows: one group can hold much of all rows and must not be gathered
    for the join."""
    table = stored(groups, "peer-groups")
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Medians and quartile distances, without covariances."""
    quartiles = rows.groupBy("peers").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in VECTOR])
    columns = []
    for i, (name, floor) in enumerate(VECTOR.items()):
        columns += [F.col(name)[1].alias(f"centre_{i}"),
                    F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.349, F.lit(floor)).alias(f"factor_{i}{i}")]
        columns += [F.lit(0.0).alias(f"factor_{i}{j}") for j in range(i)]
    return quartiles.select("peers", *columns)


def _estimates(core: DataFrame, widen: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's core, which is
    widened because a core spreads less than the whole."""
    names = list(VECTOR)
    return _with_factors(core.groupBy("peers").agg(
        F.count("*").alias("n_core"), *[F.avg(x).alias(f"centre_{i}") for i, x in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) * widen).alias(f"spread_{i}{j}") for i, j in PAIRS]))


def _with_factors(table: DataFrame) -> DataFrame:
    """``table`` with the Cholesky factors ``factor_ij`` of its covariances ``spread_ij``."""
    for i, j in PAIRS:
        rest = F.col(f"spread_{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"factor_{i}{k}") * F.col(f"factor_{j}{k}")
        floor = list(VECTOR.values())[i] ** 2
        table = table.withColumn(f"factor_{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"factor_{j}{j}"))
    return table


def peer_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per group of ``peers``.

    Each step measures all rows by the last estimate and makes the next from the
    nearest ``CORE_SHARE`` of every group, which never raises the determinant.
    """
    degrees = len(VECTOR)
    edge = chi_square_quantile(1 - CORE_SHARE, degrees)
    widen = CORE_SHARE / (1 - chi_square_tail(edge, degrees + 2))
    estimates = _first_estimates(rows)
    for _ in range(STEPS):
        known = _to_join(estimates)
        limits = measured(rows, known).groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = measured(rows, _to_join(known.join(limits, "peers"))).where(F.col("distance") <= F.col("limit"))
        estimates = _estimates(core, widen)
    return _to_join(estimates)


def _leaning_on(groups: DataFrame, wider: DataFrame) -> DataFrame:
    """Estimates of ``groups`` mixed with those of the ``wider`` group that each names."""
    own = F.col("own.n_core") / (F.col("own.n_core") + PRIOR_TEXTS)
    mixed = [f"centre_{i}" for i in range(len(VECTOR))] + [f"spread_{i}{j}" for i, j in PAIRS]
    return (groups.alias("own").join(wider.alias("wider"), F.col("own.wider") == F.col("wider.peers"))
            .select("own.peers", *[(own * F.col(f"own.{x}") + (1 - own) * F.col(f"wider.{x}")).alias(x) for x in mixed]))


def leaning_estimates(rows: DataFrame) -> DataFrame:
    """Estimates for every group of ``peers``, leaning on those of its ``language``
    and of all texts."""
    everyone = F.lit("all")
    estimates = peer_estimates(rows.withColumn("peers", F.explode(F.array("peers", "language", everyone))))
    groups = rows.select("peers", "language").distinct()
    languages = estimates.join(groups.select(F.col("language").alias("peers")).distinct(), "peers").withColumn("wider", everyone)
    sources = estimates.join(groups.withColumnRenamed("language", "wider"), "peers")
    return _to_join(_with_factors(_leaning_on(sources, _leaning_on(languages, estimates))))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs (doc_id, text, lang, source)``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of them in repeated windows.  ``kept``: passed
    and no outlier among its peers.  ``distance`` is null where the rules failed.
    A null text has no words and fails.  A null language or source is a value of
    its own.  Repeated rows are judged one by one; other columns are ignored.
    """
    counts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", *[c.alias(k) for k, c in text_statistics(F.col("text")).items()])
    counts = counts.select("doc_id", "lang", "source", "word_chars", "n_symbols", "word_counts.*",
                           F.col("line_counts.all").cast("long").alias("n_lines"),
                           (F.col("line_counts.all") - F.col("line_counts.distinct")).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    counts = stored(counts.withColumn("base_failed", failed), "text-statistics")
    vector = {"word_length": F.log(F.col("word_chars") / F.col("n_words")), "symbols": F.log1p(F.col("n_symbols") / F.col("n_words")),
              "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"), "repeated_words": F.col("n_repeat_words") / F.col("n_words")}
    peers = {"peers": F.to_json(F.struct("lang", "source")), "language": F.concat(F.lit("language "), F.to_json(F.struct("lang")))}
    passed = stored(counts.where(~F.col("base_failed")).withColumns(vector | peers), "text-vectors")
    judged = measured(passed, leaning_estimates(passed))
    limit = chi_square_quantile(REJECT_PROBABILITY, len(VECTOR))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (F.col("distance") <= limit).alias("kept"), "distance").unionByName(
        counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
