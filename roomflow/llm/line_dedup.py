"""Removal of lines that several documents share.

Lines are compared by a 128-bit hash of their key.  The hashes are partitioned
by range and sorted by document and position, so one pass over each range sees
every line's first document before its repeats.  What comes back per document
is not text but a run-length coded keep bitmap: the runs of lines to keep.

A few lines can occur in a large part of all documents.  A frequency sketch
finds them first; their first document is a plain minimum, combined before the
shuffle, so no task receives all copies of one line.  Which lines the sketch
names changes only where they are handled, never the answer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.llm.shared import stored
from roomflow.llm.text import WHITE_SPACE, ascii_lower

MIN_KEY_CHARS = 10
FREQUENT_LINES, TRACKED_LINES = 500, 10_000


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``doc_id, position, hash_a, hash_b`` of each line whose key is long enough.

    The key is the line without white space at its ends, A-Z lower-cased.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(split_lines(ascii_lower(F.col("text")))).alias("position", "line"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.select("doc_id", "position", key.alias("key")).where(F.char_length("key") >= min_key_chars).select(
        "doc_id", "position", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), F.col("key")).alias("hash_b"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``doc_id, position`` of every line that a smaller document holds too."""
    frequent = lines.agg(F.expr(f"approx_top_k(hash_a, {FREQUENT_LINES}, {TRACKED_LINES})").alias("top")).first()["top"]
    frequent = [x["item"] for x in frequent or [] if x["count"] > 1]
    is_frequent = F.col("hash_a").isin(frequent) if frequent else F.lit(False)

    first = (lines.where(is_frequent).groupBy("hash_a", "hash_b")
             .agg(F.min("doc_id").alias("first_doc")))  # one row per frequent line
    common = (lines.where(is_frequent).join(F.broadcast(first), ["hash_a", "hash_b"])
              .where(F.col("doc_id") > F.col("first_doc")).select("doc_id", "position"))

    in_order = Window.partitionBy("hash_a", "hash_b").orderBy("doc_id", "position")
    rest = (lines.where(~is_frequent).repartitionByRange("hash_a")
            .withColumn("first_doc", F.first("doc_id").over(in_order))
            .where(F.col("doc_id") > F.col("first_doc")).select("doc_id", "position"))
    return common.unionByName(rest)


def keep_bitmaps(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``n_dropped``, ``keep_runs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A line
    found in two or more documents stays only in the smallest ``doc_id``, with
    all its copies there.  ``keep_runs`` lists ``(start, length)`` of the lines
    to keep, up to the last dropped one; all lines after that stay.  Documents
    not returned keep everything, among them those with a null ``doc_id``.
    Rows that share a ``doc_id`` are one document.
    """
    dropped = (repeated_lines(stored(line_hashes(docs, min_key_chars), "line-hashes")).groupBy("doc_id")
               .agg(F.array_sort(F.collect_set("position")).alias("positions")))
    before = F.transform("positions", lambda p, i: F.coalesce(F.get("positions", i - 1), F.lit(-1)) + 1)
    runs = F.transform(F.arrays_zip(before.alias("start"), F.col("positions").alias("stop")),
                       lambda r: F.struct(r["start"].alias("start"), (r["stop"] - r["start"]).alias("length")))
    return dropped.select("doc_id", F.size("positions").cast("long").alias("n_dropped"),
                          (F.element_at("positions", -1) + 1).alias("rest_from"),
                          F.filter(runs, lambda r: r["length"] > 0).alias("keep_runs"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut to the kept lines, and ``n_lines`` and
    ``n_dropped`` added (replacing columns of these names).

    A text that loses nothing is returned as it was; a null text stays null.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_marked_id"), F.col("n_dropped").alias("_dropped"),
                           F.col("rest_from").alias("_rest_from"), F.col("keep_runs").alias("_runs"))
    joined = docs.join(marks, docs["doc_id"] == marks["_marked_id"], "left")

    def kept(lines: Column) -> Column:
        pieces = F.flatten(F.transform("_runs", lambda r: F.slice(lines, r["start"] + 1, r["length"])))
        rest = F.slice(lines, F.col("_rest_from") + 1, F.greatest(F.size(lines) - F.col("_rest_from"), F.lit(0)))
        return F.array_join(F.concat(pieces, rest), "\n")

    text = F.col("text")
    one = F.element_at(F.transform(F.array(split_lines(text)), kept), 1)
    breaks = F.length(F.coalesce(text, F.lit(""))) - F.length(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit("")))
    return (joined.withColumns({
        "n_lines": (breaks + 1).cast("long"), "n_dropped": F.coalesce("_dropped", F.lit(0)).cast("long"),
        "text": F.when(F.col("_dropped").isNull(), text).otherwise(one)})
        .drop("_marked_id", "_dropped", "_rest_from", "_runs"))
