"""Near-duplicate documents by SimHash.

Texts with mostly equal word shingles get 64-bit fingerprints that differ in
few bits.  Fingerprints at most ``MAX_BITS`` bits apart are linked, and linked
documents form groups.

Close fingerprints are found by pigeonring filtering.  The 64 bits form a ring
of 8 segments.  If two fingerprints differ in at most 2 bits, then from some
segment on, every chain of l consecutive segments holds at most l * 2 / 8
differences: none in the first three segments, one up to the seventh.  The
first three become the join key, the longer chains prune the pairs it yields,
and the full distance is checked last.

Thousands of near copies can share one key.  Their pairs are not listed: each
such fingerprint instead meets the others at values one bit away.  Two
fingerprints have such a value in common exactly if they differ in at most 2
bits, and at most 65 fingerprints can meet at one value.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.components import connected_components
from roomflow.llm.shared import stored

BITS, SEGMENTS, MAX_BITS = 64, 8, 2
SEGMENT_BITS = BITS // SEGMENTS
SHINGLE_WORDS, HASH_SEED = 3, 42
CROWD = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in more than half of the shingles' hashes.

    Words are separated by ASCII white space and A-Z is lower-cased.  Fewer
    words than a shingle has count as one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _from_segment(value: Column, start: Column) -> Column:
    """The ring of bits turned so that segment ``start`` comes first."""
    shift = start * SEGMENT_BITS
    turned = F.call_function("shiftrightunsigned", value, shift).bitwiseOR(
        F.call_function("shiftleft", value, BITS - shift))
    return F.when(start == 0, value).otherwise(turned)


def close_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints
    (fingerprint)`` which are at most 2 bits apart.

    Keys shared by up to ``crowd`` fingerprints give every close pair; beyond
    that, close fingerprints are linked through the smallest one they meet.
    Both ways are exact, so ``crowd`` changes only the cost.
    """
    budgets = {n: n * MAX_BITS // SEGMENTS for n in range(1, SEGMENTS + 1)}
    equal_bits = SEGMENT_BITS * max(n for n, budget in budgets.items() if budget == 0)
    chains = (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
              .withColumn("ring", _from_segment(F.col("fingerprint"), F.col("start")))
              .withColumn("chain", F.col("ring").bitwiseAND((1 << equal_bits) - 1) * SEGMENTS + F.col("start")))
    sizes = stored(chains.groupBy("chain").agg(F.count("*").alias("members")).where("members > 1"), "chains")
    candidates = stored(chains.join(sizes, "chain").select("chain", "members", "ring", "fingerprint"), "candidates")

    few = candidates.where(F.col("members") <= crowd)
    one = few.select("chain", F.col("ring").alias("ring_a"), F.col("fingerprint").alias("a"))
    other = few.select("chain", F.col("ring").alias("ring_b"), F.col("fingerprint").alias("b"))
    differing = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    within = F.lit(True)
    for n in range(equal_bits // SEGMENT_BITS + 1, SEGMENTS):
        within = within & (F.bit_count(differing.bitwiseAND((1 << n * SEGMENT_BITS) - 1)) <= budgets[n])
    pairs = (one.join(other, "chain").where(F.col("a") < F.col("b")).where(within)
             .where(F.bit_count(differing) <= MAX_BITS).select("a", "b"))

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(BITS)])
    met = (candidates.where(F.col("members") > crowd).select("fingerprint").distinct()
           .select("fingerprint", F.explode(flips).alias("flip"))
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
           .agg(F.collect_list("fingerprint").alias("close")).where(F.size("close") > 1)
           .select(F.array_min("close").alias("a"), F.explode("close").alias("b")).where("a < b"))
    return pairs.unionByName(met)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  Null, empty and blank texts have fingerprint 0 and are linked
    like all others.  Repeated rows are all returned; other columns are
    ignored.  A null ``doc_id`` is never a group's name unless all are null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(close_links(first.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = stored(named.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
