"""Document fingerprints that can be compared between texts of any length.

A fingerprint keeps every shingle hash below a fixed fraction of all hash values,
so its size is in proportion to the text's.  Two fingerprints kept the same hashes
of what their texts share.  Therefore the part of a short text that lies within a
very long one can be estimated from fingerprints alone, and the fingerprint of
several texts together follows from theirs.

A short text may have no hash below the threshold.  It keeps its smallest one
instead, so that different short texts stay apart; merging drops it again once
there is a regular one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomflow.llm.shared import let
from roomflow.llm.text import WHITE_SPACE, ascii_lower

SHINGLE_WORDS = 5
ONE_IN = 4


def _highest_kept(one_in: int) -> int:
    """Hashes are signed and spread evenly: one in ``one_in`` is not above this."""
    return -(1 << 63) + (1 << 64) // one_in - 1


def _keep(hashes: Column, one_in: int) -> Column:
    below = F.filter(hashes, lambda h: h <= _highest_kept(one_in))
    smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return let(below, lambda b: F.when(F.size(b) > 0, F.array_sort(F.array_distinct(b))).otherwise(smallest))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """Sorted distinct hashes of the text's word shingles that lie below 1 /
    ``one_in`` of all values, or the smallest hash if none does.

    Words stand between ASCII white space, and A-Z is lower-cased.  A text with
    fewer words than a shingle is one shingle.  A null, empty or blank text has an
    empty fingerprint.
    """
    trimmed = F.btrim(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WHITE_SPACE))
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - shingle_words)
        return F.when(F.size(w) < shingle_words, F.array(F.xxhash64(w))).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)])))

    empty = F.array().cast("array<bigint>")
    return F.when(trimmed == "", empty).otherwise(let(let(words, shingles), lambda h: _keep(h, one_in)))


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint that two texts have together."""
    return let(F.array_union(a, b), lambda h: _keep(h, one_in))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1.  An
    empty fingerprint lies within every other."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the shorter fingerprint in the longer one, 0 to 1: near 1
    where one text holds the other.  Texts without words are like each other
    only."""
    shorter = F.least(F.size(a), F.size(b))
    return F.when(shorter > 0, F.size(F.array_intersect(a, b)) / shorter).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string: its hashes in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), " "))
