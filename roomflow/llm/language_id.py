"""Language identification by compression.

One zstandard dictionary of sample text is kept per language.  A text is coded
with each of them, and the language whose dictionary gives the smallest code
wins.  Where the runner-up is nearly as small the answer is marked as rejected.
"""

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.compression import compressed_sizes, dictionary_from
from roomflow.llm.shared import hash_share

UNDETERMINED = "und"
LEVEL, BLOCK_BYTES, LANGUAGE_BYTES = 7, 2048, 32 * 1024
MIN_SCORE = 0.6

# Lower-case ASCII letters and all bytes of non-ASCII characters stay; the rest become spaces.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def letters_only(text: str) -> bytes:
    """Lower-case words without digits, punctuation or layout; empty if the
    text has no letter at all."""
    if not _LETTER.search(text):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    dictionaries: list[bytes]


def fit_languages(docs: DataFrame, sample_per_language: int = 150, chars_per_text: int = 1000) -> LanguageModel:
    """Build a dictionary per value of ``lang`` from rows ``(doc_id, text, lang)``.

    The sample is bounded: of each language so many texts, chosen by a hash of the
    id and with ``chars_per_text`` characters each, as fill ``LANGUAGE_BYTES``.
    That takes about 32 texts of full length; ``sample_per_language`` are drawn, so
    that short ones fill it too.  Rows without a language or text are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], [])
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(sample_per_language / n))])
    order = hash_share(F.col("doc_id"), "language sample")
    sample = (known.where(order < share[F.col("lang")])
              .select("lang", order.alias("at"), F.substring("text", 1, chars_per_text).alias("text")).collect())
    texts = {k: [r["text"] for r in sorted(sample, key=lambda r: (r["at"], r["text"])) if r["lang"] == k] for k in counts}
    languages = sorted(k for k in counts if texts[k])
    return LanguageModel(languages, [dictionary_from(texts[k], letters_only, LANGUAGE_BYTES) for k in languages])


def identify_language(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` added from ``text``.

    ``score`` reads the sizes as code lengths: it is near 1 when every other
    language takes some bytes more, and 1/n when all n are equal.  ``rejected``
    marks scores below ``min_score``.  Texts that are null or hold no letter
    are ``und`` with score 0 and rejected; so is everything if the model knows
    no language.  Ties go to the language that sorts first.  Rows are answered
    one by one, repeated ones too; columns with the added names are replaced.
    """
    coded = docs.withColumn("_coded", compressed_sizes(F.col("text"), model.dictionaries, letters_only, LEVEL, BLOCK_BYTES))
    sizes = F.col("_coded.sizes")
    best = F.array_min(sizes)
    names = F.array(*[F.lit(x) for x in model.languages]).cast("array<string>")
    readable = (F.col("_coded.n_bytes") > 0) & (F.size(sizes) > 0)
    total = F.aggregate(sizes, F.lit(0.0), lambda s, x: s + F.exp((best - x).cast("double")))
    score = F.when(readable, 1 / total).otherwise(0.0)
    return coded.withColumns({
        "lang_pred": F.when(readable, F.get(names, (F.array_position(sizes, best) - 1).cast("int"))).otherwise(UNDETERMINED),
        "score": score, "rejected": score < min_score}).drop("_coded")
