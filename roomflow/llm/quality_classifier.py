"""Quality scores from compression.

Two zstandard dictionaries hold sample text marked good and bad.  A text that
resembles the good sample codes shorter with it.  The difference of both sizes,
divided by the text's length, goes through a logistic curve fitted on labelled
texts that are in neither dictionary, which makes it a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.compression import DICTIONARY_BYTES, compressed_sizes, dictionary_from
from roomflow.llm.shared import hash_share

LEVEL, BLOCK_BYTES = 6, 2048


def as_written(text: str) -> bytes:
    """Case, symbols and layout all tell about quality, so they stay."""
    return text.encode("utf-8", "replace")


@dataclass(frozen=True)
class QualityModel:
    """Score = 1 / (1 + exp(-(intercept + slope * difference)))."""
    dictionaries: list[bytes]
    intercept: float
    slope: float


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_texts: int = 400,
                calibration_texts: int = 1500, chars_per_text: int = 700) -> QualityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    The sample is bounded and chosen by a hash of the id.  Per class about
    ``calibration_texts`` whole texts serve for the curve, and so many others, with
    ``chars_per_text`` characters each, as fill a dictionary of
    ``DICTIONARY_BYTES``.  That takes about 160 texts of full length;
    ``dictionary_texts`` are drawn, so that short ones fill it too.
    Labels other than 0 and 1 are left out.  With one class missing every
    score is the share of label 1, and 0.5 without any label.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        share = (good + 0.5) / (good + bad + 1)
        return QualityModel([b"", b""], float(np.log(share / (1 - share))), 0.0)
    count = F.when(F.col("quality") == 1, float(good)).otherwise(float(bad))
    # Small label sets are divided between both uses, larger ones give the wanted numbers.
    for_dictionary = F.least(F.lit(0.4), dictionary_texts / count)
    for_curve = for_dictionary + F.least(F.lit(0.6), calibration_texts / count)
    at = hash_share(F.col("doc_id"), "quality sample")
    chosen = (known.where(at < for_curve)
              .select("doc_id", "quality", at.alias("at"), (at < for_dictionary).alias("in_dictionary")).collect())
    label = {r["doc_id"]: r["quality"] for r in chosen}

    def texts_of(in_dictionary: bool) -> DataFrame:
        return docs.where(F.col("doc_id").isin([r["doc_id"] for r in chosen if r["in_dictionary"] == in_dictionary]))

    order = {r["doc_id"]: r["at"] for r in chosen}
    sample = sorted(texts_of(True).where(F.col("text").isNotNull())
                    .select("doc_id", F.substring("text", 1, chars_per_text).alias("text")).collect(),
                    key=lambda r: (order[r["doc_id"]], r["text"]))
    dictionaries = [dictionary_from([r["text"] for r in sample if label[r["doc_id"]] == q], as_written, DICTIONARY_BYTES)
                    for q in (1, 0)]
    points = texts_of(False).select("doc_id", _difference(F.col("text"), dictionaries).alias("difference")).collect()
    x = np.array([r["difference"] for r in points])
    y = np.array([label[r["doc_id"]] for r in points])
    weight = np.where(y == 1, good / max(1, (y == 1).sum()), bad / max(1, (y == 0).sum()))
    return QualityModel(dictionaries, *logistic_curve(x, y, weight))


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope that maximise the weighted likelihood, by Newton's
    steps.  A weak pull to zero keeps separable classes finite."""
    if not len(x):
        return 0.0, 0.0
    scale = max(float(np.std(x)), 1e-9)
    design = np.column_stack([np.ones(len(x)), x / scale])
    weight = weight / weight.mean()
    pull = np.diag([1e-6, 1e-2])
    beta = np.zeros(2)

    def loss(b):
        z = design @ b
        return float(np.sum(weight * (np.logaddexp(0, z) - y * z)) + b @ pull @ b / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        slope = design.T @ (weight * (p - y)) + pull @ beta
        curvature = design.T @ (design * (weight * p * (1 - p))[:, None]) + pull
        step = np.linalg.solve(curvature + 1e-9 * np.eye(2), slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-10:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / scale)


def _difference(text: Column, dictionaries: list[bytes]) -> Column:
    coded = compressed_sizes(text, dictionaries, as_written, LEVEL, BLOCK_BYTES)
    return F.when(coded["n_bytes"] > 0, (coded["sizes"][1] - coded["sizes"][0]) / coded["n_bytes"]).otherwise(0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` added: how likely each ``text`` is good, 0 to 1.

    A null or empty text has no size difference and gets the curve's value at
    zero.  Rows are scored one by one, repeated ones too; a column named
    ``score`` is replaced.
    """
    difference = _difference(F.col("text"), model.dictionaries)
    return docs.withColumn("score", 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * difference))))
