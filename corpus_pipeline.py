"""Cleans a document table and encodes it for training.

``STAGES`` lists the steps in order.  Each takes the session, the documents the
previous step kept and the folder of the side tables, and returns the documents
that go on, with the columns they came with; the last returns token ids.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import bpe, line_dedup, phrase_index, quality_classifier, simhash
from roomflow.llm.queries import rank_file
from roomflow.llm.shared import run_folder, shared_folder
from roomflow.sources.tables import read_table


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``removed``; rows with a null id stay."""
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _beside(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` without the columns it adds; columns of ``docs`` that have
    their names keep their values."""
    own = {c: f"_own_{c}" for c in docs.columns if c in added}
    return (step(docs.withColumnsRenamed(own)).drop(*added)
            .withColumnsRenamed({kept: c for c, kept in own.items()}).select(docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble the labelled bad ones more than the good."""
    model = quality_classifier.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return _beside(docs, ["score"], lambda d: quality_classifier.score_quality(d, model).where(F.col("score") >= 0.5))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every line that an earlier document already has."""
    bitmaps = line_dedup.keep_bitmaps(docs)
    kept = _beside(docs, ["n_lines", "n_dropped"], lambda d: line_dedup.apply_keep_bitmaps(d, bitmaps))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    found = phrase_index.contamination(phrase_index.build_index(docs), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every remaining document."""
    encoded = bpe.encode_texts(docs, rank_file())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder and read back, so a failure repeats one stage at most.  What a stage
    stores on its way is deleted once its result is written."""
    docs = read_table(spark, tables_dir, "documents")
    folder = shared_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        with run_folder(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
