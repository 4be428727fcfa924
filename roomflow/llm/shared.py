"""Helpers shared by the text operators."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_SPACE = 1 << 62


_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


@contextmanager
def run_folder(spark: SparkSession) -> Iterator[str]:
    """Put every intermediate table made inside the ``with`` block into one new
    folder, whose path this gives, and delete that folder at the end.

    Results read from these tables, so write or collect them inside the block.
    Without it, intermediate tables stay in the shared folder.
    """
    folder = shared_folder(spark, "run")
    before = _run_folder.set(folder)
    try:
        yield folder
    finally:
        _run_folder.reset(before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder path below the folder that all executors share.

    That is ``spark.checkpoint.dir``.  A session on one machine may leave it
    unset and gets a temporary folder; any other session must name one.
    """
    root = _run_folder.get() or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="roomflow-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later reads start from the files: nothing is recomputed, and losing an
    executor loses no part of it.  Parquet writes and reads many rows of a file
    at once, so rows of several megabytes need a limit of ``rows_per_file``.
    """
    spark = df.sparkSession
    path = shared_folder(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a higher-order function Spark evaluates a referenced expression
    again for every element; binding it to a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def hash_share(id_col: Column, salt: str) -> Column:
    """A number from 0 to 1 that is spread evenly over ids and fixed for each id."""
    return F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(HASH_SPACE)) / F.lit(float(HASH_SPACE))


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with at most ``most_bytes`` of text in ``column``
    each, or a single row where that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, one after the other, and how many
    each text has.  A null text has none."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(text, "")))
    flat = words.flatten()
    empty = pc.equal(pc.binary_length(flat), 0)  # a text without words splits into one empty word
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    counts[pc.equal(pc.binary_length(pc.list_element(words, 0)), 0).to_numpy(zero_copy_only=False)] = 0
    return flat.filter(pc.invert(empty)), counts


def in_blocks(items: DataFrame, most_bytes: int) -> Iterator[list]:
    """The distinct rows of ``items`` that have a ``text``, collected in blocks
    with about ``most_bytes`` of text each, so that their number has no limit."""
    items = items.where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = size // most_bytes + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).distinct().collect()
