"""Epoch-partitioned Parquet tables written by streaming sinks."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace the partition ``epoch=<epoch>`` of ``path`` with ``df``."""
    (df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH).parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: T.StructType,
                keep_epoch: bool = False) -> DataFrame:
    """Rows of all epochs, without the epoch column unless ``keep_epoch``.  A
    table not written yet reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], full)
    return df if keep_epoch else df.drop(EPOCH)


def latest_versions(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version (largest epoch) of every key of a versioned table."""
    newest = F.max_by(F.struct(*values), EPOCH)
    return versions.groupBy(*keys).agg(newest.alias("_v")).select(
        *keys, *[F.col("_v").getField(c).alias(c) for c in values])


class StreamTables:
    """Locations of the tables one streaming job maintains, below ``root``."""

    def __init__(self, root: str):
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def events(self):
        return self.path("events")

    @property
    def rejects(self):
        return self.path("rejects")

    @property
    def period_changes(self):
        return self.path("period_changes")

    @property
    def timelines(self):
        return self.path("timelines")

    @property
    def open_counts(self):
        return self.path("open_counts")
