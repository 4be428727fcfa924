"""Reading and writing roomflow's Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to what the job needs."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    """Write a table as Parquet.  By default an existing table at ``path``
    is an error; pass ``mode="overwrite"`` to replace it on purpose.  With
    ``partition_by`` and overwrite, only the partitions present in ``df`` are
    replaced."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def reset_table(spark: SparkSession, path: str, schema) -> None:
    """Replace a table with an empty one of the given schema (only on an
    explicit request: this discards the table's rows)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
