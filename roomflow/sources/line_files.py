"""Reading raw event-line files (one JSON object per line) with Spark's text
source, in batch or as a stream of files arriving in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the file they came from.

    Empty lines are kept (they count as empty, not as rejects, when
    decoded).  The text source carries no line numbers or arrival sequence,
    so ``seq`` and ``line_no`` are null; fold the decoded events with
    ``periods_by_time``, which needs no order.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value")


def stream_line_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files arriving in ``folder`` as a stream of lines, with the
    same columns as ``read_line_files``.  Lines appended to a file already
    read are not picked up."""
    r = spark.readStream.format("text")
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.load(folder).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value")
