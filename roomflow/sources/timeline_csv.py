"""The headerless, unquoted timeline CSV export: ``roomId,startTime,m0..m59``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.time import SLOTS
from roomflow.functions.timeline import timeline_csv_line
from roomflow.operators.series import sort_timelines

_INT = r"^-?[0-9]+$"
# What the reader makes of an empty pair of quotes, to tell it from an empty field.
_NO_ROOM = "\x00"


def parse_timeline_csv_lines(lines: DataFrame) -> DataFrame:
    """Timelines from CSV lines held in a ``value`` column.  A line counts
    when it splits on commas into exactly 62 fields with an integer start and
    60 integer counts; empty or short lines are skipped."""
    f = F.split(F.col("value"), ",", -1)
    counts = F.slice(f, 3, SLOTS)
    ok = F.coalesce((F.size(f) == SLOTS + 2) & F.get(f, 1).rlike(_INT)
                    & F.forall(counts, lambda x: x.rlike(_INT)), F.lit(False))
    return (lines.where(ok)
            .select(F.get(f, 0).alias("room_id"),
                    F.get(f, 1).try_cast("bigint").alias("hour_ms"),
                    F.transform(counts, lambda x: x.try_cast("int")).alias("occupancies"))
            .where(F.col("hour_ms").isNotNull() & F.forall("occupancies", lambda x: x.isNotNull())))


def csv_records(timelines: DataFrame) -> DataFrame:
    """``room_id, hour_ms, value``: each timeline as one CSV record.

    The room id keeps its case and spaces.  It stands in double quotes only if
    it holds a comma, a quote or a line break; a null room is an empty pair of
    quotes, an empty one an empty field.
    """
    room = F.col("room_id")
    quoted = F.concat(F.lit('"'), F.replace(room, F.lit('"'), F.lit('""')), F.lit('"'))
    field = F.when(room.isNull(), '""').when(room.rlike('[,"\\r\\n]'), quoted).otherwise(room)
    return timelines.select("room_id", "hour_ms", timeline_csv_line(field, F.col("hour_ms"), F.col("occupancies")).alias("value"))


def export_timelines_csv(timelines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write timelines as headerless CSV part files, ordered by room and hour; an
    existing ``path`` is an error unless ``mode="overwrite"``."""
    csv_records(sort_timelines(timelines)).select("value").write.mode(mode).text(path)


def import_timelines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back.  Short lines and lines with a start or count that is
    no number of its type are skipped."""
    columns = ["room_id", "hour_ms", *[f"m{i}" for i in range(SLOTS)]]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in columns)).option("multiLine", True).option("escape", '"')
            .option("emptyValue", _NO_ROOM).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    counts = F.array(*[F.col(c).try_cast("int") for c in columns[2:]])
    room = F.when(F.col("room_id").isNull(), "").when(F.col("room_id") != _NO_ROOM, F.col("room_id"))
    return (rows.select(room.alias("room_id"), F.col("hour_ms").try_cast("bigint").alias("hour_ms"), counts.alias("occupancies"))
            .where(F.col("hour_ms").isNotNull() & F.forall("occupancies", lambda x: x.isNotNull())))
