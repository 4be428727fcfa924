"""Checks on JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object, with nothing after it.

    Spark's JSON readers accept single quotes and ignore what follows the first
    value.  The strict parser reads the text here as the first of two elements of
    an array, followed by the text's own hash.  Text after an object breaks the
    array, ends it early or moves the hash to another place.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce((F.try_variant_get(pair, "$[1]", "bigint") == mark)
                      & F.schema_of_variant(F.try_variant_get(pair, "$[0]", "variant")).startswith("OBJECT"), F.lit(False))
