"""Compressed sizes of texts under dictionaries of known text.

A text is short under the dictionary that resembles it.  The classifiers of
this package compare these sizes; the dictionaries are raw sample text, at
most ``DICTIONARY_BYTES`` each, so they travel with the job at a fixed cost.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112 * 1024


def coder(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """A compressor whose output has no header that could differ by label."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0,
        write_checksum=0, write_dict_id=0)
    if len(dictionary) < 8:  # zstandard's least dictionary size
        return zstandard.ZstdCompressor(compression_params=params)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=data)


def size_in_blocks(data: bytes, compressor: zstandard.ZstdCompressor, block: int) -> int:
    """Total size of ``data`` compressed in blocks, each of which starts from
    the dictionary alone, so that a long text does not outgrow it."""
    return sum(len(compressor.compress(data[i:i + block])) for i in range(0, len(data), block))


def compressed_sizes(text: Column, dictionaries: list[bytes], prepare: Callable[[str], bytes],
                     level: int, block: int) -> Column:
    """``n_bytes`` of the prepared text and its ``sizes`` under each dictionary.

    A null text counts as empty.
    """
    result = pa.struct([("n_bytes", pa.int64()), ("sizes", pa.list_(pa.int64()))])

    @F.arrow_udf("n_bytes long, sizes array<long>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = [coder(d, level) for d in dictionaries]
        for batch in batches:
            rows = []
            for value in batch:
                data = prepare(value.as_py() or "")
                rows.append({"n_bytes": len(data), "sizes": [size_in_blocks(data, c, block) for c in coders]})
            yield pa.array(rows, result)

    return measure(text.cast("string"))


def dictionary_from(texts: list[str], prepare: Callable[[str], bytes], size: int) -> bytes:
    """Sample texts joined into one dictionary of at most ``size`` bytes; texts
    beyond that are not used."""
    return b"\n".join(prepare(t) for t in texts)[:size]
