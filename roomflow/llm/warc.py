"""Web archives: writing WARC files and reading them back, damaged or not.

Every record is a gzip member of its own, so a reader can start at any record.
Pages with equal payloads are stored once; the others become revisit records.

The salvage reader checks every record.  Where one fails it searches for the
next gzip member or version line that starts a valid record, goes on from there
and reports the bytes between as a gap.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.shared import shared_folder, stored

VERSION = b"WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b\x08"
# Spark's text writer puts a separator after every row; an empty gzip member is
# one that any gzip reader skips.
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
RECORDS_PER_FILE = 2000
READ_BYTES = 1 << 15
# Rows read back are passed on in groups of at most so many records and bytes.
ROWS_AT_ONCE, BYTES_AT_ONCE = 500, 1 << 22
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*(?:\r\n|$)")
# No real length has more digits, and longer ones do not fit a long.
LENGTH_DIGITS = 18
HEADER_BYTES = 1 << 20
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, payload_bytes: int, refers_to: int | None) -> bytes:
    """One record without compression.  Its block is an HTTP response; that of a
    revisit ends after the headers, which still tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", CAPTURED), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
    if url:
        fields.append(("WARC-Target-URI", _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields.append(("Content-Length", str(len(block))))
    head = VERSION + b"\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields) + b"\r\n"
    return head + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(level=1, wbits=31)
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int] | None:
    """The record at ``at`` and where it ends; None unless it is whole and its
    block has the digest that it states."""
    version = _VERSION_LINE.match(data, at)
    end = data.find(b"\r\n\r\n", at, at + HEADER_BYTES)
    if not version or end < 0:
        return None
    lines = data[version.end():end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) <= LENGTH_DIGITS):
        return None
    stop = end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    block = data[end + 4:stop]
    stated = fields.get("warc-block-digest")
    if stated and stated != f"sha1:{payload_digest(block)}":
        return None
    return {"fields": fields, "block": block}, stop + 4


def http_payload(fields: dict, block: bytes) -> tuple[bytes, int]:
    """What a record is about and its length: for HTTP messages what follows the
    headers and the length that these state, for all others the whole block."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block, len(block)
    head, _, payload = block.partition(b"\r\n\r\n")
    length = _HTTP_LENGTH.search(head)
    return payload, int(length[1]) if length and len(length[1]) <= LENGTH_DIGITS else len(payload)


def unpack_member(data: bytes, at: int) -> tuple[bytes, int | None]:
    """What the gzip member at ``at`` holds and where it ends.  A damaged member
    has no end and holds what could be unpacked before the damage, which is closed
    in on by halves."""
    unpacker, parts, end, step = zlib.decompressobj(wbits=31), [], at, READ_BYTES
    while not unpacker.eof and end < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[end:end + step]))
        except zlib.error:
            if step == 1:
                return b"".join(parts), None
            unpacker, step = before, step // 2
            continue
        end += step
    content = b"".join(parts)
    return content, min(end, len(data)) - len(unpacker.unused_data) if unpacker.eof else None


class Starts:
    """Where the next record can start.  Each place is searched for once, however
    many searches come before it."""

    def __init__(self, data: bytes, members: bool):
        self.data, self.member, self.line = data, -1 if members else len(data), -1

    def after(self, at: int) -> int:
        if self.member <= at:
            found = self.data.find(GZIP_MAGIC, at + 1)
            self.member = found if found >= 0 else len(self.data)
        if self.line <= at:
            found = _VERSION_LINE.search(self.data, at + 1)
            self.line = found.start() if found else len(self.data)
        return min(self.member, self.line)


def salvage(data: bytes, members: bool = True) -> Iterator[tuple[str, int, int, dict | None]]:
    """``("record", start, stop, record)`` for every sound record of a file,
    compressed or plain, and ``("gap", start, stop, None)`` for bytes between.

    What is found inside a gzip member has the byte range of the member.  From a
    damaged member only records that state a digest and come before another one
    are taken.  Without ``members`` the data is searched as plain records.
    """
    starts, at, gap = Starts(data, members), 0, None
    while at < len(data):
        if members and data.startswith(GZIP_MAGIC, at):
            content, stop = unpack_member(data, at)
            inside = list(salvage(content, False))
            found = [(kind, r) for kind, _, _, r in inside]
            if stop is None:
                found = [(kind, r) for kind, _, end, r in inside if r and "warc-block-digest" in r["fields"] and _VERSION_LINE.match(content, end)]
                found += [("gap", None)] if found else []
            sound = any(r for _, r in found) or stop is not None and not content
            stop = starts.after(at) if stop is None else stop
        else:
            plain = parse_record(data, at)
            sound, found, stop = plain is not None, [("record", plain[0])] if plain else [], plain[1] if plain else at
        if not sound:
            gap = at if gap is None else gap
            at = starts.after(at)
            continue
        if gap is not None:
            yield "gap", gap, at, None
            gap = None
        for kind, r in found:
            yield kind, at, stop, r
        at = stop
    if gap is not None:
        yield "gap", gap, len(data), None


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages (page_id, url, html)`` below ``path``.

    The payload is ``html`` in UTF-8; null is empty.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` the smallest ``page_id`` becomes
    the response, the others revisits of it.  A null url leaves out the target
    field.  Repeated rows give repeated records; other columns are ignored.
    """
    @F.arrow_udf("digest string, size long")
    def describe(html: pa.Array) -> pa.Array:
        payloads = [(h.as_py() or "").encode("utf-8", "replace") for h in html]
        return pa.array([{"digest": payload_digest(p), "size": len(p)} for p in payloads],
                        pa.struct([("digest", pa.string()), ("size", pa.int64())]))

    payloads = stored(pages.select("page_id", describe(F.col("html")).alias("payload")).select("page_id", "payload.*"), "payloads")
    first = stored(payloads.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "first-copies")
    revisits = payloads.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    @F.arrow_udf("binary")
    def pack(page_id: pa.Array, url: pa.Array, html: pa.Array, digest: pa.Array, refers_to: pa.Array) -> pa.Array:
        members = []
        for page, address, text, code, other in zip(page_id, url, html, digest, refers_to):
            payload = (text.as_py() or "").encode("utf-8", "replace")
            members.append(gzip_member(record(page.as_py(), address.as_py(), payload, code.as_py(), len(payload), other.as_py())))
        return pa.array(members, pa.binary())

    described = pages.select("page_id", "url", "html", describe(F.col("html"))["digest"].alias("digest"))
    members = described.join(revisits, ["page_id", "digest"], "left").select(
        pack("page_id", "url", "html", "digest", "refers_to").cast("string"))
    (members.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


RECORD = ("file string, kind string, start long, stop long, record_id string, refers_to string, record_type string, "
          "url string, payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, and every gap of kind ``gap``, with its file
    and byte range.

    ``payload_digest`` is bare.  Of HTTP messages ``payload`` is what follows the
    headers, and ``payload_bytes`` the length that these state, also for revisits,
    whose ``payload`` is empty.  Other records, such as plain text or metadata,
    have their whole block as ``payload``.  A file is read as one value, so a task
    needs memory for its largest file.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD.split(", ")])

    def rows(name: str, data: bytes) -> Iterator[tuple]:
        for kind, start, stop, found in salvage(data):
            if not found:
                yield name, kind, start, stop, *[None] * 7
                continue
            fields = found["fields"]
            payload, length = http_payload(fields, found["block"])
            yield (name, kind, start, stop, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-type"),
                   fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                   length, payload)

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                found, size = [], 0
                for row in rows(name.as_py(), content.as_py()):
                    found.append(row)
                    size += len(row[-1] or b"")
                    if len(found) == ROWS_AT_ONCE or size > BYTES_AT_ONCE:
                        yield table(found)
                        found, size = [], 0
                if found:
                    yield table(found)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD).select(columns)


def archive_and_read(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and read them back."""
    path = shared_folder(pages.sparkSession, "archives")
    write_archives(pages, path, min_revisit_bytes)
    return read_archives(pages.sparkSession, path)
