import gzip
import os
import random
import time

import pytest

from roomflow.llm.warc import archive_and_read, gzip_member, payload_digest, record, salvage
from roomflow.llm.queries import archived_pages

PAGES = "page_id long, url string, html string"


def sound(number):
    payload = f"page {number}".encode() * number
    return record(number, f"http://a/{number}", payload, payload_digest(payload), len(payload), None)


def test_members_with_several_records():
    records = [sound(n) for n in range(1, 5)]
    # Deliberately corrupted bytes: the second record's block.
    broken = records[1][:-5] + b"?" + records[1][-4:]
    ids = lambda data: [r and r["fields"]["warc-record-id"][10:-1] for _, _, _, r in salvage(data)]
    assert ids(gzip_member(b"".join(records))) == ["1", "2", "3", "4"]
    assert ids(gzip_member(records[0] + broken + records[2]) + gzip_member(records[3])) == ["1", None, "3", "4"]
    assert ids(gzip_member(b"".join(records))[:-30] + gzip_member(records[3])) == ["1", "2", "3", None, "4"]


def test_members_are_plain_gzip():
    assert gzip.decompress(gzip_member(sound(1)) + gzip_member(sound(2))) == sound(1) + sound(2)


def plain_record(kind, block, length=None):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: text/plain\r\nContent-Length: {length or len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_salvage_takes_time_in_step_with_the_damage():
    pick = random.Random(2)

    def seconds(members):
        data = bytearray()
        for n in range(members):
            member = bytearray(gzip_member(record(n, None, pick.randbytes(15_000), "", 15_000, None)))
            member[len(member) // 2] ^= 255  # deliberately corrupted
            data += member
        start = time.perf_counter()
        assert not any(r for _, _, _, r in salvage(bytes(data)))
        return time.perf_counter() - start

    seconds(50)
    assert seconds(1600) < 8 * seconds(400) + 0.5
