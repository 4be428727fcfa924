import random

import pytest
import xxhash
from roomflow.llm.simhash import fingerprint, near_duplicate_groups


def test_fingerprint_of_few_words():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0
    assert fingerprint("One  Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint("a b\nc") == xxhash.xxh64_intdigest(b"a b c", 42)


def test_fingerprint_is_a_majority_of_bits():
    words = "the quick brown fox jumps over the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" ".join(words)) == expected


def signed(x):
    return x - (1 << 64) if x >> 63 else x
