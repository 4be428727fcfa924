import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomflow.llm.bpe import TextEncoder, decode_texts, encode_texts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole():
    """Encodes whole texts without pieces or joins."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def in_pieces():
    return TextEncoder(open(RANKS).read(), piece_chars=40)


def test_joined_pieces_equal_the_whole_encoding(whole, in_pieces):
    pick = random.Random(7)
    alphabets = ["abcdefgh", "aaab", "ab 's’tredm", "  \n\t x", "éüßñ漢字🙂a", "0123456789 .,!", "<|endoftext|>"]
    for _ in range(1500):
        parts = []
        for _ in range(pick.randint(1, 12)):
            alphabet = pick.choice(alphabets)
            parts.append(pick.choice([alphabet, "".join(pick.choices(alphabet, k=60)), " don't", "<|endoftext|>", " " * 9]))
        text = "".join(parts)
        assert in_pieces.encode(text).tolist() == whole(text), text


@pytest.mark.parametrize("text", ["a" * 5000, "ab" * 3000, "é" * 2000, "🙂" * 700, " " * 3000, "x" * 39 + "<|endoftext|>" * 50])
def test_unsplit_texts(whole, in_pieces, text):
    ids = in_pieces.encode(text)
    assert ids.tolist() == whole(text)
    assert in_pieces.decode(ids) == text
