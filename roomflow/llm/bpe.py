"""BPE encoding and decoding of whole texts.

Short texts are encoded as they are.  A long text is halved until its pieces
are short; the pieces are encoded in parallel and joined again as a tree.  A cut
can fall inside a word or a token, so at each join a window of tokens around the
cut is encoded anew.  It grows until its first tokens are those of the left side
and its last tokens those of the right side.  From there on the sides are what
encoding the whole text gives: a token sequence is a text's BPE encoding exactly
if every two neighbours in it are the encoding of their own text.

Token ids are returned packed, as little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 15
BATCH_CHARS = 1 << 20
WINDOW_TOKENS, AGREEING_TOKENS = 16, 4
PARALLEL_PIECES = 2

# How byte-level BPE vocabularies split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class TextEncoder:
    """A byte-level BPE tokenizer for texts of any length.

    ``ranks`` is the content of a rank file: a line per token with its bytes in
    base64 and its id.  The next free id is the end-of-text token, which is
    recognised where a text spells it out and never added.
    """

    def __init__(self, ranks: str, piece_chars: int = PIECE_CHARS):
        tokens = {base64.b64decode(token): int(number) for token, number in map(str.split, ranks.splitlines())}
        self.special = {END_OF_TEXT: max(tokens.values()) + 1}
        self.coding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=self.special)
        self.piece_chars = piece_chars
        self.token_bytes = np.zeros(self.special[END_OF_TEXT] + 1, np.int64)
        for token, number in [*tokens.items(), *((t.encode(), n) for t, n in self.special.items())]:
            self.token_bytes[number] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return self.coding.encode_to_numpy(text, allowed_special="all")

    def pieces(self, text: str) -> list[str]:
        """Halves of halves, none cut inside a written-out special token."""
        if len(text) <= self.piece_chars:
            return [text]
        cut = len(text) // 2
        for token in self.special:
            at = text.find(token, max(0, cut - len(token) + 1), cut + len(token) - 1)
            if 0 < at < cut:
                cut = at
        return self.pieces(text[:cut]) + self.pieces(text[cut:])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        pieces = self.pieces(text)
        if len(pieces) == 1:
            return self._ids(text)
        ids = self.coding.encode_batch(pieces, num_threads=PARALLEL_PIECES, allowed_special="all")
        return self._join([(np.array(x, np.uint32), p.encode()) for x, p in zip(ids, pieces)])

    def _join(self, parts: list[tuple[np.ndarray, bytes]]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [self._join_two(*parts[i], *parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) // 2 * 2:]
        return parts[0][0]

    def _join_two(self, left: np.ndarray, left_text: bytes, right: np.ndarray, right_text: bytes):
        tokens = WINDOW_TOKENS
        while True:
            i, before = self._boundary(left[::-1], left_text, tokens, from_end=True)
            j, after = self._boundary(right, right_text, tokens, from_end=False)
            window = self._ids((left_text[len(left_text) - before:] + right_text[:after]).decode())
            i = len(left) - i
            n = AGREEING_TOKENS
            if ((i == 0 or np.array_equal(window[:n], left[i:i + n]))
                    and (j == len(right) or np.array_equal(window[-n:], right[j - n:j]))):
                return np.concatenate([left[:i], window, right[j:]]), left_text + right_text
            tokens *= 2

    def _boundary(self, ids: np.ndarray, text: bytes, tokens: int, from_end: bool) -> tuple[int, int]:
        """The first token boundary, at least ``tokens`` from the cut, that is
        also a character boundary: tokens and bytes between it and the cut."""
        size = int(self.token_bytes[ids[:tokens]].sum())
        tokens = min(tokens, len(ids))
        while tokens < len(ids):
            at = len(text) - size if from_end else size
            if text[at] & 0xC0 != 0x80:
                break
            size += int(self.token_bytes[ids[tokens]])
            tokens += 1
        return tokens, size

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, special tokens included; bytes
        that are no text become replacement characters."""
        return self.coding.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def _in_batches(values: pa.Array, size_of) -> Iterator[list]:
    """The values in lists of bounded total size, at least one value each."""
    batch, size = [], 0
    for value in values:
        value = value.as_py()
        if batch and size + size_of(value) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(value)
        size += size_of(value)
    if batch:
        yield batch


def encode_texts(docs: DataFrame, rank_file: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id`` and packed ``token_ids`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no ids.  The rank file is read here and travels with the
    job.
    """
    ranks = Path(rank_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks, piece_chars)
        for batch in batches:
            at = 0
            for texts in _in_batches(batch.column(1), lambda t: len(t or "")):
                ids = [encoder.encode(t or "").astype("<u4").tobytes() for t in texts]
                yield pa.record_batch([batch.column(0).slice(at, len(ids)), pa.array(ids, pa.binary())],
                                      names=["doc_id", "token_ids"])
                at += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, token_ids binary")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the decoded ``text`` for rows of packed
    ids; null ids give an empty text."""
    ranks = Path(rank_file).read_text(encoding="utf-8")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks)
        for batch in batches:
            at = 0
            for packed in _in_batches(batch.column(1), lambda b: len(b or b"")):
                texts = [encoder.decode(np.frombuffer(b or b"", "<u4")) for b in packed]
                part = batch.slice(at, len(texts))
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                      names=["doc_id", "token_ids", "text"])
                at += len(texts)

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, text string")
