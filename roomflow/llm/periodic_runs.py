"""Stretches of text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it.  Runs are found by dynamic programming over diagonals: each word that
has occurred before extends the match at its distance (lag) from that earlier
occurrence, and a match that ends long enough is a run.

Common words have very many earlier occurrences, nearly all useless.  A run of
period p repeats every phrase of p words, so a lag counts only where the word
occurred with the words that follow it, in phrases of the lag's own size.  The
nearest such occurrence is then exactly one period back, which leaves one lag
per word and phrase size, however often a text repeats itself.  Phrases double
in size and only repeated ones are looked at again, so ordinary text costs
little more than its single words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import slices, split_words

MIN_LENGTH, MIN_PERIODS = 6, 4

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def ended_matches(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, lag and number of words of every match, for words ``at`` in
    order with one lag each: a match goes on while the next word has its lag."""
    ends = np.flatnonzero(np.append((np.diff(at) != 1) | (np.diff(lag) != 0), len(at) > 0))
    begins = np.append(0, ends[:-1] + 1)[:len(ends)]
    return at[begins], lag[begins], ends - begins + 1


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of word numbers.

    A run has its smallest period, cannot be made longer on either side and has
    at least ``min_length`` words and ``min_periods`` periods (three or more).
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    found = [np.empty((0, 3), np.int64)]
    at, phrases, size = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(phrases, kind="stable")
        at, phrases = at[order], phrases[order]
        again = phrases[1:] == phrases[:-1]
        here, lag = at[1:][again], np.diff(at)[again]
        own_size = (lag <= size) & (2 * lag > size)
        order = np.argsort(here[own_size])
        first, period, matched = ended_matches(here[own_size][order], lag[own_size][order])
        length = period + matched + size - 1  # the last phrase reaches beyond its first word
        runs = np.column_stack([first - period, length, period])
        found.append(runs[length >= np.maximum(min_length, min_periods * period)])

        repeated = np.append(again, False) | np.append(False, again)[:len(at)]
        names = np.full(len(words) + size, -1)
        names[at[repeated]] = np.cumsum(np.append(True, ~again))[:len(at)][repeated]
        at = np.sort(at[repeated])
        at = at[names[at + size] >= 0]
        phrases, size = names[at] * (len(words) + 1) + names[at + size], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of
    ``docs (doc_id, text)``.

    Words stand between ASCII white space and are compared exactly.  ``runs``
    are ordered by start, then period; ``start`` counts words from 0.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  A null, empty or blank text has no words.  Rows
    are answered one by one, repeated ones too; other columns are ignored.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1)):
            words, counts = split_words(part.column(1))
            codes = words.dictionary_encode()
            # A number that no word has stands after each text, so no phrase reaches across.
            ends = np.cumsum(counts)
            numbers = np.insert(codes.indices.to_numpy(), ends, len(codes.dictionary) + np.arange(len(ends)))
            begins = ends - counts + np.arange(len(ends))
            runs = find_runs(numbers, min_length, min_periods)
            row = np.searchsorted(begins, runs[:, 0], side="right") - 1

            change = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.delete(np.cumsum(change)[:-1] == 0, ends + np.arange(len(ends)))
            left = np.append(0, np.append(0, np.cumsum(kept))[ends])
            texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))

            in_text = [runs[:, 0] - begins[row], runs[:, 1], runs[:, 2]]
            offsets = np.searchsorted(row, np.arange(len(ends) + 1))
            values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in in_text], fields=list(run_type))
            yield pa.record_batch([part.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                                   pc.binary_join(texts, " ")], names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(collapse, RUNS)
