"""Finding benchmark passages in training text with a positional index.

The corpus is indexed in segments of bounded size.  A segment holds every word
of its documents with the places where it stands, like a book's index.  Test
passages are then looked up as windows of consecutive words: starting from the
window's rarest word, each further word keeps only the starts at which it stands
at the right offset.  Where all offsets are exact, the window occurs as a phrase;
where each is off by a few words at most, it occurs in proximity.

Segments are searched independently, so neither documents nor postings are
shuffled.  Test items go to the tasks in blocks of bounded size.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import stored

SEGMENT_BYTES = 1 << 23
BLOCK_BYTES = 1 << 22
WINDOW_WORDS = 13
PROXIMITY = 2
# Places left free between documents, so that no window reaches across.
DOCUMENT_GAP = 64

# ASCII digits and lower-cased letters and all non-ASCII characters make words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

SEGMENT = ("segment string, doc_ids array<long>, doc_starts array<int>, n_words array<int>, "
           "words array<binary>, word_counts array<int>, gaps array<int>")


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def build_segment(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """One index row.  ``gaps`` holds each word's places in turn, every place as
    its distance from the word's last one."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
    # An empty text splits into one empty word.
    n_words = np.where([len(t) > 0 for t in texts], pc.list_value_length(words).to_numpy(zero_copy_only=False), 0)
    flat = words.values.filter(pc.not_equal(words.values, ""))
    starts = np.concatenate([[0], np.cumsum(n_words + DOCUMENT_GAP)[:-1]])
    places = np.arange(len(flat)) + np.repeat(np.arange(len(texts)) * DOCUMENT_GAP, n_words)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    counts = np.bincount(codes, minlength=len(coded.dictionary))
    gaps = np.diff(places[order], prepend=0)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.array([], np.int64)
    gaps[first] = places[order][first]
    row = [pa.array(doc_ids, pa.int64()), *(pa.array(x.astype(np.int32)) for x in (starts, n_words)),
           coded.dictionary.cast(pa.binary()), *(pa.array(x.astype(np.int32)) for x in (counts, gaps))]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row]
    return pa.record_batch([pa.array([uuid.uuid4().hex]), *lists],
                           names=[f.split()[0] for f in SEGMENT.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``docs (doc_id, text)`` and store the segments in the shared folder,
    each in a file of its own, so that a task holds one of them at a time.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  Every row is a document of its own, with or without words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                clean = (text.as_py() or "").encode("utf-8", "replace").translate(WORD_BYTES).strip()
                if ids and size + len(clean) > SEGMENT_BYTES:
                    yield build_segment(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(clean)
                size += len(clean)
        if ids:
            yield build_segment(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(index, SEGMENT), "phrase-index", rows_per_file=1)


class Block:
    """Test items ``(item_id, text)`` as windows of consecutive words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        numbers: dict[bytes, int] = {}
        self.window_words = window_words
        self.items: list[tuple[str | None, list[np.ndarray]]] = []
        for item_id, text in items:
            words = np.array([numbers.setdefault(w, len(numbers)) for w in word_list(text)], np.int64)
            windows = [words[i:i + window_words] for i in range(max(1, len(words) - window_words + 1))]
            if len(words):
                self.items.append((item_id, windows))
        self.vocabulary = list(numbers)


def rarest_word(window: np.ndarray, places: list[np.ndarray]) -> int:
    """Position in the window of the word that occurs least."""
    return min(range(len(window)), key=lambda k: len(places[window[k]]))


def window_starts(window: np.ndarray, places: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window starts, and whether each is an exact phrase.

    ``places`` has the sorted places of each word of the block's vocabulary.
    """
    order = sorted(range(len(window)), key=lambda k: len(places[window[k]]))
    starts = places[window[order[0]]] - order[0]
    exact = np.ones(len(starts), bool)
    for k in order[1:]:
        if not len(starts):
            break
        at, wanted = places[window[k]], starts + k
        after = np.searchsorted(at, wanted)
        off = np.minimum(np.abs(at[np.minimum(after, len(at) - 1)] - wanted),
                         np.abs(at[np.maximum(after - 1, 0)] - wanted))
        near = off <= slack
        starts, exact = starts[near], (exact & (off == 0))[near]
    return starts, exact


def search_segment(segment: dict, block: Block, slack: int) -> tuple[dict[int, list], dict[int, set]]:
    """By document number in the segment: ``(item_id, start, stop)`` of the word
    ranges that exact windows cover, and the items found only in proximity."""
    words = segment["words"]
    counts, gaps, doc_starts = (segment[k].to_numpy() for k in ("word_counts", "gaps", "doc_starts"))
    ends = np.cumsum(counts, dtype=np.int64)
    numbers = pc.index_in(pa.array(block.vocabulary, pa.binary()), value_set=words).to_pylist()
    places = [np.cumsum(gaps[ends[n] - counts[n]:ends[n]], dtype=np.int64) if n is not None else np.zeros(0, np.int64)
              for n in numbers]
    present = np.array([len(p) > 0 for p in places], bool)
    spans: dict[int, list] = {}
    near: dict[int, set] = {}
    for item_id, windows in block.items:
        length = len(windows[0])
        windows = [w for w in windows if present[w].all()]
        if not windows:
            continue
        found = [window_starts(w, places, slack if length == block.window_words else 0) for w in windows]
        # A near match can seem to start before its document, but its rarest word stands in it.
        inside = np.concatenate([f[0] + rarest_word(w, places) for f, w in zip(found, windows)])
        starts, exact = (np.concatenate(x) for x in zip(*found))
        docs = np.searchsorted(doc_starts, inside, side="right") - 1
        hits = np.unique(starts[exact])
        # A range ends where the next window does not touch it.
        breaks = np.flatnonzero(np.diff(hits) > length) + 1
        for run in np.split(hits, breaks) if len(hits) else []:
            doc = int(np.searchsorted(doc_starts, run[0], side="right")) - 1
            start = int(run[0] - doc_starts[doc])
            spans.setdefault(doc, []).append((item_id, start, int(run[-1] - doc_starts[doc]) + length))
        for doc in set(docs[~exact].tolist()) - set(docs[exact].tolist()):
            near.setdefault(doc, set()).add(item_id)
    return spans, near


MATCHES = ("segment string, slot int, doc_id long, n_words long, "
           "spans array<struct<item_id:string,start:int,stop:int>>, near_items array<string>")


def _search(index: DataFrame, block: Block, slack: int) -> DataFrame:
    span = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {f: batch.column(f)[row].values for f in batch.schema.names if f != "segment"}
                spans, near = search_segment(segment, block, slack)
                n = len(segment["doc_ids"])
                yield pa.record_batch([
                    pa.array([batch.column("segment")[row].as_py()] * n, pa.string()), pa.array(range(n), pa.int32()),
                    segment["doc_ids"], segment["n_words"].cast(pa.int64()),
                    pa.array([[dict(zip(("item_id", "start", "stop"), s)) for s in spans.get(i, ())] for i in range(n)], span),
                    pa.array([sorted(x for x in near.get(i, ()) if x is not None) for i in range(n)], pa.list_(pa.string()))],
                    names=["segment", "slot", "doc_id", "n_words", "spans", "near_items"])

    return index.mapInArrow(search, MATCHES)


def find_passages(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  slack: int = PROXIMITY) -> DataFrame:
    """Look up every item of ``items (item_id, text)`` in an index.

    Returns for each indexed document ``doc_id``, ``n_words``, ``spans`` (the
    word ranges ``start`` to ``stop - 1`` where windows of an item occur as exact
    phrases) and ``near_items`` (items of which a window occurs only with words
    up to ``slack`` places off).  An item shorter than ``window_words`` is one
    window and is matched exactly; an item without words never matches.  Documents
    without words, null texts among them, have no match; other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = size // BLOCK_BYTES + 1
    in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(index, Block([tuple(r) for r in items.where(in_block == b).distinct().collect()], window_words), slack)
             for b in range(blocks)]
    if blocks == 1:
        return found[0].drop("segment", "slot")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return (every.groupBy("segment", "slot")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("near_items")).alias("near_items"))
            .drop("segment", "slot"))


def contamination(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  min_percent: int = 5) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an occurring window),
    the ``items`` that occur, sorted, and ``contaminated``: whether hit words
    make up at least ``min_percent`` percent of all."""
    found = find_passages(index, items, window_words)
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return (found.withColumn("n_hit", n_hit)
            .withColumn("items", F.array_sort(F.array_distinct(F.filter(F.transform("spans", lambda s: s["item_id"]), lambda i: i.isNotNull()))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent))
            .select("doc_id", "n_words", "n_hit", "items", "contaminated", "near_items"))
