"""Ranked search of many queries at once over all documents.

Queries share words, and frequent words occur in very many of them.  The sums that
several queries have in common are therefore formed once for each document:

* words that the same queries contain share one accumulator;
* the two accumulators that most queries have in common are joined into a new one,
  again and again, until none is shared by enough queries.

What results is a graph of partial sums.  Every document fills the accumulators of
its words, follows the joins, and each query's score is the sum of the few that are
left for it.  Tasks keep the best documents of each query only.

A word counts the more, the fewer documents hold it, and the more often it occurs in
a document of given length.  All scores are integers, so they do not depend on the
order in which they are added.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.llm.phrase_index import WORD_BYTES, word_list
from roomflow.llm.shared import in_blocks, slices, split_words, stored

BLOCK_BYTES = 1 << 18
BEST = 20
# A joint sum costs one addition and saves one in each query that uses it.
MIN_SHARED = 3
DOCUMENTS_AT_ONCE = 512
RANKING_GROUPS = 64

POSTINGS = "doc_id long, n_words long, words array<int>, counts array<int>"


@dataclass(frozen=True)
class SharedSums:
    """How the scores of several queries are put together.

    ``of_word`` lists the accumulators that each word adds to.  Accumulator
    ``n_first + i`` is the sum of the two in ``joins[i]``.  ``queries`` lists the
    accumulators that make up each query's score.
    """
    of_word: list[list[int]]
    n_first: int
    joins: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[list[int]], n_words: int, min_shared: int = MIN_SHARED) -> SharedSums:
    """Find the sums that ``queries``, lists of word numbers, have in common.  A
    word that a query repeats counts each time."""
    holders: dict[tuple[int, int], list[int]] = defaultdict(list)
    for q, words in enumerate(queries):
        for word, times in Counter(words).items():
            for nth in range(times):
                holders[word, nth].append(q)
    first: dict[tuple[int, ...], int] = {}
    of_word: list[list[int]] = [[] for _ in range(n_words)]
    for (word, _), found in holders.items():
        of_word[word].append(first.setdefault(tuple(found), len(first)))

    used_by = {sum_: set(found) for found, sum_ in first.items()}
    parts: list[set[int]] = [set() for _ in queries]
    for sum_, found in used_by.items():
        for q in found:
            parts[q].add(sum_)
    shared = Counter(pair for p in parts for pair in combinations(sorted(s for s in p if len(used_by[s]) >= min_shared), 2))
    candidates = [(-n, pair) for pair, n in shared.items() if n >= min_shared]
    heapify(candidates)
    joins: list[tuple[int, int]] = []
    while candidates:
        count, (a, b) = heappop(candidates)
        both = used_by[a] & used_by[b]
        if len(both) < -count:  # joins made since have taken queries away
            if len(both) >= min_shared:
                heappush(candidates, (-len(both), (a, b)))
            continue
        new = len(first) + len(joins)
        joins.append((a, b))
        used_by[a] -= both
        used_by[b] -= both
        used_by[new] = both
        beside: Counter = Counter()
        for q in both:
            parts[q] -= {a, b}
            beside.update(parts[q])
            parts[q].add(new)
        for other, n in beside.items():
            if n >= min_shared:
                heappush(candidates, (-n, (other, new)))
    return SharedSums(of_word, len(first), joins, [sorted(p) for p in parts])


def find_words(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document its number of words, and which words of ``vocabulary`` it holds
    how often.  Words are those of ``phrase_index``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.binary()).cast(pa.string())
        for part in (p for batch in batches for p in slices(batch, 1)):
            texts = [(t.as_py() or "").encode("utf-8", "replace").translate(WORD_BYTES) for t in part.column(1)]
            words, n_words = split_words(pa.array(texts, pa.binary()).cast(pa.string()))
            number = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(texts)), n_words)[number >= 0]
            pairs, counts = np.unique(text * max(1, len(vocabulary)) + number[number >= 0], return_counts=True)
            text, number = np.divmod(pairs, max(1, len(vocabulary)))
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (number, counts)]
            yield pa.record_batch([part.column(0), pa.array(n_words), *lists], names=["doc_id", "n_words", "words", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where(F.col("doc_id").isNotNull()).mapInArrow(find, POSTINGS)


def word_weights(n_docs: int, doc_counts: np.ndarray) -> np.ndarray:
    """The rarer a word, the heavier: in thousandths of a natural logarithm."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in doc_counts], np.int64)


def keep_best(found: np.ndarray, best: int) -> np.ndarray:
    """The ``best`` rows ``(query, score, doc_id)`` of each query, highest scores
    first and equal scores by document."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    return found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < best]


def score_documents(postings: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_words: int, best: int) -> DataFrame:
    """``query, score, doc_id`` of the best documents of each task."""
    firsts = np.array([len(s) for s in sums.of_word], np.int64)
    begins = np.cumsum(firsts) - firsts
    targets = np.array([s for of in sums.of_word for s in of], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty((0, 3), np.int64)
        needed = np.ones(len(sums.queries), np.int64)
        parts = (batch.slice(at, DOCUMENTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE))
        for part in parts:
            doc_ids, length = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            doc = np.repeat(np.arange(len(doc_ids)), pc.list_value_length(part.column(2)).to_numpy(zero_copy_only=False))
            word, count = (part.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
            fair = 75 + 25 * length * n_docs // max(1, n_words)  # 100 for a document of average length
            points = weights[word] * (1_000_000_000 * count // (1000 * count + 12 * fair[doc]))
            # A word adds its points to each of its accumulators.
            times = firsts[word]
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begins[word], times)
            total = np.zeros((sums.n_first + len(sums.joins), len(doc_ids)), np.int64)
            np.add.at(total.reshape(-1), targets[place] * len(doc_ids) + np.repeat(doc, times), np.repeat(points, times))
            for i, (a, b) in enumerate(sums.joins, sums.n_first):
                np.add(total[a], total[b], out=total[i])
            scores = np.array([total[s].sum(axis=0) for s in sums.queries]).reshape(len(sums.queries), -1)
            query, at = np.nonzero(scores >= needed[:, None])
            found = keep_best(np.concatenate([found, np.column_stack([query, scores[query, at], doc_ids[at]])]), best)
            full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(needed)) == best)
            needed[full] = found[np.searchsorted(found[:, 0], full, side="right") - 1, 1]
        yield pa.record_batch([pa.array(c) for c in found.T], names=["query", "score", "doc_id"])

    return postings.mapInArrow(score, "query long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  ``rank`` counts from 1 and equal scores
    go by ``doc_id``.  Documents that score 0 are never returned, so an item can
    have fewer rows, and one without a known word has none.  Documents without an
    id are left out; repeated ones are ranked one by one.  Repeated items are
    answered once.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    answers = []
    for rows in in_blocks(items.select("item_id", F.col("text").cast("string").alias("text")), BLOCK_BYTES):
        numbers: dict[bytes, int] = {}
        queries = [[numbers.setdefault(w, len(numbers)) for w in word_list(r["text"])] for r in rows]
        postings = stored(find_words(docs, list(numbers)), "search-words")
        total = postings.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
        holding = np.zeros(len(numbers), np.int64)
        for r in postings.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect():
            holding[r["word"]] = r["n"]
        found = score_documents(postings, share_sums(queries, len(numbers)), word_weights(total[0], holding), total[0], total[1] or 0, best)

        order = [F.desc("score"), "doc_id"]
        group = F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_GROUPS))
        part = Window.partitionBy("query", "group").orderBy(*order)
        few = found.withColumn("group", group).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
        ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= best)
        names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], f"query long, item_id {id_type}")
        answers.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    every = answers[0]
    for more in answers[1:]:
        every = every.unionByName(more)
    return every
