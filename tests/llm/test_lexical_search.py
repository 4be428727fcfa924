import math
import os
import random
import re
from collections import Counter

import pytest
from roomflow.llm.lexical_search import search, share_sums
from roomflow.llm.queries import ranked_documents

ITEMS = "item_id long, text string"


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked_by_definition(docs, items, best=20):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    size = {id(c): sum(c.values()) for _, c in docs}
    total, length = sum(n > 0 for n in size.values()), sum(size.values())
    holding = Counter(w for _, c in docs for w in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 75 + 25 * size[id(c)] * total // length if length else 0
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in terms(text) if c[w]), doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1)]
    return sorted(rows)


def found_rows(df):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect())


@pytest.mark.parametrize("min_shared", [2, 3, 100])
def test_shared_sums_add_up_to_every_query(min_shared):
    pick = random.Random(min_shared)
    queries = [[min(pick.randrange(60), pick.randrange(60)) for _ in range(pick.randrange(25))] for _ in range(50)]
    sums = share_sums(queries, 60, min_shared)
    value = [pick.randrange(1000) for _ in range(60)]
    total = [0] * sums.n_first
    for word, of in enumerate(sums.of_word):
        for s in of:
            total[s] += value[word]
    for a, b in sums.joins:
        total.append(total[a] + total[b])
    assert [sum(total[s] for s in q) for q in sums.queries] == [sum(value[w] for w in q) for q in queries]
    assert len(sums.joins) > 20 if min_shared < 100 else not sums.joins
