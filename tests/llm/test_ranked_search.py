"""Ranked search against a plain computation; all texts are made up for these tests."""

import math
import re
from collections import Counter

import numpy as np

from kedai.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked(docs, items, best):
    """What the formula gives, document by document."""
    held = [(d, Counter(TERM.findall((t or "").translate(FOLD)))) for d, t in docs]
    count, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    among = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, c in held:
            slow = 20 * (50 + 50 * sum(c.values()) * count // max(1, length))
            terms = set(TERM.findall(text.translate(FOLD))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * among[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + slow)) for t in terms)
            if score:
                scores.append((-score, doc))
        out += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_best_documents_equal_a_full_scan(spark, monkeypatch):
    draw = np.random.default_rng(3)
    word = lambda: f"w{int(draw.zipf(1.4)) % 300}"
    docs = [(i, " ".join(word() for _ in range(draw.integers(0, 60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "W7, w7!"), (903, "w7 w7"), (904, "é É w7 " * 3000), (5, docs[5][1])]
    items = {i: " ".join(word() for _ in range(12)) for i in range(7)} | {8: "É w7", 9: "unheard-of"}
    monkeypatch.setattr(ranked_search, "BLOCK", 64)
    monkeypatch.setattr(ranked_search, "BUNDLE", 3)
    rows = [(i, t, "x", 1) for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, term string, block int").repartition(3)
    asked = spark.createDataFrame([*items.items(), (10, None), (8, "w7")], "item_id long, text string")
    got = sorted(map(tuple, ranked_search.search(table, asked, best=10).collect()))
    assert got == ranked(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()
    assert ranked_search.search(docs, items).first().doc_id == 1
