"""Text operators compared with plain Python on small tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from kedai.llm import contamination, shingle_join
from kedai.llm.frames import Scratch


def texts(seed: int) -> list[str | None]:
    """Made-up texts: originals, copies with a few changed words, repeats, very short and empty ones."""
    dice = random.Random(seed)
    out: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "a b c d"]
    for _ in range(12):
        words = [f"w{dice.randrange(400)}" for _ in range(dice.choice([8, 40, 120, 2000]))]
        out.append(" ".join(words))
        for _ in range(dice.randrange(6)):
            near = list(words)
            for _ in range(dice.randrange(1 + len(words) // 25)):
                near[dice.randrange(len(near))] = "new"
            out.append(" ".join(near))
    return out


@pytest.mark.parametrize("width, percent", [(4, 85)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rows = list(enumerate(texts(5)))
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    least = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    got = shingle_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, least, strict=True))]
    assert len(set(least)) < len(rows) - 5


def test_shingles_of_few_texts_stand_out_among_a_million(spark):
    """Made-up texts of words that occur once, eight of them with one phrase in common."""
    phrase = " ".join(f"p{i}" for i in range(40))
    rows = [(k, " ".join(f"{k}x{i}" for i in range(1000)) + f" {phrase}" * (k < 8)) for k in range(1000)]
    with Scratch(spark, "levels") as scratch:
        levels = shingle_join._keys(spark.createDataFrame(rows, "doc_id long, text string"), 4, scratch)[1]
    def found(text: str) -> np.ndarray:
        return levels[shingle_join.shingle_sets(pa.RecordBatch.from_pydict({"text": [text]}), 4)[0] % np.uint64(len(levels))]
    assert found(phrase).min() > np.quantile(found(rows[500][1]), 0.99)


def test_matches_equal_a_search_for_every_window(spark):
    docs = list(enumerate(texts(9)))
    items = [(k, " ".join((t or "").split()[3:30])) for k, t in docs[7::5]] + [(900, "One"), (901, None), (902, "A  b, C d"), (903, "absent words")]
    plain = re.compile("[0-9a-z]+")
    found = {}
    for k, text in docs:
        words = plain.findall((text or "").lower())
        hits: dict[int, set[int]] = {}
        for item, said in items:
            wanted = plain.findall((said or "").lower())
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hits.setdefault(item, set()).update(range(i, i + size))
        found[k] = len(words), hits
    made = contamination.find_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for row in made.collect():
        hits: dict[int, set[int]] = {}
        for m in row.matches:
            hits.setdefault(m.item_id, set()).update(range(m.start, m.start + m.length))
        assert (row.n_words, hits) == found[row.doc_id]
    assert sum(bool(h) for _, h in found.values()) > 10
