"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from labsheet.llm import lexical_search as search
from rows import SCHEMA, corpus, frame

ITEMS = "item_id long, text string, doc_id string, score string"


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def ranked(rows, items, wanted):
    docs = [(r[0], terms(r[1])) for r in rows]
    n, total = sum(bool(d) for _, d in docs), sum(d.total() for _, d in docs)
    held = Counter(t for _, d in docs for t in d)
    out = []
    for item_id, text, *_ in items:
        scored = []
        for doc_id, d in docs:
            score = sum(repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * d[t] // (1000 * d[t] + 12 * (75 + 25 * d.total() * n // total)))
                        for t, repeats in terms(text).items() if t in d)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"INDEX_DOCS": 7, "AT_ONCE": 2, "QUERY_CHARS": 3000}])
def test_search_equals_scoring_everything(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(2)
    rows = corpus(3)
    items = [(i, " ".join(rng.choices((text or "").split() or ["none"], k=rng.randrange(1, 40))), "d", "s")
             for i, (_, text, *_) in enumerate(rng.sample(rows, 40))]
    items += [(100, None, "d", "s"), (101, "", "d", "s"), (102, "Éa-same_SAME", "d", "s"), (103, "unheard", "d", "s")]
    got = search.rank_documents(frame(spark, rows), spark.createDataFrame(items, ITEMS), 8).collect()
    assert sorted(tuple(r) for r in got) == ranked(rows, items, 8)
    assert len(got) > 250


def test_odd_tables(spark):
    items = [(1, "one two", "", ""), (1, "one two", "", ""), (None, "two", "", "")]
    asked = spark.createDataFrame(items, ITEMS)
    assert search.rank_documents(spark.createDataFrame([], SCHEMA), asked).collect() == []
    rows = [(5, "one", "", "", 0, "", ""), (5, "one", "", "", 0, "", ""), (3, "one", "", "", 0, "", ""),
            (None, "one two", "", "", 0, "", ""), (9, "other", "", "", 0, "", "")]
    assert search.rank_documents(frame(spark, rows), spark.createDataFrame([], ITEMS)).collect() == []
    got = [tuple(r)[:3] for r in search.rank_documents(frame(spark, rows), asked).collect()]
    assert sorted(got) == [(1, 1, 3), (1, 2, 5), (1, 3, 5)]
