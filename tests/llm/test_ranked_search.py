"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from creditlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = ["river", "Stone", "under", "lamps", "naïve", "日本", "x1", "of", "of", "of", "the", "the", "the"]


def plain_ranking(docs, items, k=20):
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    documents = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 75 + (25 * c.total() * documents) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in TERM.findall(lower(text)) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def text(rng, words):
    return " ".join(rng.choice(WORDS, words)) + "".join(f" w{i}" for i in rng.integers(0, 60, words // 2))


@pytest.mark.parametrize("k", [3, 20])
def test_equals_scoring_everything(spark, k):
    rng = np.random.default_rng(k)
    docs = [(i, text(rng, 5 + i % 40)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, "- !"), (None, docs[3][1])]
    docs += [(3000, "The of-river " * 60_000)]
    # One item has more terms than a mask has bits.
    items = [(i, text(rng, 12)) for i in range(12)] + [(90, " ".join(f"w{i}" for i in range(60)) + " the river"),
                                                      (91, None), (92, "unknown"), (93, "")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, item int, rank int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = ranked_search.ranked_documents(table.repartition(5), asked, k)
    assert sorted(tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()) == plain_ranking(docs, items, k)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    docs, items = [(i, text(rng, 20)) for i in range(60)], [(i, text(rng, 6)) for i in range(9)]
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK_BYTES", 600)
    got = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0
