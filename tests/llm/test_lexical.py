"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import lexical


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(texts, items, k):
    held = {i: Counter(words_of(t)) for i, t in texts}
    n, total = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    holders = Counter(w for c in held.values() for w in c)
    ranks = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words_of(text)) if c[w])
            scores += [(-score, i)] if score > 0 else []
        ranks += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranks)


def test_ranks_equal_the_scores_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "FIRST_READ", 2)  # so that lists are read in many steps
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ärger", "don't", "x_y", "the"] * 5
    texts = [(i, " ".join(rng.choices(vocabulary[: rng.choice([8, 80])], k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    texts += [(i, texts[i % 3][1]) for i in range(400, 480)] + [(500, None), (501, ""), (502, "?!")]  # many ties
    items = [(i, " ".join(rng.choices(vocabulary, k=1 + 4 * i))) for i in range(9)] + [(20, None), (21, ""), (22, "unheard"), (23, texts[1][1])]
    docs = spark.createDataFrame([(i, t, "k", 7) for i, t in texts], "doc_id long, text string, key string, size int").repartition(5)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = every_score(texts, items, 10)
    assert sorted(map(tuple, lexical.rank_documents(docs, bench).collect())) == want
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 200)
    assert sorted(map(tuple, lexical.rank_documents(docs, bench).collect())) == want


def test_reading_stops_once_the_best_are_certain():
    n = 10_000
    rare, common = np.array([3, 8]), np.arange(n)
    lists = lexical.Lists.of(np.repeat([0, 1], [2, n]), np.concatenate([rare, common]), np.concatenate([[900, 800], np.full(n, 5)]), 2)
    found, scores = lexical.resolve(lists, np.array([0, 1]), n, 2)
    assert dict(zip(found.tolist(), scores.tolist())) == {3: 905, 8: 805}


def test_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a"), (1, "a"), (1, "c"), (None, "d")], "item_id long, text string")
    got = lexical.rank_documents(docs, bench).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got) == [(0, 1, 3), (1, 1, 1), (1, 2, 2)]
    for d, b in ((docs.limit(0), bench), (docs, bench.limit(0))):
        assert lexical.rank_documents(d, b).count() == 0
