"""Ranked word search against scoring every document, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vectorlake.llm import lexical_search
from vectorlake.llm.lexical_search import best_documents, build_tree, search_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs: list, items: list, best: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    documents = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 100 - 90 + (90 * sum(c.values()) * documents) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("query_bytes", [1 << 22, 400])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(60)] + ["Über", "ÜBER", "naïve", "日本"]
    text = lambda: rng.choice([" ", "-", ", "]).join(rng.choice(words[:rng.randint(3, 64)]) for _ in range(rng.randint(1, 60)))
    docs = [(i, text()) for i in range(400)]
    docs += [(400 + i, docs[i][1]) for i in range(30)] + [(500, None), (501, ""), (502, "... !"), (None, docs[0][1]), (503, "W1 " * 300_000)]
    items = [(i, text()) for i in range(12)] + [(12, None), (13, ""), (14, "unknown"), (15, "w1 W1"), (None, "w2")]
    found = best_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3),
                           spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(every_score(docs, items, 10), key=str)


def test_balls_without_a_better_document_stay_closed(monkeypatch):
    rng = np.random.default_rng(1)
    weights = np.zeros((2000, 40), np.int32)
    for group in range(20):
        weights[group * 100:group * 100 + 100, group * 2:group * 2 + 2] = rng.integers(500, 1000, (100, 2))
    opened = []
    bound = lexical_search.upper_bound
    monkeypatch.setattr(lexical_search, "upper_bound", lambda ball, *rest: opened.append(ball) or bound(ball, *rest))
    best: list = []
    search_tree(weights, np.arange(2000), build_tree(weights), np.array([4, 5]), np.array([7.0, 3.0]), best, 10)
    scores = weights[:, 4] * 7 + weights[:, 5] * 3
    assert sorted(best, reverse=True) == sorted(((int(s), -k) for k, s in enumerate(scores)), reverse=True)[:10]
    assert len(opened) < 32


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    assert best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string")).count() == 0
