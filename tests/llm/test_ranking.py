"""Ranked search returns exactly what scoring every document for every item returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wareflow.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_by_force(docs, items, k):
    """Score all documents in which an item's term occurs."""
    held = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    held = [(key, terms, sum(terms.values())) for key, terms in held if terms]
    n_docs, n_all = len(held), sum(n for *_, n in held)
    df = Counter(t for _, terms, _ in held for t in terms)
    out = []
    for item, text in set(items):
        asked = Counter(TERM.findall((text or "").translate(SMALL)))
        scores = []
        for key, terms, n in held:
            m = 25 + 75 * n * n_docs // n_all
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t, times in asked.items() if t in terms)
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_scoring_everything(spark, parts):
    chance = random.Random(7)
    words = [f"w{int(chance.paretovariate(0.6))}" for _ in range(4000)]
    # made up for the test: null, empty, equal and very long texts, other scripts, marks between words
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(400)]
    texts += [None, "", " ,;", "Été ÉTÉ été", "漢字 w1", texts[0], texts[0], "w1 " * 50_000, "W2-w3_w2"]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    items = [(1, "w1 w2 W3 w3"), (2, " ".join(words[:80])), (3, None), (4, "unheard"), (5, "ÉtÉ w9"), (5, "ÉtÉ w9")]
    rows = spark.createDataFrame([(k, t, -1, 9) for k, t in docs], "doc_id long, text string, rank int, score int")
    found = ranking.search(rows.repartition(parts), spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_force(docs, items, 10)


def test_items_searched_in_several_passes_give_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c") for i in range(60)]
    items = [(str(i), f"a{i} b{i}") for i in range(5)]
    monkeypatch.setattr(ranking, "QUERY_BYTES", 10)
    found = ranking.search(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id string, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == best_by_force(docs, items, 3)


def test_empty_tables_and_null_keys(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs, items).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (5, "c")], "doc_id long, text string")
    assert ranking.search(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in ranking.search(docs, items).sort("rank").collect()] == [None, 4]
