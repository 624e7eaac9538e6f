"""Spelling variants equal what comparing all words with each other gives."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wareflow.llm import spelling


def one_edit_apart(a, b):
    """Whether a single letter was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def forms_by_force(counts, commoner=10):
    """The result, from all pairs of words."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= commoner * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def vocabulary():
    """Made-up words of few letters, so that many are alike; with runs of one letter, and very long ones."""
    chance = random.Random(5)
    words = {"".join(chance.choices("abé", k=chance.randint(1, 9))) for _ in range(700)}
    long = "".join(chance.choices("xyz", k=700))
    words |= {"a" * n for n in range(5, 12)} | {long, long[:3] + long[4:], long[:650] + "q" + long[651:], long + "x", "x" + long}
    return {w: int(10 ** chance.uniform(0.3, 4)) for w in sorted(words)}


@pytest.mark.parametrize("group_rows", [50_000, 20])
def test_equals_comparing_all_words(spark, monkeypatch, group_rows):
    monkeypatch.setattr(spelling, "GROUP_ROWS", group_rows)
    counts = vocabulary()
    df = spark.createDataFrame([*counts.items(), ("", 5), (None, 5)], "word string, n long")
    found = sorted(map(tuple, spelling.variant_forms(df).collect()))
    assert found == forms_by_force(counts)
    assert any(row[2] not in (row[0], row[1]) for row in found)  # chains of forms are followed


def test_words_of_texts(spark):
    texts = ["Colour colour COLOUR, colou-r", "colo÷ur Écoles écoles", None, "", "12colour34\ncolours", "color " * 3]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    counted = {r.word: r.n for r in spelling.count_words(docs, letters=6).collect()}
    assert counted == Counter({"colour": 4, "colours": 1, "colo÷ur": 1, "École".lower() + "s": 1, "Écoles": 1})


def test_texts_to_forms_and_empty_tables(spark):
    docs = spark.createDataFrame([("separate " * 40 + "seperate seperate lonely",)], "text string")
    found = {r.word: (r.form, r.n_near) for r in spelling.group_variants(docs).collect()}
    assert found == {"separate": (None, 1), "seperate": ("separate", 1)}
    assert spelling.group_variants(docs.limit(0)).count() == 0
