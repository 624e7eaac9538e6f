"""Phrase counts of the parser, compared with greedy parsing.  All texts are made up for the tests."""

from __future__ import annotations

import random

from wareflow.llm import language


def greedy(text, sample):
    """Phrases of ``text``, each the longest stretch in ``sample`` or a single letter that it lacks."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrase_counts_equal_greedy_parsing():
    r = random.Random(9)
    samples = {"aa": "".join(r.choices("abcd", k=400)), "bb": "".join(r.choices("cdefé", k=400))}
    known = language.Model(tuple(samples.items()))
    texts = ["".join(r.choices("abcdefé", k=r.randint(1, 600))) for _ in range(200)]
    for text, costs in zip(texts, known.costs(texts), strict=True):
        for cost, weight, sample in zip(costs, known.weights, samples.values(), strict=True):
            blocks = [text[i:i + language.BLOCK] for i in range(0, len(text), language.BLOCK)]
            assert round(cost * len(text) / weight, 6) == sum(greedy(b, sample) for b in blocks)
