"""Languages that share a script beyond Latin.  All texts are made up for the tests."""

from __future__ import annotations

import random

from wareflow.llm import language


def test_languages_with_many_letters_are_told_apart():
    r = random.Random(2)
    shared = [chr(c) for c in range(0x4E00, 0x4E00 + 100)]
    kinds = {"aa": [chr(c) for c in range(0x5000, 0x5000 + 300)], "bb": [chr(c) for c in range(0x20000, 0x20000 + 300)]}
    words = {k: ["".join(r.choices(shared + own, k=2)) for _ in range(200)] for k, own in kinds.items()}
    known = language.Model(tuple((k, "".join(r.choices(w, k=3000))) for k, w in words.items()))
    for i, w in enumerate(words.values()):
        costs = known.costs(["".join(r.choices(w, k=40)) for _ in range(50)])
        assert (costs.argmin(axis=1) == i).all()
