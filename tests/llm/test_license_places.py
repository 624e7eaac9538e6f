"""Where phrases and notices stand, compared with plain searches.  All texts are made up for the tests."""

from __future__ import annotations

import random
import time

from wareflow.llm import licenses


def plain_notices(form, words):
    """Runs of words that the template accepts, trying every start."""
    out, start = [], 0
    while start < len(words):
        end = form.run(words, start)
        if end > start:
            out.append((start, end))
        start = max(end, start + 1)
    return out


def test_notices_and_phrases_equal_a_plain_search():
    r = random.Random(4)
    forms = [licenses.Automaton(t) for t in (
        "<<optional>>released<</optional>> <<optional>>licensed<</optional>> under the mit license",
        "<<any 2>> is licensed under <<optional>>the<</optional>> license <<any 1>> the end")]
    pool = "released licensed under the mit license is end x".split()
    parts = ["under the mit license", "is licensed under the license", "the end", "licensed under the mit license"]
    found = 0
    for _ in range(400):
        text = " ".join(r.choice(parts) if r.random() < 0.5 else r.choice(pool) for _ in range(30))
        joined, words = licenses.plain_words(text), text.encode().split()
        for form in forms:
            got = list(form.find(joined))
            assert got == plain_notices(form, words)
            found += len(got)
        assert licenses.phrase_places(joined, b" mit license ") == [
            i for i in range(len(words) - 1) if words[i:i + 2] == [b"mit", b"license"]]
    assert found > 400


def test_a_very_long_word_hides_no_notice():
    notice = licenses.TEMPLATES["mpl-2.0-notice"].replace("<<any 2>>", "x" * 200_000)
    form = licenses.Automaton(licenses.TEMPLATES["mpl-2.0-notice"])
    assert len(list(form.find(licenses.plain_words(notice)))) == 1


def test_time_grows_with_the_length_of_the_text():
    def seconds(n):
        joined = licenses.plain_words("under the mit license. " * n)
        form = licenses.Automaton(licenses.TEMPLATES["mit-notice"])
        start = time.process_time()
        assert len(list(form.find(joined))) == n
        return time.process_time() - start

    assert seconds(80_000) < 16 * max(seconds(20_000), 0.05)
