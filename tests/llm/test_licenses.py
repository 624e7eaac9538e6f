"""Whole license texts and the words that tell licenses apart.  Altered wordings are made up for the tests."""

from __future__ import annotations

import re

import pytest

from wareflow.llm import licenses


def labels(text):
    joined = licenses.plain_words(text)
    return {label for label, form in licenses._compiled(tuple(licenses.TEMPLATES.items())) for _ in form.find(joined)}


@pytest.mark.parametrize("label", [x for x in licenses.TEMPLATES if x.endswith("-text")] + ["gpl-notice", "mpl-2.0-notice"])
def test_whole_wording_is_needed(label):
    text = re.sub("<<any [0-9]+>>", "x", re.sub("<</?optional>>", " ", licenses.TEMPLATES[label]))
    words = text.split()
    assert labels(f"Copyright X. {text} and more") == {label}
    for k in (len(words) // 2, len(words) - 12):
        assert label not in labels(" ".join([*words[:k], "surely", "not", *words[k:]]))


def test_creative_commons_notice_names_the_license():
    assert labels("Licensed under 4.0") == labels("Licensed under a Creative Commons 4.0") == set()
    for name in ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0", "CC Attribution-NonCommercial BY-NC 4.0"):
        assert labels(f"Licensed under {name}.") == {"cc-by-nc-notice"}
