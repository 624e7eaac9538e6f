"""License notices found by template markup.

A template is the wording of a notice with marks for what may differ: ``<<optional>>...
<</optional>>`` may be left out, ``<<any N>>`` stands for up to N words of any kind, and ``<<or>>``
stands between whole wordings of the same notice.  Each is compiled into an automaton over words; a text holds the notice if the automaton accepts a run
of its words, which takes every mandatory word in order and nothing in between.

Apart from the templates, single phrases that name a license are counted where they stand.
Words are runs of ``0-9``, ``a-z`` and characters beyond ASCII, after lower-casing ``A-Z``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced

# Phrases that name a license, and the label each stands for.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met <<any 1>> redistributions of source code must retain the <<optional>>above<</optional>> "
        "copyright notice this list of conditions and the following disclaimer <<any 1>> redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or "
        "other materials provided with the distribution ")
_BSD_NAMES = ("<<any 1>> neither the name of <<any 16>> nor the names of <<any 4>> contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission ")
_BSD_END = ("this software is provided by <<any 12>> as is and any express or implied warranties including but not limited to the "
            "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 12>> "
            "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
            "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on "
            "any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any "
            "way out of the use of this software even if advised of the possibility of such damage")

# Notices and whole license texts by label.
TEMPLATES = {
    "apache-2.0-notice": "licensed under the apache license <<optional>>version<</optional>> 2 0",
    "bsd-2-text": _BSD + _BSD_END,
    "bsd-3-text": _BSD + _BSD_NAMES + _BSD_END,
    "cc-by-nc-notice": "licensed under <<optional>>a<</optional>> <<optional>>the<</optional>> "
                       "<<optional>>creative commons<</optional>> <<optional>>cc<</optional>> "
                       "<<optional>>attribution noncommercial<</optional>> by nc 4 0 <<or>> "
                       "licensed under <<optional>>a<</optional>> <<optional>>the<</optional>> "
                       "<<optional>>creative commons<</optional>> <<optional>>cc<</optional>> attribution noncommercial 4 0",
    "gpl-3.0-notice": "<<any 4>> is licensed under the gnu general public license <<optional>>version<</optional>> 3",
    "gpl-notice": "<<any 4>> is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation either version <<any 2>> of the "
                  "license or <<optional>>at your option<</optional>> any later version <<any 4>> is distributed in the hope that "
                  "it will be useful but without any warranty without even the implied warranty of merchantability or fitness "
                  "for a particular purpose see the gnu general public license for more details",
    "isc-text": "permission to use copy modify <<optional>>and<</optional>> <<optional>>or<</optional>> distribute this software for "
                "any purpose with or without fee is hereby granted provided that the above copyright notice and this permission "
                "notice appear in all copies the software is provided as is and <<any 8>> disclaims all warranties with regard to "
                "this software including all implied warranties of merchantability and fitness in no event shall <<any 8>> be liable "
                "for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data "
                "or profits whether in an action of contract negligence or other tortious action arising out of or in connection "
                "with the use or performance of this software",
    "mit-notice": "<<optional>>released<</optional>> <<optional>>licensed<</optional>> under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files the software to deal in the software without restriction including without "
                "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
                "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
                "copyright notice and this permission notice <<optional>>including the next paragraph<</optional>> shall be included "
                "in all copies or substantial portions of the software the software is provided as is without warranty of any kind "
                "express or implied including but not limited to the warranties of merchantability fitness for a particular purpose "
                "and noninfringement in no event shall <<any 12>> be liable for any claim damages or other liability whether in an "
                "action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
                "dealings in the software",
    "mpl-2.0-notice": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
                      "not distributed with this file you can obtain one at <<any 2>> mozilla org mpl 2 0",
    **{name: (files("wareflow.llm") / "license_texts" / f"{name}.txt").read_text() for name in ("apache-2.0-text", "mpl-2.0-text")},
}

_SEPARATORS = bytes(i if chr(i).isalnum() and i < 128 or i >= 128 else 32 for i in range(256))
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c for c in _SEPARATORS)


def plain_words(text: str) -> bytes:
    """The words of a text with one space before and after each."""
    return b" " + b" ".join(text.encode().translate(_TABLE).split()) + b" "


class Automaton:
    """Words a template accepts: an edge leads from each state by a word, by any word, or by none."""

    def __init__(self, template: str):
        self.edges: list[dict[bytes | None, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        plain: list[tuple[int, bytes]] = []
        for token in re.findall(r"<<[^>]*>>|[^\s<]+", template):
            here = len(self.edges) - 1
            if token == "<<optional>>":
                opened.append(here)
            elif token == "<</optional>>":
                self.skips[opened.pop()].add(here)
            elif token.startswith("<<any "):
                for k in range(count := int(token[6:-2])):
                    self.skips[here + k].add(here + count)
                    self._grow(None)
            else:
                if not opened:
                    plain.append((here, token.encode()))
                self._grow(token.encode())
        # the longest run of mandatory words, looked for first
        runs: list[tuple[int, list[bytes]]] = []
        for state, word in plain:
            if runs and runs[-1][0] + len(runs[-1][1]) == state:
                runs[-1][1].append(word)
            else:
                runs.append((state, [word]))
        self.anchor_state, anchor = max(runs, key=lambda r: len(r[1]))
        self.anchor = b" " + b" ".join(anchor) + b" "

    def _grow(self, word: bytes | None) -> None:
        self.edges[-1].setdefault(word, set()).add(len(self.edges))
        self.edges.append({})
        self.skips.append(set())

    def _open(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()] - states:
                states.add(s)
                todo.append(s)
        return states

    def run(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted run of words from ``start``, or -1."""
        states, end = self._open({0}), -1
        for i in range(start, len(words) + 1):
            if len(self.edges) - 1 in states:
                end = i
            if i == len(words) or not states:
                break
            states = self._open({t for s in states for by in (words[i], None) for t in self.edges[s].get(by, ())})
        return end

    def find(self, joined: bytes) -> Iterator[tuple[int, int]]:
        """Runs of words that are accepted, as (first word, end), around each place of the anchor."""
        places = phrase_places(joined, self.anchor)
        words, free = joined.split() if places else [], 0
        for number in places:
            # a run that holds this anchor starts at most as many words before it as the template has there
            for start in range(max(free, number - self.anchor_state), number + 1):
                end = self.run(words, start)
                if end > number:
                    yield start, end
                    free = end
                    break


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton]]:
    return [(label, Automaton(wording)) for label, template in templates for wording in template.split("<<or>>")]


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Number of the first word at each place where the phrase's words stand one after another."""
    out, at, seen, number = [], joined.find(phrase), 0, 0
    while at >= 0:
        number += joined.count(b" ", seen, at)
        seen = at
        out.append(number)
        at = joined.find(phrase, at + 1)
    return out


def find_licenses(df: DataFrame, text: str = "text", key: str = "doc_id",
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """License names and notices in each text.

    Returns ``key``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and ``last_word``
    (smallest and largest word number where a phrase starts, from 0, else null), ``base_labels``,
    ``labels`` (those of accepted templates too; both distinct, sorted, comma-joined), ``notices``
    (label, first word and end of each) and ``score``: 1 with a whole notice, 0.5 with phrases alone,
    else 0.  A null text counts as empty; repeated rows are read each.
    """
    spoken = [(f" {p} ".encode(), label) for p, label in phrases.items()]
    forms = tuple(templates.items())

    def look(t: str | None) -> tuple:
        joined = plain_words(t or "")
        n_words = joined.count(b" ") - 1 if joined.strip() else 0
        places, base, notices = [], set(), []
        for phrase, label in spoken:
            if found := phrase_places(joined, phrase):
                places += found
                base.add(label)
        for label, automaton in _compiled(forms):
            notices += [{"label": label, "first": a, "end": b} for a, b in automaton.find(joined)]
        labels = base | {x["label"] for x in notices}
        return (n_words, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(labels)), notices, 1.0 if notices else 0.5 if places else 0.0)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [
        pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())])), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "notices", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            rows = list(zip(*map(look, batch.column(1).to_pylist()), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(r, k) for r, k in zip(rows, kinds, strict=True))], names=[key, *names])

    rows = df.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words bigint, n_base bigint, "
                                "first_word bigint, last_word bigint, base_labels string, labels string, "
                                "notices array<struct<label:string,first:bigint,end:bigint>>, score double")
