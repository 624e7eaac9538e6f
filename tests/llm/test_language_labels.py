"""What the language found does to labels.  All texts are made up for the tests."""

from __future__ import annotations

import random

from wareflow.llm import language

KINDS = {"aa": "banana cabana anna ban can", "bb": "exterior rector exit trexor xero"}


def text(kind, seed):
    return " ".join(random.Random(seed).choices(KINDS[kind].split(), k=60))


def test_clearly_wrong_labels_are_corrected(spark):
    rows = [(i, text(k, i), k) for i in range(40) for k in KINDS]
    rows += [(100 + i, text("aa", 100 + i) + " " * 2000, "bb") for i in range(5)]  # too long for the sample
    rows += [(200, "banana", "bb"), (201, text("bb", 201), None), (202, "12 !", "aa")]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {(r.doc_id, r.text): r.lang for r in language.keep_identified(df).collect()}
    assert found == {(i, t): "aa" if 100 <= i < 200 else k or "bb" for i, t, k in rows if i != 202}


def test_without_labels_all_texts_with_letters_stay(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id int, text string, lang string")
    assert [tuple(r) for r in language.keep_identified(df).collect()] == [(1, "some text", None)]
