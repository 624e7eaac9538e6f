"""Packed sequences hold every token once and keep within all limits."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wareflow.llm.packing import Limits, pack_examples, pack_texts, word_encoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_sequence(rows):
    """Pieces of each sequence in order; checks that they lie side by side."""
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(p.length for p in out[r.sequence_id])
        assert r.length == len(r.ids) // 4 > 0
        out[r.sequence_id].append(r)
    return out


def restored(rows, key):
    """Token ids of each example, put together from its pieces."""
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[key], r.start)):
        assert r.start == len(out[r[key]])
        out[r[key]] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(out[r[key]]) <= r.example_tokens
    return out


def test_texts_are_tokenized_as_a_whole_and_packed_densely(spark, data_dir, tokenizer_file):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    # made up for the test: texts that a tokenizer could treat differently word by word
    odd = [None, "", "   ", "A.B, c!? 'S don't", "a\x1cb c d", "<|endoftext|> <|EndOfText|>", "e ́x ÉCOLE, École.",
           "漢字 かな...", "x" * 30_000, "word " * 9_000]
    docs = [(r.doc_id, r.text) for r in given] + [(-1 - i, t) for i, t in enumerate(odd)]
    rows = pack_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), tokenizer_file, 1).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    assert restored(rows, "doc_id") == {k: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for k, t in docs}
    lengths = [sum(p.length for p in pieces) for pieces in by_sequence(rows).values()]
    assert max(lengths) <= 2048
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in lengths)
    assert padding < 0.01 * sum(lengths)


def test_conversations_keep_within_three_limits_and_stay_whole(spark):
    chance = random.Random(3)
    examples = []
    for i in range(900):
        n = chance.choice([3, 20, 50, 90, 180])
        share = chance.random()
        examples.append((i, [chance.randrange(50_000) for _ in range(n)], [chance.random() < share for _ in range(n)]))
    limits = Limits(tokens=512, segments=24, loss=320)
    df = spark.createDataFrame(examples, "id long, token_ids array<int>, loss_mask array<boolean>").coalesce(1)
    rows = pack_examples(df, limits).collect()
    masks = {i: mask for i, _, mask in examples}
    assert restored(rows, "id") == {i: ids for i, ids, _ in examples}
    sequences = by_sequence(rows)
    for pieces in sequences.values():
        loss = sum(sum(masks[p.id][p.start:p.start + p.length]) for p in pieces)
        assert sum(p.length for p in pieces) <= 512 and len(pieces) <= 24 and loss <= 320
    assert all(r.length == r.example_tokens for r in rows )
    least = max(sum(map(len, (e[1] for e in examples))) / 512, sum(map(sum, masks.values())) / 320, len(examples) / 24)
    assert len(sequences) <= 1.1 * least


def test_examples_beyond_a_limit_are_cut_and_empty_ones_have_no_rows(spark):
    examples = [("long", list(range(30)), None), ("answers", list(range(12)), [True] * 12), ("none", [], []), ("null", None, None)]
    df = spark.createDataFrame(examples, "id string, token_ids array<int>, loss_mask array<boolean>").coalesce(1)
    rows = pack_examples(df, Limits(tokens=10, segments=3, loss=5)).collect()
    assert restored(rows, "id") == {"long": list(range(30)), "answers": list(range(12))}
    assert all(sum(p.length for p in pieces) <= 5 for pieces in by_sequence(rows).values())
    assert pack_examples(df.limit(0)).count() == 0


def test_later_tasks_know_the_words_of_earlier_ones(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        given = file.read()
    first = list(word_encoder(given).encode(["some words, known by now"]))
    again = word_encoder("".join(given))
    assert b"words," in again.known and list(again.encode(["some words, known by now"])) == first
