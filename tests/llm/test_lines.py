"""Which near-equal lines are found.  All lines are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from hashlib import md5

import numpy as np

from wareflow.llm import lines
from wareflow.session import checkpoint_root


def similarity(a, b):
    a, b = lines._line_set(a.encode()), lines._line_set(b.encode())
    shared = len(np.intersect1d(a, b))
    return shared / (len(a) + len(b) - shared)


def test_pairs_at_the_threshold_share_a_band():
    r, pairs = random.Random(6), []
    for _ in range(3000):
        line = [chr(r.randint(0x4E00, 0x9000)) for _ in range(90)]
        pairs += ["".join(line).encode(), "".join([*line[:30], "a", *line[31:60], "b", *line[61:]]).encode()]
    assert 0.79 < similarity(pairs[0].decode(), pairs[1].decode()) < 0.81
    bands = lines.signatures(pairs)[:, :lines.BANDS]
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_short_lines_with_one_changed_character_are_similar():
    latin = "All rights to this page are with its authors."
    han = "".join(chr(0x4E00 + 7 * i) for i in range(45))
    for line in (latin, han):
        assert len(line) == 45 and similarity(line, line[:20] + "#" + line[21:]) >= 0.8


def test_prints_keep_similar_lines_and_tell_others_apart():
    r = random.Random(7)
    texts = ["".join(r.choices("abcdefgh ", k=90)) for _ in range(2000)]
    near = [f"{t[:30]}#{t[31:60]}#{t[61:]}" for t in texts]
    halves = [lines.signatures([t.encode() for t in side])[:, lines.BANDS:] for side in (texts, near)]

    def apart(a, b):
        return np.bitwise_count(a ^ b).sum(axis=1)

    assert 0.78 < similarity(texts[0], near[0]) < 0.82
    assert (apart(*halves) <= lines.bits_apart(80)).all()
    assert (apart(halves[0][1:], halves[0][:-1]) > lines.bits_apart(80)).mean() > 0.99


def test_lines_dropped_equal_those_of_a_plain_comparison(spark):
    r, rows = random.Random(3), []
    for group in range(12):
        line = "".join(r.choices("abcdefghij ", k=120))
        for _ in range(r.choice([1, 2, 5, 80])):  # chains: each line is an altered copy of the one before it
            rows.append(line)
            at = r.randrange(120)
            line = line[:at] + r.choice("xyz") + line[at + 1:]
    r.shuffle(rows)
    docs = [(i, "\n".join(rows[i * 4:i * 4 + 4])) for i in range(-(-len(rows) // 4))]
    group = list(range(len(rows)))
    sets = [set(lines._line_set(x.encode()).tolist()) for x in rows]
    for b in range(len(rows)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = {(i // 4, i % 4) for i, g in enumerate(group) if g != i}
    got = lines.repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert len(got) == len(expected) and {(x.doc, x.pos) for x in got} == expected


def test_different_lines_leave_little_on_disk(spark):
    def used():
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in
                   os.walk(checkpoint_root(spark).removeprefix("file:")) for name in names)

    r, before = random.Random(9), used()
    docs = [(i, "\n".join("".join(r.choices("abcdefghijklmnop ", k=80)) for _ in range(20))) for i in range(1000)]
    assert lines.repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).count() == 0
    assert used() - before < 100 * 20_000  # bytes a line; its band values alone have more


def test_members_of_large_buckets_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(lines, "LISTED", 4)
    line = "All rights to this page are with its authors, and with nobody else in the whole wide world."
    docs = [(i, f"{line} {i}") for i in range(60)] + [(60 + i, f"{line} 1") for i in range(9)]
    found = lines.index_lines(spark.createDataFrame(docs, "doc_id int, text string").repartition(3))
    rows = lines.candidates(found, lines.BAND_COLUMNS[:2], 5, 80).collect()
    together = {}
    for own in {text.encode() for _, text in docs}:
        for band, value in enumerate(lines.signatures([own])[0, :4] >> np.uint64(32)):
            together.setdefault((band, int(value)), set()).add(md5(own).digest())
    large = {(value * 32 + band, name) for (band, value), names in together.items() if len(names) > 4 for name in names}
    assert large and {(r.bucket, bytes(r.id)) for r in rows if r.bucket is not None} == large
    few = {tuple(sorted(p)) for names in together.values() if len(names) <= 4 for p in itertools.combinations(names, 2)}
    pairs = {(bytes(r.id), bytes(r.other)) for r in rows if r.bucket is None}
    assert pairs <= few


def test_different_lines_of_a_large_bucket_are_no_members(spark):
    r = random.Random(10)
    prints = [(r.getrandbits(63), r.getrandbits(63)) for _ in range(300)]
    prints[1] = (prints[0][0] ^ 5, prints[0][1])
    prints += [prints[2]] * lines.LISTED
    prints[3] = (prints[2][0] ^ (1 << lines.bits_apart(80)) - 1, prints[2][1])  # as far apart as similar lines may be
    ids = [md5(str(i).encode()).digest() for i in range(len(prints))]
    table = spark.createDataFrame([(i, *own, 7) for i, own in zip(ids, prints, strict=True)],
                                  "id binary, print_a long, print_b long, bands_0 long").repartition(20)
    rows = lines.candidates(table, ("bands_0",), 3, 80).collect()
    members = [bytes(x.id) for x in rows if x.bucket is not None]
    assert sorted(members) == sorted([ids[2], ids[3], *ids[300:]] * 2)  # of two bands
    assert [(bytes(x.id), bytes(x.other)) for x in rows if x.bucket is None] == [tuple(sorted(ids[:2]))] * 2


def test_similar_lines_of_a_bucket_are_joined_by_few_links(spark):
    texts = [f"All rights to this page are with its authors, and with nobody else in the whole wide world. {i}".encode()
             for i in range(60)]
    prints = lines.signatures(texts)[:, lines.BANDS:].view(np.int64).tolist()
    ids = [md5(text).digest() for text in texts]
    members = spark.createDataFrame([(1, i, i, ids[0], *own) for i, own in zip(ids, prints, strict=True)],
                                    "bucket long, id binary, root binary, main binary, print_a long, print_b long")
    links = lines.links_between_groups(members, spark.createDataFrame(zip(ids, texts, strict=True), "id binary, line binary"), 80)
    found = [(bytes(a), bytes(b)) for a, b in links.collect()]
    assert len(found) == len(ids) - 1
    reached = {ids[0]}
    for _ in ids:
        reached |= {x for pair in found if reached & set(pair) for x in pair}
    assert reached == set(ids)
