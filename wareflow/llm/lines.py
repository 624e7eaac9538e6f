"""Near-duplicate lines across documents, of which one is kept.

A line is the set of its shingles: the 5 characters from each character on, with zeros after the end.
So two lines that differ in one character are similar from 45 characters on, in any script.  128 hash
functions each keep the smallest value that a line's shingles have.  Four of these values make a band,
and lines that agree in one of 32 bands are candidates, which two lines with a similarity of 0.8 miss
once in twenty million times.  One bit of each of the 128 values makes a print of the line; candidates
whose prints differ far more than those of similar lines go at once.  The others are compared on their
full sets, and similar lines form groups.  The first line of each group stays, by document and position.

Signatures are worked out over Arrow batches where the texts lie, once for equal lines of a batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import md5
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced
from wareflow.llm.linking import components, groups, remaining_pairs, saved, saved_for_now
from wareflow.llm.near_dup import LISTED
from wareflow.operators.bind import bind

SHINGLE = 5  # characters; shorter ones are shared by long lines that have nothing else in common
BANDS, PER_BAND = 32, 4
BAND_COLUMNS = tuple(f"bands_{k}" for k in range(BANDS // 2))
COLUMNS_DEALT = 2  # of them at a time, to need less disk
PERCENT = 80
COMPARED = 2048  # lines of a bucket that are compared with as many others there at a time
DEALT_TOGETHER = 50_000  # lines whose bands a task sorts at once
GROUP = 200_000  # lines in the buckets that are dealt to a group, about
SORTED_OUT = 65_536  # lines of a large bucket that one task compares by their prints
PRINT = ("print_a", "print_b")  # 64 bits each
_MEMBER = np.dtype([("bucket", np.uint64), ("high", np.uint64), ("low", np.uint64), *((name, np.uint64) for name in PRINT)])
_FOUND = ["bucket", "id", "other", *PRINT]
_RANDOM = np.random.Generator(np.random.PCG64(8_024)).integers(0, 2**32, (2, BANDS * PER_BAND), dtype=np.uint32)
_FACTOR, _SHIFT = _RANDOM[0] | np.uint32(1), _RANDOM[1]
_PRIME = np.uint64(0x9E3779B185EBCA87)
_TOGETHER = 1 << 16  # bytes of lines hashed at a time, to stay in the processor's cache


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines in one array, and where those of each line start and end."""
    texts = [line.decode("utf-8", "replace") for line in lines]
    gap = "\0" * (SHINGLE - 1)
    points = np.frombuffer((gap.join(texts) + gap + gap).encode("utf-32-le"), "<u4").astype(np.uint64)
    count = len(points) - SHINGLE + 1
    out = points[:count].copy()
    for k in range(1, SHINGLE):
        out *= _PRIME
        out += points[k:count + k]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    return out, starts, starts + sizes


def _bands(lines: list[bytes]) -> np.ndarray:
    """One row of ``BANDS`` values and the two halves of the print for each line; no line may be empty."""
    values, starts, ends = shingles(lines)
    mixed = ((values ^ (values >> np.uint64(32))) * _PRIME >> np.uint64(32)).astype(np.uint32)
    edges = np.stack([starts, ends], axis=1).ravel()
    held = np.empty_like(mixed)
    out = np.tile(np.r_[np.arange(BANDS), 0, 0].astype(np.uint64), (len(lines), 1))
    for k, (factor, shift) in enumerate(zip(_FACTOR, _SHIFT, strict=True)):
        np.multiply(mixed, factor, out=held)
        np.add(held, shift, out=held)
        band = out[:, k // PER_BAND]
        least = np.minimum.reduceat(held, edges)[::2]
        half = out[:, BANDS + k // 64]
        half += half + (least * np.uint32(0x9E3779B1) >> np.uint32(31))
        band += least
        band *= _PRIME
        band ^= band >> np.uint64(29)
    return out


def signatures(lines: list[bytes]) -> np.ndarray:
    """Band values and print of each line, worked out in pieces of bounded size."""
    parts, start, total = [np.empty((0, BANDS + len(PRINT)), dtype=np.uint64)], 0, 0
    for i, line in enumerate(lines):
        if i > start and total + len(line) > _TOGETHER:
            parts.append(_bands(lines[start:i]))
            start, total = i, 0
        total += len(line)
    if lines:
        parts.append(_bands(lines[start:]))
    return np.concatenate(parts)


def index_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc``, ``pos``, ``id``, print and bands of every line that is not blank.

    ``id`` is the MD5 of the line.  Each column of ``BAND_COLUMNS`` has 32 bits of two bands.  Of equal lines in
    a batch only the first has bands and a print.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            places = [(row, pos, line) for row, whole in enumerate(batch.column(1).to_pylist()) if whole
                      for pos, line in enumerate(whole.split(b"\n")) if line and not line.isspace()]
            rows, positions, lines = map(list, zip(*places, strict=True)) if places else ([], [], [])
            ids = [md5(line, usedforsecurity=False).digest() for line in lines]
            first: dict[bytes, int] = {}
            for i, name in enumerate(ids):
                first.setdefault(name, i)
            found = signatures([lines[i] for i in first.values()])
            halves = (found[:, :BANDS] >> np.uint64(32)).astype("<u4").view("<i8")
            own = np.concatenate([found[:, BANDS:].view(np.int64), halves], axis=1)
            at = np.full(len(ids), -1)
            at[list(first.values())] = np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(positions, pa.int32()), pa.array(ids, pa.binary()),
                 *(pa.array(np.append(column, 0)[at], mask=at < 0) for column in own.T)],
                names=["doc", "pos", "id", *PRINT, *BAND_COLUMNS])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema[0].dataType.simpleString()}, pos int, id binary, "
                           + ", ".join(f"{c} bigint" for c in (*PRINT, *BAND_COLUMNS)))


def _runs(values: np.ndarray) -> np.ndarray:
    """For each item of a sorted array, how many are equal to it."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    sizes = np.diff(np.r_[starts, len(values)])
    return np.repeat(sizes, sizes)


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Rows of ``_MEMBER`` by bucket and id, each once."""
    rows = rows[np.lexsort((rows["low"], rows["high"], rows["bucket"]))]
    names = rows[["bucket", "high", "low"]]
    return rows[np.r_[True, names[1:] != names[:-1]][:len(rows)]]


def _binary(high: np.ndarray, low: np.ndarray) -> pa.Array:
    """Ids of 16 bytes from their halves."""
    data = np.stack([high, low], axis=1).astype(">u8")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(data), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def close_prints(rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left to compare in a bucket (``rows`` of ``_MEMBER``): pairs, as two arrays of places, and members.

    Lines with fewer than ``LISTED`` close prints in the bucket are listed with each of these.  The others are its
    members: each pair of close prints is either listed or among them.
    """
    step = max(1, (1 << 20) // len(rows))  # lines compared with all others at a time, to stay small
    many, left, right = np.zeros(len(rows), dtype=bool), [np.empty(0, int)], [np.empty(0, int)]
    for start in range(0, len(rows), step):
        some = slice(start, start + step)
        close = sum(np.bitwise_count(rows[name][some, None] ^ rows[name]) for name in PRINT) <= bits_apart(percent)
        many[some] = np.count_nonzero(close, axis=1) > LISTED  # each is close to itself
        close[many[some]] = False
        a, b = np.nonzero(close)
        left.append(a + start)
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    once = (a < b) | many[b]
    return np.minimum(a, b)[once], np.maximum(a, b)[once], np.flatnonzero(many)


def candidates(lines: DataFrame, columns: tuple[str, ...], parts: int, percent: int) -> DataFrame:
    """What lines have in common in the bands of ``columns``.

    In buckets of at most ``LISTED`` lines: pairs ``id`` < ``other`` with close prints.  Of larger ones: their members,
    with ``bucket`` and print.  Most large buckets hold different lines that share common words, so members with few
    close prints there are listed in pairs as well (``close_prints``).  Buckets are dealt to ``parts`` groups by their value; a task sends all that it has
    for a group as one row.  A bucket that is large within a task already is only marked there, and its members are
    spread over all groups, so that no group grows with a bucket.
    """
    bits = (BANDS - 1).bit_length()
    edges = np.array([(k << 32 + bits) // parts for k in range(parts + 1)], dtype=np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _gathered(batches):
            ids = np.frombuffer(b"".join(some.column("id").to_pylist()), ">u8").reshape(-1, 2)
            rows = np.empty((len(ids), 2 * len(columns)), dtype=_MEMBER)
            rows["high"], rows["low"] = ids[:, :1], ids[:, 1:]
            for name in PRINT:
                rows[name] = some.column(name).to_numpy()[:, None]
            for k, name in enumerate(columns):
                first = 2 * BAND_COLUMNS.index(name)
                values = some.column(name).to_numpy().astype("<i8").view("<u4").reshape(-1, 2).astype(np.uint64)
                rows["bucket"][:, 2 * k:2 * k + 2] = values << np.uint64(bits) | np.arange(first, first + 2, dtype=np.uint64)
            rows = rows.ravel()
            rows = rows[np.argsort(rows["bucket"])]
            often = _runs(rows["bucket"]) > LISTED
            members = _distinct(rows[often])
            large = _runs(members["bucket"]) > LISTED
            rows = np.concatenate([rows[~often], members[~large]])
            rows, members = rows[np.argsort(rows["bucket"], kind="stable")], members[large]
            marks = np.unique(members["bucket"])
            at, marked = np.searchsorted(rows["bucket"], edges), np.searchsorted(marks, edges)
            spread = np.linspace(0, len(members), parts + 1).astype(int)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)),
                 *(pa.array([x[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary())
                   for x, cuts in ((rows, at), (marks, marked), (members, spread)))], names=["part", "few", "marks", "many"])

    def meet(dealt: pa.Table) -> pa.Table:
        rows, marks, many = (np.frombuffer(b"".join(dealt.column(name).to_pylist()), kind)
                             for name, kind in (("few", _MEMBER), ("marks", np.uint64), ("many", _MEMBER)))
        rows = rows[np.argsort(rows["bucket"])]
        rows = _distinct(rows[(_runs(rows["bucket"]) > 1) | np.isin(rows["bucket"], marks)])
        sizes, spread = _runs(rows["bucket"]), np.isin(rows["bucket"], marks)
        large = (sizes > LISTED) | spread
        whole = large & ~spread & (sizes <= SORTED_OUT)
        left, right, kept = [np.empty(0, int)], [np.empty(0, int)], [np.flatnonzero(large & ~whole)]
        places = np.flatnonzero(whole)
        for own in np.split(places, np.flatnonzero(np.diff(rows["bucket"][places])) + 1) if len(places) else []:
            a, b, members = close_prints(rows[own], percent)
            left.append(own[a])
            right.append(own[b])
            kept.append(own[members])
        many = np.concatenate([many, rows[np.concatenate(kept)]])
        at = np.flatnonzero(~large)
        for step in range(1, LISTED):
            at = at[at + step < len(rows)]
            at = at[rows["bucket"][at] == rows["bucket"][at + step]]
            apart = sum(np.bitwise_count(rows[name][at] ^ rows[name][at + step]).astype(int) for name in PRINT)
            near = at[apart <= bits_apart(percent)]
            left.append(near)
            right.append(near + step)
        a, b = rows[np.concatenate(left)], rows[np.concatenate(right)]
        none = pa.nulls(len(a), pa.int64())
        pairs = pa.table([none, _binary(a["high"], a["low"]), _binary(b["high"], b["low"]), none, none], names=_FOUND)
        members = pa.table([pa.array(many["bucket"].astype(np.int64)), _binary(many["high"], many["low"]),
                            pa.nulls(len(many), pa.binary()), *(pa.array(many[c].view(np.int64)) for c in PRINT)], names=_FOUND)
        return pa.concat_tables([pairs, members])

    with_bands = lines.where(F.col(columns[0]).isNotNull()).select("id", *PRINT, *columns)
    return (with_bands.mapInArrow(deal, "part int, few binary, marks binary, many binary").groupBy("part")
            .applyInArrow(meet, "bucket bigint, id binary, other binary, print_a bigint, print_b bigint"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to at least ``DEALT_TOGETHER`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= DEALT_TOGETHER:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _line_set(line: bytes) -> np.ndarray:
    values, _, ends = shingles([line])
    own = np.sort(values[:ends[0]])
    return own[np.concatenate([[True], own[1:] != own[:-1]])]


def bits_apart(percent: int) -> int:
    """Most bits in which the prints of similar lines differ: six standard deviations above the mean at the threshold."""
    count, chance = BANDS * PER_BAND, (1 - percent / 100) / 2
    return math.ceil(count * chance + 6 * math.sqrt(count * chance * (1 - chance)))


def links_between_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar lines that share a bucket but not a group.

    ``members`` has what ``groups`` hands on and the print, ``texts`` each ``id`` and ``line``.  Lines outside the bucket's main group meet all
    others there, in blocks of ``COMPARED``.  A task joins groups as it links them and compares no lines of joined groups,
    so fewer links leave it than it has groups.
    """
    def meet(some: pa.Table, held: pa.Table) -> pa.Table:
        (ids, roots, prints), (others, theirs, prints_held) = (
            (x.column("id").to_numpy(), x.column("root").to_numpy(), [x.column(c).to_numpy().view(np.uint64) for c in PRINT]) for x in (some, held))
        order, order_held = (np.array([int.from_bytes(i[:7]) for i in x]) for x in (ids, others))
        main = theirs == held.column("main")[0].as_py() if len(others) else None
        near = []
        for k in range(len(ids) if len(others) else 0):
            apart = np.bitwise_count(prints[0][k] ^ prints_held[0]) + np.bitwise_count(prints[1][k] ^ prints_held[1])
            at = np.flatnonzero(apart <= bits_apart(percent))
            at = at[(theirs[at] != roots[k]) & (main[at] | (order[k] <= order_held[at]))]
            if len(at):
                near.append((k, at))
        found = []
        if near:
            own = [_line_set(line) for line in some.column("line").take([k for k, _ in near]).to_pylist()]
            wanted = np.unique(np.concatenate([at for _, at in near]))
            sets = [_line_set(line) for line in held.column("line").take(wanted).to_pylist()]
            sizes = np.array([len(x) for x in sets])
            values, number = np.unique(np.concatenate(sets), return_inverse=True)
            numbers = np.split(number.astype(np.int32), np.cumsum(sizes)[:-1])
            has = np.zeros(len(values), dtype=np.int8)
            joined, group = np.unique(np.concatenate([roots, theirs]), return_inverse=True)
            joined, group, group_held = np.arange(len(joined)), group[:len(roots)], group[len(roots):]
            for (k, at), mine in zip(near, own, strict=True):
                at = at[joined[group_held[at]] != joined[group[k]]]
                if not len(at):
                    continue
                places = np.minimum(np.searchsorted(values, mine), len(values) - 1)
                places = places[values[places] == mine]
                has[places] = 1
                chosen = np.searchsorted(wanted, at)
                size = sizes[chosen]
                shared = np.add.reduceat(has[np.concatenate([numbers[i] for i in chosen])], np.cumsum(size) - size, dtype=np.int64)
                has[places] = 0
                linked = at[100 * shared >= percent * (len(mine) + size - shared)]
                reached, first = np.unique(joined[group_held[linked]], return_index=True)
                found += [(ids[k], others[i]) for i in linked[first]]
                joined[np.isin(joined, reached)] = joined[group[k]]
        return pa.table([pa.array(x, pa.binary()) for x in (zip(*found, strict=True) if found else ([], []))], names=["a", "b"])

    def side(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        placed = rows.select(*(F.col(c).alias(c) for c in ("bucket", "id", "root", "main", *PRINT)),
                             F.pmod(F.xxhash64("id"), own_blocks).alias(own),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_blocks) - 1)).alias(other))
        lines = texts.select(F.col("id").alias("id"), F.col("line").alias("line"))
        return placed.join(lines, "id").groupBy("bucket", "i", "j")  # texts last, so that they are shuffled once

    outside = F.col("root") != F.col("main")
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / COMPARED).alias("n_all"),
                                           F.ceil(F.count_if(outside) / COMPARED).alias("n_out"))
    dealt = members.join(blocks, "bucket")
    return (side(dealt.where(outside), "i", "n_out", "j", "n_all").cogroup(side(dealt, "j", "n_all", "i", "n_out"))
            .applyInArrow(meet, "a binary, b binary"))


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """Every line that stays out because its group has an earlier one: ``doc`` and ``pos``.

    Lines are similar if they share at least ``percent`` of the union of their shingles; groups hang together
    through similar lines.  Blank lines and null texts have no part in it.  Rows that repeat a key are one document.
    """
    indexed, free = saved_for_now(index_lines(docs, text, key), "lines")
    parts = indexed.where(F.col(BAND_COLUMNS[0]).isNotNull()).count() * 2 * COLUMNS_DEALT // GROUP + 1
    dealt, free_dealt = zip(*(saved_for_now(candidates(indexed, BAND_COLUMNS[k:k + COLUMNS_DEALT], parts, percent), "buckets")
                              for k in range(0, len(BAND_COLUMNS), COLUMNS_DEALT)), strict=True)
    found_together = reduce(DataFrame.union, dealt)
    pairs = saved(found_together.where("bucket is null").select(F.col("id").alias("a"), F.col("other").alias("b")).distinct(),
                  "line-pairs")
    members = saved(found_together.where("bucket is not null").drop("other").distinct(), "large-buckets")
    lines = saved(indexed.select("doc", "pos", "id"), "line-places")
    for done in (free, *free_dealt):
        done()
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).union(members.select("id")).distinct(), "wanted-lines")
    own = docs.select(F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
    texts = saved(own.select(F.unhex(F.md5("line")).alias("id"), F.col("line").cast("binary").alias("line"))
                  .join(wanted, "id").groupBy("id").agg(F.first("line").alias("line")), "line-texts")

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(map(_line_set, left), map(_line_set, right), strict=True):
            both = np.sort(np.concatenate([a, b]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        return both.where(alike("left", "right")).select("a", "b")

    def rest(split: DataFrame) -> DataFrame:
        large = split.where(F.col("n") > LISTED).join(members.select("id", *PRINT).distinct(), "id")
        return similar(remaining_pairs(split.where(F.col("n") <= LISTED))).union(links_between_groups(large, texts, percent))

    # each line meets its first partner; of the other pairs, only those are compared that could join two groups
    stars = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    found = components(similar(stars).union(groups(members.select("bucket", "id"), similar, rest).select("root", "id")))
    ends = [found.select(F.col("id").alias(c), F.col("root").alias(f"root_{c}")) for c in ("a", "b")]
    between = (pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
               .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    roots = components(similar(between.join(stars, ["a", "b"], "left_anti")).union(found.select("root", "id")))
    in_groups = roots.select("id", "root").union(roots.select("root", "root")).distinct()
    copied = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    more = copied.join(in_groups, "id", "full").select("id", F.coalesce("root", "id").alias("root"))
    places = saved(lines.select("doc", "pos", "id").join(more, "id").select("root", "doc", "pos"), "repeated")
    first = places.groupBy("root").agg(F.min(F.struct("doc", "pos")).alias("first"))
    return places.join(first, "root").where(F.struct("doc", "pos") != F.col("first")).select("doc", "pos").distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """``docs`` with ``n_dropped`` added and those lines taken out of ``text`` that repeat an earlier one."""
    gone = repeated_lines(docs, text, key, percent).groupBy("doc").agg(F.collect_list("pos").alias("gone"))
    joined = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("doc")).join(gone, "doc", "left")
    # bound, or every line kept would split the text again
    cut = bind(joined, {"lines": F.when(F.col("gone").isNotNull(), F.split(F.col("row")[text], "\n", -1))})
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    left = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return cut.select(*(F.when(F.col("gone").isNull(), F.col("row")[c]).otherwise(left).alias(c) if c == text
                        else F.col("row")[c].alias(c) for c in docs.columns),
                      F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
