"""Benchmark passages in documents, also slightly changed ones.

If a passage of *m* characters stands in a text with at most *e* edits, the two share at least
*m* + 1 - *q* - *q e* runs of *q* characters (the q-gram lemma), and these lie on neighbouring
diagonals of position in the text minus position in the passage.  Shared runs are therefore
counted in overlapping bands of diagonals; a band below the bound cannot hold the passage, and
the others are verified by an alignment that stays inside the band.

Letters of every script count in lower case, one code point for each.  Runs are known by a hash; a
false match only costs an alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced
from wareflow.session import ensure_checkpoint_dir

Q = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 2_000_000  # characters of benchmark text searched in one pass over the documents
ENTRIES = 4_000_000  # pairs of a place in a text and one in a passage that are counted at a time
_CASED = 0x20000  # no letter from here on has a case
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(_CASED)], dtype="<u4")
_LOWER[ord("\u03c2")] = ord("\u03c3")  # the sigma that ends a word has the same capital
_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lowered(text: str) -> np.ndarray:
    """The code point of each character in lower case."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if points.max(initial=0) < _CASED:
        return _LOWER[points]
    return np.where(points < _CASED, _LOWER[np.minimum(points, _CASED - 1)], points)


def as_text(points: np.ndarray) -> str:
    """The characters with these code points."""
    return points.tobytes().decode("utf-32-le", "surrogatepass")


def grams(points: np.ndarray) -> np.ndarray:
    """A hash of the run of ``Q`` (a power of two) code points at each position."""
    if len(points) < Q:
        return np.empty(0, dtype=np.uint64)
    value, width, factor = points.astype(np.uint64), 1, int(_MIX)
    while width < Q:
        longer = value[:-width] * np.uint64(factor)
        longer += value[width:]
        value, width, factor = longer, 2 * width, factor * factor % 2**64
    return value


def aligned(passage: str, text: str, budget: int) -> tuple[int, int, int] | None:
    """Least edits between ``passage`` and any part of ``text``, with that part's start and end.

    None if it takes more than ``budget``.  Compares in lower case.
    """
    a, b = lowered(passage), lowered(text)
    steps = np.arange(len(b) + 1)
    row, start = np.zeros(len(b) + 1, dtype=np.int64), steps.copy()
    for k, c in enumerate(a, 1):
        along, down = np.append(k, row[:-1] + (b != c)), row + 1
        down[0] = k
        came = np.append(start[0], start[:-1])
        came = np.where(down < along, start, came)
        best = np.minimum(along, down)
        # insertions run along the row: each cell takes the cheapest cell before it plus the way
        flat = best - steps
        low = np.minimum.accumulate(flat)
        source = np.maximum.accumulate(np.where(flat == low, steps, 0))
        row, start = low + steps, came[source]
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return (int(row[end]), int(start[end]), end) if row[end] <= budget else None


class Passages:
    """Passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], rate: float = EDIT_RATE):
        self.items = [(i, t) for i, t in items if t and t.strip()]
        coded = [lowered(t) for _, t in self.items]
        size = np.array([len(c) for c in coded], dtype=np.int64)
        # where the lemma would allow nothing to be counted, fewer edits are allowed
        self.budget = np.clip((rate * size).astype(np.int64), 0, np.maximum((size - Q) // Q, 0))
        self.least = size + 1 - Q - Q * self.budget
        self.short = [k for k, c in enumerate(coded) if len(c) < Q]
        self.lower, self.size = [as_text(c) for c in coded], size
        own = [grams(c) for c in coded]
        gram = np.concatenate([*own, np.empty(0, dtype=np.uint64)])
        item = np.repeat(np.arange(len(own)), [len(g) for g in own])
        offset = np.concatenate([*(np.arange(len(g)) for g in own), np.empty(0, dtype=np.int64)])
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.offset = gram[order], item[order], offset[order].astype(np.int64)
        self.seen = np.zeros(1 << _BITS, dtype=bool)
        self.seen[self._slot(gram)] = True
        self.band = int(self.budget.max(initial=0)) + 1

    @staticmethod
    def _slot(gram: np.ndarray) -> np.ndarray:
        return (gram * _MIX) >> np.uint64(64 - _BITS)

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item, start, end, edits) for each passage found."""
        data = lowered("\n".join(texts))
        stops = np.cumsum([len(t) + 1 for t in texts])
        begin = stops - [len(t) + 1 for t in texts]
        whole = as_text(data)
        lower = [whole[a:b - 1] for a, b in zip(begin.tolist(), stops.tolist(), strict=True)]
        found: dict[tuple[int, int, int], tuple[int, int]] = {}

        for k in self.short:
            for n, text in enumerate(lower):
                at = text.find(self.lower[k])
                while at >= 0:
                    found[n, k, at] = (at + len(self.lower[k]), 0)
                    at = text.find(self.lower[k], at + 1)

        gram = grams(data)
        at = np.flatnonzero(self.seen[self._slot(gram)])
        value = gram[at]
        low = np.searchsorted(self.gram, value)
        count = np.searchsorted(self.gram, value, side="right") - low
        at, low, count = (x[count > 0] for x in (at, low, count))
        # item and band as one number, the same for every stretch of the texts
        wide = (len(data) + int(self.size.max(initial=0))) // self.band + 2
        places: set[int] = set()
        for a, b in self._stretches(at, count):
            places.update(self._full_bands(at[a:b], low[a:b], count[a:b], wide))
        for place in sorted(places):
            k, band = divmod(place, wide)
            self._verify(k, band * self.band - int(self.size.max()), texts, lower, begin, found)
        return [(n, self.items[k][0], a, b, edits) for (n, k, a), (b, edits) in sorted(found.items())]

    def _stretches(self, at: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cut the places ``at`` so that each stretch has about ``ENTRIES`` entries.

        Neighbours overlap by what two bands can span, so each two bands lie whole in one of them.
        """
        total, span, a = np.cumsum(count), int(self.size.max(initial=0)) + 2 * self.band, 0
        while a < len(at):
            b = max(int(np.searchsorted(total, total[a] + ENTRIES)), int(np.searchsorted(at, at[a] + 2 * span)))
            yield a, b
            a = int(np.searchsorted(at, at[b] - span)) if b < len(at) else b

    def _full_bands(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, wide: int) -> list[int]:
        """Item times ``wide`` plus band, where two neighbouring bands share enough runs with the item."""
        longest = int(self.size.max())
        hit = np.repeat(np.arange(len(at)), count)
        entry = np.arange(len(hit)) + np.repeat(low - (np.cumsum(count) - count), count)
        item, diagonal = self.item[entry], at[hit] - self.offset[entry] + longest
        # bands of twice the width at every width: any neighbouring diagonals share one
        place = item * wide + diagonal // self.band
        keys, counts = np.unique(place, return_counts=True)
        after = np.zeros_like(counts)
        after[:-1] = np.where(np.diff(keys) == 1, counts[1:], 0)
        # a band also starts one before each that has hits
        alone = np.append(True, np.diff(keys) != 1)
        keys, counts = np.concatenate([keys, keys[alone] - 1]), np.concatenate([counts + after, counts[alone]])
        good = counts >= self.least[keys // wide]
        # text that repeats itself shares one run many times: count each run of the passage once
        good = np.unique(keys[good])
        run = np.concatenate([place, place - 1]) * (longest + 1) + np.tile(self.offset[entry], 2)
        run = np.unique(run[np.isin(np.concatenate([place, place - 1]), good)])
        keys, counts = np.unique(run // (longest + 1), return_counts=True)
        return keys[counts >= self.least[keys // wide]].tolist()

    def _verify(self, k: int, first: int, texts: list[str], lower: list[str], begin: np.ndarray,
                found: dict[tuple[int, int, int], tuple[int, int]]) -> None:
        """Look for item ``k`` on the diagonals from ``first`` on, in the texts they cross."""
        size, last = int(self.size[k]), first + 2 * self.band + int(self.size[k])
        n = max(int(np.searchsorted(begin, first, side="right")) - 1, 0)
        while n < len(texts) and begin[n] < last:
            a = max(first - int(begin[n]), 0)
            b = min(last - int(begin[n]), len(texts[n]))
            exact = lower[n].find(self.lower[k], a, b)
            if exact >= 0:
                found[n, k, exact] = (exact + size, 0)
            elif b - a >= size - self.budget[k]:
                if best := aligned(self.items[k][1], texts[n][a:b], int(self.budget[k])):
                    edits, start, end = best
                    if (n, k, a + start) not in found or found[n, k, a + start][1] > edits:
                        found[n, k, a + start] = (a + end, edits)
            n += 1


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    rows = benchmark.select(F.col(item).cast("bigint"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    for number, passage in rows.distinct().toLocalIterator():
        if block and chars + len(passage) > limit:
            yield block
            block, chars = [], 0
        block.append((number, passage))
        chars += len(passage)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item: str = "item_id", item_text: str = "text", rate: float = EDIT_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where passages of ``benchmark`` stand in ``docs`` with at most ``rate`` edits per character.

    Returns ``key``, ``item_id``, ``start``, ``end`` (characters) and ``edits``, one row for each place.
    Null or blank texts and items match nothing; repeated documents are searched each; of passages too
    short for a shared run only exact copies count.  The benchmark is searched in blocks of ``block_chars``
    characters, each in one pass over the documents, so what a task holds does not grow with it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text")).where("text is not null")
    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, item_id bigint, start bigint, end bigint, edits bigint"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(Passages(block, rate))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                if hits := shared.value.search(batch.column(1).to_pylist()):
                    number, *rest = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(number)), *(pa.array(x, pa.int64()) for x in rest)],
                        names=[key, "item_id", "start", "end", "edits"])

        return rows.mapInArrow(run, schema)

    out: DataFrame | None = None
    for block in _blocks(benchmark, item, item_text, block_chars):
        if out is not None:
            ensure_checkpoint_dir(spark)
            out = out.checkpoint()  # the block before this one is done with
        out = search(block) if out is None else out.unionByName(search(block))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all others stay as they are."""
    return docs.join(find_leaks(docs, benchmark, text, key).select(key).distinct(), key, "left_anti").select(docs.columns)
