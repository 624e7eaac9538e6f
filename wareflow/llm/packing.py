"""Packing of examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments (pieces of examples) and so many tokens that bear loss.
That makes packing a vector bin packing: the next piece is the one that fits and whose demands, as a vector, have
the largest dot product with the room left, each limit weighted by how much is asked of it on average.  So pieces
are preferred that use what the sequence still has plenty of.

Each task packs its own examples from a pool of bounded size; nothing is shuffled, and a task run again gives the
same sequences.  Examples beyond a limit are cut.  With ``cut``, what stays empty in a sequence is filled with the
start of another example, and the last few sequences of a task have lengths that are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wareflow.llm.batches import sliced, stretches

POOL = 4096  # pieces to choose from
SHORTEST_CUT = 16  # tokens; smaller gaps stay empty
KEPT_WORDS = 1_600_000  # some 200 bytes each
WRITTEN_AT_ONCE = 512  # sequences


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss: int = 2048


class Piece(NamedTuple):
    """Part of an example: ``ids`` (4 bytes each, little-endian) from token ``start`` on; ``loss`` by token, None: all."""

    key: Any
    start: int
    ids: bytes
    loss: np.ndarray | None
    example_tokens: int

    def demand(self) -> tuple[int, int, int]:
        """Tokens, segments and loss-bearing tokens."""
        n = len(self.ids) // 4
        return n, 1, n if self.loss is None else int(self.loss.sum())

    def split(self, room: int, loss_room: int) -> tuple[Piece, Piece]:
        """As many tokens as there is room for, and the rest."""
        if self.loss is None:
            n = min(room, loss_room)
        else:
            bearing = np.flatnonzero(self.loss)
            n = min(room, int(bearing[loss_room])) if len(bearing) > loss_room else room
        loss = (None, None) if self.loss is None else (self.loss[:n], self.loss[n:])
        return (self._replace(ids=self.ids[:4 * n], loss=loss[0]),
                self._replace(start=self.start + n, ids=self.ids[4 * n:], loss=loss[1]))


class Pool:
    """Pieces that wait for a sequence."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss], dtype=float)
        self.cut = cut
        self.pieces: list[Piece | None] = [None] * POOL
        self.demands = np.zeros((3, POOL))
        self.free = list(range(POOL))[::-1]

    def add(self, piece: Piece) -> None:
        """Let ``piece`` wait; there must be a free place."""
        at = self.free.pop()
        self.pieces[at], self.demands[:, at] = piece, piece.demand()

    def take(self, at: int) -> Piece:
        """Remove the piece at a place."""
        piece = self.pieces[at]
        self.pieces[at], self.demands[:, at] = None, 0
        self.free.append(at)
        return piece

    def sequence(self) -> list[Piece]:
        """Fill one sequence."""
        asked = self.demands.sum(axis=1)
        last = self.cut and asked[0] < self.limits[0]
        room = self.limits.copy()
        if last:  # all that waits is less than a sequence
            room[0] = 1 << (int(asked[0]).bit_length() - 1)
        weights = asked / self.limits ** 3
        chosen = []
        while room[1]:
            value = np.where((self.demands <= room[:, None]).all(axis=0), (room * weights) @ self.demands, 0)
            at = int(value.argmax())
            if value[at] <= 0:
                break
            room -= self.demands[:, at]
            chosen.append(self.take(at))
        if self.cut and room[1] and min(room[0], room[2]) >= (1 if last else SHORTEST_CUT) and len(self.free) < POOL:
            longest = self.take(int(self.demands[0].argmax()))
            head, tail = longest.split(int(room[0]), int(room[2]))
            chosen.append(head)
            self.add(tail)
        return chosen


def sequences(examples: Iterable[Piece], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Pack whole examples; each list is one sequence."""
    pool = Pool(limits, cut)
    for rest in examples:
        while rest.ids:
            piece, rest = rest.split(limits.tokens, limits.loss)
            if len(piece.ids) == 4 * limits.tokens:
                yield [piece]
                continue
            if not pool.free:
                while len(pool.free) < POOL // 2:
                    yield pool.sequence()
            pool.add(piece)
    while len(pool.free) < POOL:
        yield pool.sequence()


def _written(packed: Iterator[list[Piece]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of packed pieces; sequences are numbered within the task's own range."""
    number = TaskContext.get().partitionId() << 33
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=[
            "id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"])

    for n, sequence in enumerate(packed, 1):
        offset = 0
        for p in sequence:
            length = len(p.ids) // 4
            rows.append((p.key, p.start, length, p.ids, p.example_tokens, number, offset))
            offset += length
        number += 1
        if n % WRITTEN_AT_ONCE == 0:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


_PACKED = "start bigint, length bigint, ids binary, example_tokens bigint, sequence_id bigint, offset bigint"


class WordEncoder:
    """Ids of texts for a tokenizer that never joins what blanks separate; remembers the words it has seen."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[bytes, bytes] = {}
        capital, small = tokenizer.encode_batch(["A", "a"], add_special_tokens=False)
        self.plain = bytes.lower if capital.ids == small.ids else bytes

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; capitals that don't count and marks behind a word don't make it another one."""
        split = {}
        for word in words:
            stem = word.rstrip(b".,;:!?")
            end = word[len(stem):]
            if end and not stem.decode().isalpha():
                stem, end = word, b""
            split[word] = (self.plain(stem) if stem.isalpha() else stem), end
        parts = [p for p in dict.fromkeys(chain.from_iterable(split.values())) if p not in self.known]
        ends = [0]
        ids: list[int] = []
        for encoded in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False):
            ids += encoded.ids
            ends.append(4 * len(ids))
        data = np.array(ids, dtype="<u4").tobytes()
        self.known.update(zip(parts, (data[a:b] for a, b in pairwise(ends)), strict=True))
        self.known.update((word, self.known[stem] + self.known[end]) for word, (stem, end) in split.items())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, 4 bytes each."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        data = [text.encode() for text in texts]
        fresh: set[bytes] = set()
        for text in data:
            for part in stretches(text):
                fresh.update(part.split())
        self._learn(fresh.difference(self.known))
        for text in data:
            yield b"".join(chain.from_iterable(map(self.known.__getitem__, part.split()) for part in stretches(text)))


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder for a tokenizer's JSON; the tasks that one Python worker runs share it, and the words it knows."""
    return WordEncoder(Tokenizer.from_str(tokenizer))


def pack_texts(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(), cut: bool = True,
               text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenize texts, end each with ``end_id``, and pack them; all tokens bear loss.

    ``tokenizer_file`` is a file of the ``tokenizers`` library, read where the job starts, whose pre-tokenizer splits
    at white space and drops it.  Returns one row for each piece: ``key``, ``start`` (the first of its tokens in the
    text's), ``length``, ``ids`` (4 bytes each, little-endian), ``example_tokens``, ``sequence_id`` and ``offset``
    (its place in the sequence).  Null and empty texts have the one token ``end_id``.  Repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = word_encoder(shared.value)

        def examples() -> Iterator[Piece]:
            for batch in sliced(batches, "text", 4 << 20):
                encoded = encoder.encode([value or "" for value in batch.column(1).to_pylist()])
                for own, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                    yield Piece(own, 0, ids + end, None, len(ids) // 4 + 1)

        yield from _written(sequences(examples(), limits, cut), kind)

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.limit(0).toArrow().schema.field("id").type
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {_PACKED}").withColumnRenamed("id", key)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False, ids: str = "token_ids",
                  loss: str = "loss_mask", key: str = "id") -> DataFrame:
    """Pack tokenized examples, such as conversations of which only the answers bear loss.

    ``ids`` is an array of token ids, ``loss`` an array of booleans of the same length (null: all bear loss).  Returns
    the columns of ``pack_texts``.  Examples without tokens have no rows.  Without ``cut``, only examples beyond a
    limit are cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[Piece]:
            for batch in batches:
                for own, tokens, mask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = np.array(tokens or [], dtype="<u4").tobytes()
                    yield Piece(own, 0, data, None if mask is None else np.array(mask, dtype=bool), len(data) // 4)

        yield from _written(sequences(read(), limits, cut), kind)

    rows = examples.select(F.col(key).alias("id"), F.col(ids).alias("ids"), F.col(loss).alias("loss"))
    kind = rows.limit(0).toArrow().schema.field("id").type
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {_PACKED}").withColumnRenamed("id", key)
