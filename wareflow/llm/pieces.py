"""SentencePiece encoding and decoding with a given vocabulary.

A text is cut into the pieces whose log scores add up to the most (the Unigram
rule), found by Viterbi search over all pieces that a double-array trie finds at
each character.  A character that no piece covers falls back to its UTF-8 bytes.
A space is written as the marker U+2581 at the front of a piece, and one marker is
put before the text; decoding takes it off again, so every text comes back exactly,
also one that holds U+2581 itself (which is encoded by its bytes).

No piece has a marker behind another character, so the best path of a text is the
best paths of its words put together; each distinct word is searched once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0  # below the lowest score, per character without a piece
CACHED_WORDS = 800_000


@dataclass
class Vocabulary:
    """Pieces by id (UTF-8, space for the marker), their log scores, and the trie over them."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    by_word: bool

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - UNKNOWN_PENALTY


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie of ``keys`` as (base, check, value): the child of ``s`` by byte ``c`` is
    ``base[s] + c + 1`` if ``check`` there is ``s``; ``value`` is the key's number or -1."""
    root: dict = {}
    for key, number in keys.items():
        node = root
        for c in key:
            node = node.setdefault(c, {})
        node[-1] = number
    room = 300  # more than a node's children can span
    base, check, value = [0] * room, [-1] * room, [-1] * room
    check[0] = 0
    free = roomy = 257  # where to look first for one child, and for several; any byte can go there
    todo = [(root, 0)]
    while todo:
        node, state = todo.pop()
        value[state] = node.get(-1, -1)
        children = sorted(c for c in node if c >= 0)
        if not children:
            continue
        while free < len(check) and check[free] >= 0:
            free += 1
        roomy = max(roomy, free)
        slot = first = free if len(children) == 1 else roomy
        while True:
            at = slot - children[0] - 1
            if at + room > len(check):
                more = len(check)
                base += [0] * more
                check += [-1] * more
                value += [-1] * more
            if all(check[at + c + 1] < 0 for c in children):
                break
            slot += 1
        if len(children) > 1 and slot - first > 64:
            roomy = slot  # the gaps left behind take single children
        base[state] = at
        for c in children:
            check[at + c + 1] = state
            todo.append((node[c], at + c + 1))
    return tuple(np.array(x, dtype=np.int32) for x in (base, check, value))


def vocabulary(pieces: list[str], scores: list[float], byte_ids: list[int],
               special_ids: Iterable[int] = ()) -> Vocabulary:
    """A vocabulary from its pieces (with markers), their log scores and the ids of the 256 bytes."""
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
    raw = [p.replace(MARKER, " ").encode() for p in pieces]
    for b, i in enumerate(byte_ids):
        raw[i] = bytes([b])
    hidden = {*byte_ids, *special_ids}
    keys = {raw[i]: i for i in range(len(raw)) if i not in hidden and raw[i]}
    for i in special_ids:
        raw[i] = b""
    by_word = not any(re.search(b"[^ ] ", k) for k in keys)
    return Vocabulary(raw, np.array(scores, dtype=np.float64), np.array(byte_ids, dtype=np.int32),
                      *double_array(keys), by_word)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; the default lies in the folder TOKENIZER_DIR names.

    A Unigram model's log scores are taken as they are.  A BPE model ranks its pieces
    instead; their log probabilities then follow Zipf's law over the ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    scores = [model.get_score(i) for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    hidden = {*byte_ids, *special}
    plain = [scores[i] for i in ids if i not in hidden]
    if all(s == -k for k, s in enumerate(plain)):
        total = np.log(np.sum(1.0 / np.arange(1, len(plain) + 1)))
        scores = [0.0 if i in hidden else float(-np.log(1.0 - scores[i]) - total) for i in ids]
    return vocabulary(pieces, scores, byte_ids, special)


def _edges(v: Vocabulary, data: np.ndarray, starts: np.ndarray, limit: np.ndarray):
    """All pieces that begin at ``starts`` and end by ``limit``: (start, end, id)."""
    found, pos, end, state = [], starts, starts.copy(), np.zeros(len(starts), dtype=np.int64)
    while len(pos):
        child = v.base[state] + data[end].astype(np.int64) + 1
        ok = v.check[child] == state
        pos, state, end, limit = pos[ok], child[ok], end[ok] + 1, limit[ok]
        ids = v.value[state]
        hit = ids >= 0
        found.append((pos[hit], end[hit], ids[hit]))
        more = end < limit
        pos, state, end, limit = pos[more], state[more], end[more], limit[more]
    return (np.concatenate(x) for x in zip(*found, strict=True))


def best_paths(v: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Highest-scoring segmentations of words (UTF-8, not empty): all ids, and how many each word has."""
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    sizes = np.array([len(w) for w in words])
    stop = np.cumsum(sizes)
    begin = stop - sizes
    word_of = np.repeat(np.arange(len(words)), sizes)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    start, end, ids = _edges(v, data, chars, stop[word_of[chars]])
    next_char = np.append(chars[1:], len(data))
    width = np.zeros(len(data), dtype=np.int64)
    width[chars] = next_char - chars
    covered = np.zeros(len(data), dtype=bool)
    covered[start[end - start == width[start]]] = True
    bare = chars[~covered[chars]]
    start = np.concatenate([start, bare])
    end = np.concatenate([end, bare + width[bare]])
    ids = np.concatenate([ids, np.full(len(bare), -1, dtype=ids.dtype)])
    score = np.where(ids >= 0, v.scores[ids], v.unknown_score)

    # one step for each end position within a word, over all words at once
    word = word_of[start]
    reach = end - begin[word]
    order = np.argsort(reach * len(data) + start)  # words lie one behind the other, so this also sorts by word
    start, end, ids, score, word, reach = (x[order] for x in (start, end, ids, score, word, reach))
    best = np.full(len(data) + len(words) + 1, -np.inf)  # a word's positions, its end included
    slot = begin + np.arange(len(words))
    best[slot] = 0.0
    back = np.full(len(best), -1, dtype=np.int64)
    frm, to = start + word, end + word
    bounds = np.flatnonzero(np.diff(reach, prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        total, target = best[frm[a:b]] + score[a:b], to[a:b]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        top = np.maximum.reduceat(total, first)
        same = np.flatnonzero(total == np.repeat(top, np.diff(first, append=b - a)))
        same = same[np.diff(target[same], prepend=-1) != 0]
        best[target[same]], back[target[same]] = total[same], a + same

    at, live, steps = stop + np.arange(len(words)), np.arange(len(words)), []
    while len(live):
        edge = back[at]
        steps.append((live, edge))
        at = frm[edge]
        more = at > slot[live]
        at, live = at[more], live[more]
    owner = np.concatenate([w for w, _ in steps])
    edge = np.concatenate([e for _, e in steps])
    order = np.argsort(start[edge])
    owner, edge = owner[order], edge[order]
    if (ids[edge] < 0).any():  # a character's bytes, each as a piece
        count = np.where(ids[edge] < 0, end[edge] - start[edge], 1)
        which = np.repeat(np.arange(len(edge)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        bare = ids[edge][which] < 0
        out = np.where(bare, v.byte_ids[data[np.minimum(start[edge][which] + offset, len(data) - 1)]],
                       ids[edge][which])
        owner = owner[which]
    else:
        out = ids[edge]
    return out.astype(np.int32), np.bincount(owner, minlength=len(words))


def words_of(v: Vocabulary, text: str) -> list[str]:
    """The parts of a text that are searched on their own, each with its leading spaces."""
    if not text:
        return []
    if not v.by_word:
        return [" " + text]
    if text[0] == " " or text[-1] == " " or "  " in text:
        return re.findall(r" *[^ ]+| +", " " + text)
    return [" " + w for w in text.split(" ")]


class Encoder:
    """Encodes texts, remembering the words it has seen."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat = np.empty(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        if len(self.number) > CACHED_WORDS:
            self._forget()
        cut = [words_of(self.v, t) for t in texts]
        fresh = [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in self.number]
        if fresh:
            ids, counts = best_paths(self.v, [w.encode() for w in fresh])
            self.number.update(zip(fresh, range(len(self.number), len(self.number) + len(fresh)), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            self.flat = np.concatenate([self.flat, ids])
        n_words = np.array([len(c) for c in cut], dtype=np.int64)
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, int(n_words.sum()))
        count = self.ends[word + 1] - self.ends[word]
        stop = np.cumsum(count)
        ids = self.flat[np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.ends[word] - (stop - count), count)]
        upto = np.concatenate([[0], stop])[np.cumsum(n_words)]
        return ids, np.diff(upto, prepend=0)


def decode(v: Vocabulary, ids: Iterable[int]) -> str:
    """The text that ``ids`` stand for; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(v.pieces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(df: DataFrame, v: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``token_ids``, ``n_tokens`` and ``restored`` for each row.

    ``restored`` says whether decoding the ids gives the text again.  A null text has
    null ids and counts as 0 tokens; an empty one has no ids.  Other columns of ``df``
    play no part, repeated rows are encoded each.
    """
    shared = df.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in sliced(batches, "text", 4 << 20):
            texts = batch.column(1).to_pylist()
            ids, counts = encoder.encode([t or "" for t in texts])
            ends = np.concatenate([[0], np.cumsum(counts)])
            back = [t is None or decode(encoder.v, ids[a:b].tolist()) == t
                    for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]
            lists = pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(ids),
                mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(counts), pa.array(back)],
                names=[key, "token_ids", "n_tokens", "restored"])

    rows = df.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, token_ids array<int>, n_tokens bigint, restored boolean")


def decode_ids(df: DataFrame, v: Vocabulary, ids: str = "token_ids", key: str = "doc_id") -> DataFrame:
    """Return ``key`` and the decoded ``text`` of each row (null ids: null text)."""
    shared = df.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decode(shared.value, x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    rows = df.select(F.col(key), F.col(ids).alias("ids"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, text string")
