"""Language identification by cross-parsing.

Each language is known by a sample of labelled text, held as a suffix automaton: the
smallest automaton that reads every substring of the sample.  A text is cut into
phrases, each the longest stretch that occurs in the sample; text in the sample's
language needs few and long ones.  The language with the fewest phrases per letter,
weighted by the length of its sample, wins (Ziv and Merhav's cross-entropy).

Case, digits and punctuation do not count.  Texts are parsed whole, in blocks that are
read side by side; a phrase ends where its block ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced
from wareflow.llm.leaks import lowered

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 16
CHARS_PER_ROW = 2000
LETTERS = 46  # most frequent ones of all samples; codes: 0 gap, then these, 16 digits that spell the others, last the padding
CODES = LETTERS + 18
BLOCK = 256
CLEAR_SCORE, CLEAR_LETTERS = 0.3, 100  # from here on the language found outweighs a label


def training_sample(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    rows: int = ROWS_PER_LANGUAGE, chars: int = CHARS_PER_ROW) -> tuple[tuple[str, str], ...]:
    """At most ``rows`` different texts of each language as one string, chosen by their hashes.

    Texts of up to ``chars`` characters come first; a longer one, taken only where those run
    out, counts with its first ``chars``.  So the sample, and with it the model, has a fixed
    size per language.  Rows without a language or a letter are left out.
    """
    own = ["lang", "long", "pick"]
    named = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("whole"))
             .where(F.col("lang").isNotNull() & F.col("whole").rlike(r"\p{L}"))
             .select("lang", (F.length("whole") > chars).alias("long"), F.xxhash64("whole").alias("pick"), "whole"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("long", "pick"))
    chosen = named.select(own).distinct().withColumn("rank", rank).where(F.col("rank") <= rows)
    # a few rows for each language, so the texts stay where they lie
    picked = named.join(F.broadcast(chosen), own).groupBy("lang", "rank").agg(F.min(F.substring("whole", 1, chars)).alias("text"))
    found: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return tuple((name, "\n".join(texts)) for name, texts in found.items())


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """Next state by state and code over ``codes``, -1 where no substring goes on; state 0 is the start."""
    size = 2 * len(codes) + 2
    step = np.full((size, CODES), -1, dtype=np.int32)
    link, length = [-1] * size, [0] * size
    last, used = 0, 1
    for c in codes:
        new, used = used, used + 1
        length[new] = length[last] + 1
        p = last
        while p >= 0 and step[p, c] < 0:
            step[p, c] = new
            p = link[p]
        if p < 0:
            link[new] = 0
        else:
            q = int(step[p, c])
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy, used = used, used + 1
                step[copy] = step[q]
                length[copy], link[copy] = length[p] + 1, link[q]
                while p >= 0 and step[p, c] == q:
                    step[p, c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step[:used]


class Model:
    """The languages' automata, ready to parse many blocks at once."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in sample]
        texts = [text for _, text in sample]
        letters, counts = np.unique(lowered("".join(texts)), return_counts=True)
        own = np.array([chr(c).isalpha() for c in letters.tolist()], dtype=bool)
        letters = letters[own][np.argsort(-counts[own], kind="stable")]
        # a letter's number; those of no sample share the one after the last
        self.numbers = np.array([chr(c).isalpha() for c in range(0x110000)], dtype=np.int32) * (max(len(letters), LETTERS) + 1)
        self.numbers[letters] = np.arange(1, len(letters) + 1)
        self.digits = np.arange(0, max(int(self.numbers.max()).bit_length(), 1), 4)[::-1]
        self.tables, self.weights = [], []
        for text in texts:
            own = self.encode(text)
            # one more state follows a letter that the sample lacks: from there, every letter starts a phrase
            step = np.vstack([suffix_automaton(own.tolist()), np.full(CODES, -1, dtype=np.int32)])
            fresh = np.where(step[0] < 0, len(step) - 1, step[0])
            # an entry holds the next state's row and whether a phrase ended before this letter
            ended = step < 0
            ended[0] = False  # where a block starts
            table = (np.where(step < 0, fresh, step).astype(np.int32) * CODES << 1) | ended
            table[:, CODES - 1] = 0
            self.tables.append(table.ravel().astype(np.int32))
            self.weights.append(np.log2(max(len(own), 2)))

    def encode(self, text: str) -> np.ndarray:
        """Codes of the letters, with one gap for each run of other characters."""
        numbers = self.numbers[lowered(text)]
        keep = numbers > 0
        keep[1:] |= numbers[:-1] > 0
        numbers = numbers[keep]
        rare = numbers > LETTERS
        if not rare.any():
            return numbers.astype(np.uint8)
        sizes = np.where(rare, len(self.digits), 1)
        codes = np.repeat(numbers, sizes)
        codes[np.repeat(rare, sizes)] = (LETTERS + 1 + (numbers[rare][:, None] >> self.digits & 15)).ravel()
        return codes.astype(np.uint8)

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits per character that each text (row) needs in each language (column)."""
        codes = [self.encode(t) for t in texts]
        sizes = np.array([len(c) for c in codes])
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        padded = np.full(int(blocks.sum()) * BLOCK, CODES - 1, dtype=np.uint8)
        for at, own in zip(first * BLOCK, codes, strict=True):
            padded[at:at + len(own)] = own
        columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        out = np.empty((len(texts), len(self.tables)))
        for k, (table, weight) in enumerate(zip(self.tables, self.weights, strict=True)):
            state = np.zeros(columns.shape[1], dtype=np.int64)
            phrases = np.ones(columns.shape[1], dtype=np.int64)
            for letters in columns:
                state += letters
                entry = table[state]
                phrases += entry & 1
                np.right_shift(entry, 1, out=state, casting="unsafe")
            total = np.concatenate([[0], np.cumsum(phrases)])
            out[:, k] = (total[first + blocks] - total[first]) * weight / np.maximum(sizes, 1)
        return out


@lru_cache(maxsize=2)
def model(sample: tuple[tuple[str, str], ...]) -> Model:
    """The model of a sample; a Python worker builds it once."""
    return Model(sample)


def identify(df: DataFrame, sample: tuple[tuple[str, str], ...], text: str = "text",
             key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score`` for each row of ``df``.

    ``lang_pred`` is one of the sample's languages (of equal ones the first by name), or ``und``
    for a text that is null or has no letter, or if there is no sample.  ``score`` (0 to 1) is
    the share of bits saved against the second-best language; ``und`` has 0, a sole language 1.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(sorted(sample)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            known = model(shared.value)
            texts = batch.column(1).to_pylist()
            sure = np.array([t is not None for t in texts]) & (len(known.names) > 0)
            names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            if sure.any():
                costs = known.costs([t for t in texts if t is not None])
                best = costs.argmin(axis=1)
                names[sure] = np.array(known.names, dtype=object)[best]
                if costs.shape[1] > 1:
                    two = np.partition(costs, 1, axis=1)
                    scores[sure] = 1 - np.divide(two[:, 0], two[:, 1], out=np.ones(len(two)), where=two[:, 1] > 0)
                else:
                    scores[sure] = 1.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                names=[key, "lang_pred", "score"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text")
    rows = df.select(F.col(key), lettered)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` without those that have no letter, in their own columns, with the language they are in.

    The languages are learned from the labelled rows of ``docs``.  A row without a label gets the language
    found, and so does one whose text of ``CLEAR_LETTERS`` letters or more clearly contradicts its label;
    the few rows that a language is learned from keep theirs, as they match themselves.
    Where no row has a label, all stay without one.  Repeated keys stay repeated.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text")).where(F.col("_text").rlike(r"\p{L}"))
    shown = identify(rows, training_sample(docs, text, lang), text="_text", key="_row")
    label, found = F.col("_row")[lang], F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    letters = F.length(F.regexp_replace(F.col("_row")[text], r"\P{L}+", ""))
    wrong = (label != found) & (F.col("score") >= CLEAR_SCORE) & (letters >= CLEAR_LETTERS)
    return shown.select(*(F.when(label.isNull() | wrong, found).otherwise(label).alias(c) if c == lang
                          else F.col("_row")[c].alias(c) for c in docs.columns))
