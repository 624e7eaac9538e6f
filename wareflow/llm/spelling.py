"""Groups of spelling variants: words one letter apart, led by the form in common use.

The words are held as acceptors, the smallest automata that read exactly them.  An acceptor, a transducer that
makes one edit, and the acceptor again are composed: what the composition reads are the pairs of words one edit
apart.  Words meet by what they share on both sides of the edit: one edit leaves at least the first or the last
half of a word as it is, so each word goes to the group of its first half and to that of its last half, where only the
letters between are read.  All words of a group thus enter the acceptor in the same state.  Groups that are still
large are halved again, and in the end hold only words that differ in a single place.  Each pair turns up in
one group only, the one that covers the first place where the words differ.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced, stretches
from wareflow.llm.linking import saved

LEAST_LETTERS, LEAST_OCCURRENCES = 7, 2
COMMONER = 10  # times as frequent as its variant is what counts as the form in use
COUNTED_AT_ONCE = 500_000  # distinct words in a task's memory
LONGEST_READ = 64  # letters of a word that an acceptor reads
GROUP_ROWS = 50_000

# Latin letters up to U+00FF, one byte each in Latin-1: A-Z become a-z, all else but the letters blanks.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def latin_words(text: str) -> Iterator[list[bytes]]:
    """The runs of Latin letters of ``text``, A-Z in lower case, as Latin-1 in lists of bounded size."""
    for part in stretches(text.encode("latin-1", "replace").translate(_LETTER_BYTES)):
        yield part.split()


def count_words(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words of ``letters`` letters or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in sliced(batches, "text"):
            for value in batch.column(0).to_pylist():
                for words in latin_words(value or ""):
                    counts.update(w for w in words if len(w) >= letters)
            if len(counts) > COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
        yield rows()

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


# -- groups of words that one edit may join ---------------------------------------------------------------
def _halved(rows: DataFrame) -> DataFrame:
    """Each row once for an edit in the later half of the letters in doubt, once for one in the earlier half."""
    half, rest = F.expr("open div 2"), F.expr("open - open div 2")

    def part(side: str, shared: str, open_: F.Column, middle: F.Column, ends: F.Column) -> F.Column:
        grown = F.concat("shared", F.lit(side), shared)
        return F.struct(F.when(F.length(grown) > 64, F.concat(F.lit("#"), F.md5(grown))).otherwise(grown).alias("shared"),
                        open_.alias("open"), middle.alias("middle"), ends.alias("ends"))

    kept_end = F.length("middle") - rest
    late = part(">", F.left("middle", half), rest, F.substr("middle", half + 1), F.col("ends"))
    early = part("<", F.right("middle", rest), half, F.left("middle", kept_end), F.lit(False))
    return rows.select("id", "shorter", F.inline(F.array(late, early)))


def shared_parts(words: DataFrame) -> DataFrame:
    """Groups in which words one edit apart meet, from ``id`` and ``word``.

    ``shared`` names a group: all its words have the same letters around ``middle``, and ``open`` is the length of
    ``middle`` in the shorter of the two words sought (``shorter`` letters in all).  ``ends`` says whether
    ``middle`` reaches the end of the word.
    """
    size = F.length("word")
    longest = words.agg(F.max(size)).first()[0] or 0
    lengths = words.select("id", F.col("word").alias("middle"), F.explode(F.array(size, size - 1)).alias("shorter"))
    rows = _halved(lengths.select("id", "shorter", F.lit("").alias("shared"), F.col("shorter").alias("open"), "middle",
                                  F.lit(True).alias("ends")))
    for _ in range(math.ceil(math.log2(max(longest / LONGEST_READ, 2))) - 1):
        rows = _halved(rows.where(F.col("open") > LONGEST_READ)).union(rows.where(F.col("open") <= LONGEST_READ))
    done = None
    while True:
        rows = saved(rows, "shared-parts")
        large = (rows.where("open > 1").groupBy("shorter", "shared").agg(F.count("*").alias("n"))
                 .where(F.col("n") > GROUP_ROWS).drop("n"))
        if large.isEmpty():
            return rows if done is None else done.union(rows)
        small = rows.join(large, ["shorter", "shared"], "left_anti").select(rows.columns)
        done = small if done is None else done.union(small)
        rows = _halved(rows.join(large, ["shorter", "shared"]))


# -- composition -------------------------------------------------------------------------------------------
class Acceptors:
    """States of minimal acyclic automata: equal ones exist once, so a state stands for what can be read from it."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.rests: dict[tuple[int, int], list[str]] = {}
        self.final = self.state({})

    def state(self, arcs: dict[str, int]) -> int:
        """The state with these arcs."""
        key = tuple(arcs.items())
        number = self.numbers.setdefault(key, len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
        return number

    def accept(self, words: list[str], depth: int = 0) -> int:
        """First state of the automaton that reads ``words``: distinct, sorted and of one length."""
        if not words or len(words[0]) == depth:
            return self.final
        return self.state({letter: self.accept(list(some), depth + 1)
                           for letter, some in groupby(words, lambda w: w[depth])})

    def common(self, a: int, b: int) -> list[str]:
        """What can be read from both states."""
        key = (a, b) if a < b else (b, a)
        if key not in self.rests:
            if a == b == self.final:
                self.rests[key] = [""]
            else:
                ahead = self.arcs[b]
                self.rests[key] = [letter + rest for letter, state in self.arcs[a].items() if letter in ahead
                                   for rest in self.common(state, ahead[letter])]
        return self.rests[key]

    def replaced(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs read from ``state`` that differ in one letter."""
        arcs = list(self.arcs[state].items())
        for i, (x, after_x) in enumerate(arcs):
            for y, after_y in arcs[i + 1:]:
                yield from ((x + rest, y + rest) for rest in self.common(after_x, after_y))
            yield from ((x + a, x + b) for a, b in self.replaced(after_x))

    def inserted(self, short: int, long: int, ends: bool) -> Iterator[tuple[str, str]]:
        """Pairs read from ``short`` and from ``long``, which has one letter more.

        The letter counts where the words first differ; behind the last letter only if the words end there.
        """
        ahead = self.arcs[short]
        for y, after_y in self.arcs[long].items():
            yield from ((rest, y + rest) for rest in self.common(short, after_y) if (rest[0] != y if rest else ends))
            if y in ahead:
                yield from ((y + a, y + b) for a, b in self.inserted(ahead[y], after_y, ends))


def _pairs_in(group: list[tuple[str, int]], open_: int, ends: bool) -> Iterator[tuple[int, int]]:
    """Ids of the words of a group (``middle``, ``id``) that are one edit apart."""
    ids = dict(group)
    if len(ids) < 2:
        return
    acceptors = Acceptors()
    words = sorted(ids)
    short = acceptors.accept([w for w in words if len(w) == open_])
    found = acceptors.replaced(short)
    longer = [w for w in words if len(w) > open_]
    if longer and len(longer) < len(words):
        found = chain(found, acceptors.inserted(short, acceptors.accept(longer), ends))
    for a, b in found:
        yield ids[a], ids[b]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of ids of words that differ by one inserted, deleted or replaced letter.

    ``words`` has ``id``, a whole number, and ``word``, which must be distinct.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        found: list[tuple[int, int]] = []

        def pairs() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for (_, _, open_, ends), group in groupby(rows, lambda r: r[:4]):
            for pair in _pairs_in([r[4:] for r in group], open_, ends):
                found.append(pair)
                if len(found) == 100_000:
                    yield pairs()
                    found.clear()
        yield pairs()

    by = ["shorter", "shared"]
    groups = shared_parts(words).repartition(*by).sortWithinPartitions(*by)
    return groups.select(*by, "open", "ends", "middle", "id").mapInArrow(run, "a bigint, b bigint")


def variant_forms(counts: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """For each ``word`` with its number of occurrences ``n``: the form in common use that it is a variant of.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first by code points) if it is at
    least ``commoner`` times (2 or more) as frequent, ``form_n`` its occurrences; both are null otherwise.  ``root`` is where
    following forms ends, the word itself if it has none.  ``n_near`` counts all words one edit away.
    Words must be distinct; null and empty ones are left out.
    """
    words = saved(counts.where("word != ''").select("word", "n").sort("word")
                  .select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")  # ids rise with the words
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = near_words(words.select("id", "word")).select(F.inline(both_ways))
    sizes = words.select(F.col("id").alias("b"), F.col("n").alias("b_n"))
    best = (pairs.join(sizes, "b").groupBy(F.col("a").alias("id"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top")))
    common = -F.col("top.less") >= commoner * F.col("n")
    found = saved(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("top.b")).alias("form_id"), F.when(common, -F.col("top.less")).alias("form_n")), "forms")
    steps = found.where("form_id is not null").select(F.col("id").alias("root_id"), F.col("form_id").alias("next"))
    most, least = found.agg(F.max("n"), F.min("n")).first()
    rooted = found.withColumn("root_id", F.coalesce("form_id", "id"))
    while least and least * commoner ** 2 <= most:  # a chain of forms grows by this factor at each step
        rooted = (rooted.join(steps, "root_id", "left").withColumn("root_id", F.coalesce("next", "root_id")).drop("next"))
        least *= commoner
    names = found.select("id", "word")
    return (rooted.join(names.toDF("form_id", "form"), "form_id", "left").join(names.toDF("root_id", "root"), "root_id")
            .select("word", "form", "root", "n", "n_near", "form_n"))


def group_variants(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS,
                   occurrences: int = LEAST_OCCURRENCES, commoner: int = COMMONER) -> DataFrame:
    """``variant_forms`` of the words of all texts that have so many letters and occurrences.

    Words are runs of Latin letters (up to U+00FF), A-Z in lower case.  Null and empty texts hold none; repeated rows count each.
    """
    return variant_forms(count_words(docs, text, letters).where(F.col("n") >= occurrences), commoner)
