"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles.  Each of 128 registers holds, on an exponential scale, the
smallest of the values that one hash function gives the shingles.  The sketch of a union is the
maximum of both sketches, register by register, and two sets agree in a register about as often
as they share shingles.  Four registers make a band; documents that agree in one of 32 bands are
candidates, which two sets with a similarity of 0.8 miss once in twenty million times.

For a pair of candidates the similarity most likely to give the registers seen is worked out
(Ertl's joint estimate); pairs far below the threshold go, and the others are confirmed on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced
from wareflow.llm.linking import components, groups, remaining_pairs, saved

REGISTERS, PER_BAND = 128, 4
BASE, RATE, TOP = 1.001, 20.0, 65_535
WORDS, PERCENT = 5, 80
_RANDOM = np.random.Generator(np.random.PCG64(20_021)).integers(0, 2**63, (2, REGISTERS), dtype=np.uint64)
_FACTOR, _SHIFT = _RANDOM[0] << np.uint64(1) | np.uint64(1), _RANDOM[1]
_PRIME = np.uint64(0x9E3779B185EBCA87)
KEPT_WORDS = 800_000


class WordHashes(dict):
    """64-bit hash by word, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words where there are fewer.

    Words are what blanks and control characters 9 to 13 leave, with A-Z in lower case.
    """
    own = text.encode().lower().split()
    if not own:
        return np.empty(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    size = min(words, len(own))
    out = np.full(len(own) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ values[k:len(own) - size + 1 + k]) * _PRIME
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes (all 0 for the empty set)."""
    if not len(shingles):
        return np.zeros(REGISTERS, dtype=np.uint16)
    low = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for a in range(0, len(shingles), 512):
        np.minimum(low, (shingles[a:a + 512, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    least = -np.log1p(-np.minimum((low.astype(np.float64) + 1) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


_GRID = np.linspace(0, 1, 101)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of the sets in each row, given their sketches and sizes."""
    above, below = (a > b).sum(axis=1, keepdims=True), (a < b).sum(axis=1, keepdims=True)
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = _GRID * np.minimum(u / v, v / u)

    def ahead(x: np.ndarray) -> np.ndarray:
        """Chance that a register is larger, if one set has this share of its own."""
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    more, less = ahead(u - v * j), ahead(v - u * j)
    same = np.maximum(1 - more - less, 1e-12)
    fit = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(same)
    return np.take_along_axis(j, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketch(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` of each row; null text: empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches, "text"):
            sets = [shingle_set(t or "", hashes, words) for t in batch.column(1).to_pylist()]
            bands = np.concatenate([registers(s) for s in sets]).view(np.int64)
            per = REGISTERS // PER_BAND
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, per, dtype=np.int32)), pa.array(bands))],
                names=["id", "n_shingles", "set_key", "bands"])

    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_shingles bigint, "
                                "set_key binary, bands array<bigint>")


def _sets(df: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` (the set's hashes, 8 bytes each) of rows with ``id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches, "text"):
            sets = [shingle_set(t or "", hashes, words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return df.select("id", "text").mapInArrow(run, f"id {df.schema['id'].dataType.simpleString()}, shingles binary")


SHINGLES_HELD = 1_000_000  # of one side of a comparison
LISTED = 64  # items in a bucket whose pairs are listed


def compare_all(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share buckets, on full sets.

    Buckets that overlap are taken together as a field.  Documents outside the field's largest group meet
    all documents of the field, in blocks of bounded size; only the links found leave a task, one for each
    document and group at most.
    """
    stars = split.join(split.groupBy("bucket").agg(F.min("id").alias("hub")), "bucket")
    fields = components(stars.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    docs = saved(split.select("id", "root").distinct().join(fields.toDF("id", "field"), "id", "left")
                 .withColumn("field", F.coalesce("field", "id"))
                 .join(sets.select("id", (F.length("shingles") / 8).cast("bigint").alias("size")), "id"), "fields")
    largest = (docs.groupBy("field", "root").agg(F.count("*").alias("n"))
               .groupBy("field").agg(F.max(F.struct("n", "root")).alias("top")).select("field", F.col("top.root").alias("main")))
    docs = docs.join(largest, "field")
    outside = F.col("root") != F.col("main")
    blocks = docs.groupBy("field").agg(
        F.ceil(F.sum("size") / SHINGLES_HELD).alias("n_all"),
        F.ceil(F.sum(F.when(outside, F.col("size"))) / SHINGLES_HELD).alias("n_out")).where("n_out is not null")
    dealt = docs.join(blocks, "field").join(sets.select("id", "shingles"), "id")

    def side(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(c) for c in ("field", "id", "root", "shingles")),
                           F.pmod(F.xxhash64("id"), own_blocks).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_blocks) - 1)).alias(other))

    left, right = side(dealt.where(outside), "i", "n_out", "j", "n_all"), side(dealt, "j", "n_all", "i", "n_out")

    def compare(some: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(held):
            sizes = held["shingles"].str.len().to_numpy() // 8
            values, number = np.unique(np.frombuffer(b"".join(held["shingles"]), np.uint64), return_inverse=True)
            starts, ids, groups_held = np.cumsum(sizes) - sizes, held["id"].to_numpy(), held["root"].to_numpy()
            for key, root, shingles in zip(some["id"], some["root"], some["shingles"], strict=True):
                own_set = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(values, own_set), len(values) - 1)
                has = np.zeros(len(values), dtype=np.int8)
                has[at[values[at] == own_set]] = 1
                shared = np.add.reduceat(has[number], starts, dtype=np.int64)
                near = (100 * shared >= percent * (len(own_set) + sizes - shared)) & (groups_held != root)
                first = np.unique(groups_held[near], return_index=True)[1]
                found += [(key, other) for other in ids[near][first]]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    return left.groupBy("field", "i", "j").cogroup(right.groupBy("field", "i", "j")).applyInPandas(compare, f"a {kind}, b {kind}")


def find_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or through others.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the group) and ``kept``
    (whether that is the row's own key).  Texts that are null or without words are linked with nothing.
    Rows with equal keys count as one document with several texts; keys must not be null.
    """
    sketches = saved(sketch(df, text, key, words), "sketches")
    # one document stands for all with the same set
    firsts = saved(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first")), "distinct-sets")
    shown = sketches.join(firsts, "set_key").where("id = first")
    bands = shown.select("id", F.posexplode("bands").alias("band", "value"))
    full = bands.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(bands.join(full, ["band", "value"]).select(F.struct("band", "value").alias("bucket"), "id"), "buckets")
    wanted = members.select("id").distinct()
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, "id")
    sets = saved(_sets(texts, words).join(shown.select("id", "bands"), "id"), "shingle-sets")
    margin = 6 * np.sqrt(0.25 / REGISTERS)  # of the estimate's standard error

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series, bands_a: pd.Series, bands_b: pd.Series) -> pd.Series:
        left, right = ([np.frombuffer(x, np.uint64) for x in side] for side in (a, b))
        sizes = [np.array([len(x) for x in side]) for side in (left, right)]
        sketches = [np.stack(side.to_list()).astype(np.int64).view(np.uint16) for side in (bands_a, bands_b)]
        out = estimate(*sketches, *sizes) >= percent / 100 - margin
        for i in np.flatnonzero(out):
            shared = len(np.intersect1d(left[i], right[i], assume_unique=True))
            out[i] = 100 * shared >= percent * (len(left[i]) + len(right[i]) - shared)
        return pd.Series(out)

    def similar(pairs: DataFrame) -> DataFrame:
        left = sets.toDF("a", "left", "left_bands")
        right = sets.toDF("b", "right", "right_bands")
        return (pairs.join(left, "a").join(right, "b")
                .where(alike("left", "right", "left_bands", "right_bands")).select("a", "b"))

    def rest(split: DataFrame) -> DataFrame:
        few = similar(remaining_pairs(split.where(F.col("n") <= LISTED)))
        return few.union(compare_all(split.where(F.col("n") > LISTED), sets, percent))

    roots = groups(members, similar, rest).select(F.col("id").alias("first"), "root")
    named = firsts.join(roots, "first", "left").select("set_key", F.coalesce("root", "first").alias("root"))
    return sketches.join(named, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("root", "id") == F.col("id")).alias("kept"))


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest key."""
    gone = find_duplicates(docs, text, key).where(~F.col("kept")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)
