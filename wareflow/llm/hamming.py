"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with a table from segment value to
codes.  If two codes differ in fewer than 4 (r + 1) bits, one of their segments differs in at
most r.  So after looking up all segment values within r bits of the query's, every code at a
distance below 4 (r + 1) has been seen; r grows until the k-th best distance is below that
bound, and the answer is exact.

Codes are dealt into blocks of bounded size and the distinct queries into batches; each pair of
block and batch is one small search, whose k best results are merged.  Rows with equal codes
are interchangeable but for their ids, so only the first of them by id are searched.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16
BLOCK_ROWS = 60_000
BATCH_ROWS = 1_000
AT_ONCE = 64  # queries searched together


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit *i* tells whether element *i* is above zero.

    A null vector has no code.  Elements beyond the 64th are left out, missing and null ones are zero.
    """
    none = F.lit(0).cast("bigint")
    bits = F.transform(F.slice(vector, 1, 64), lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(none))
    return F.aggregate(bits, none, lambda a, b: a.bitwiseOR(b))


@lru_cache
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], dtype=np.int64)


class Index:
    """The segment tables of one block of codes."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.parts = [(codes >> np.uint64(WIDTH * s) & np.uint64(0xFFFF)).astype(np.int64) for s in range(SEGMENTS)]
        self.order = [np.argsort(p, kind="stable") for p in self.parts]
        self.first = [np.concatenate([[0], np.cumsum(np.bincount(p, minlength=1 << WIDTH))]) for p in self.parts]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, distance) of the ``k`` nearest codes to each query, by distance, then id."""
        out_q, out_row, out_d = (np.empty(0, dtype=np.int64) for _ in range(3))
        live = np.arange(len(queries))
        for radius in range(WIDTH + 1):
            found_q, found_row = [], []
            for s in range(SEGMENTS):
                part = (queries[live] >> np.uint64(WIDTH * s) & np.uint64(0xFFFF)).astype(np.int64)
                value = (part[:, None] ^ _masks(radius)[None, :]).ravel()
                low = self.first[s][value]
                count = self.first[s][value + 1] - low
                stop = np.cumsum(count)
                row = self.order[s][np.arange(stop[-1]) + np.repeat(low - (stop - count), count)]
                q = np.repeat(np.repeat(live, len(_masks(radius))), count)
                apart = self.codes[row] ^ queries[q]
                # keep a code only where it is met first: no segment nearer, none before as near
                near = [np.bitwise_count(apart >> np.uint64(WIDTH * t) & np.uint64(0xFFFF)) for t in range(SEGMENTS)]
                new = np.logical_and.reduce([near[t] > radius if t < s else near[t] >= radius for t in range(SEGMENTS)])
                found_q.append(q[new])
                found_row.append(row[new])
            q, row = np.concatenate(found_q), np.concatenate(found_row)
            out_q, out_row = np.concatenate([out_q, q]), np.concatenate([out_row, row])
            out_d = np.concatenate([out_d, np.bitwise_count(self.codes[row] ^ queries[q]).astype(np.int64)])
            order = np.lexsort((self.ids[out_row], out_d, out_q))
            out_q, out_row, out_d = out_q[order], out_row[order], out_d[order]
            start = np.flatnonzero(np.diff(out_q, prepend=-1))
            place = np.arange(len(out_q)) - np.repeat(start, np.diff(start, append=len(out_q)))
            out_q, out_row, out_d, place = (x[place < k] for x in (out_q, out_row, out_d, place))
            # all codes nearer than this have been met
            covered = SEGMENTS * (radius + 1)
            done = out_q[(place == k - 1) & (out_d < covered)]
            live = np.setdiff1d(live, done, assume_unique=True)
            if not len(live):
                break
        return out_q, self.ids[out_row], out_d


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query among ``rows``, both with ``id`` and ``code`` (bigint).

    Returns ``id``, ``neighbour``, ``distance`` and ``rank`` (from 1), by distance, then neighbour; a row
    is not its own neighbour.  Fewer than ``k`` come back only if there are no more rows.  Rows and
    queries with a null code are left out; repeated ids count once.
    """
    first = Window.partitionBy("code").orderBy("id")
    base = (rows.select("id", "code").where("code is not null").distinct()
            .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).drop("nth"))
    asked = queries.select("id", "code").where("code is not null").distinct()
    codes = asked.select("code").distinct()
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    batches = max(1, -(-queries.count() // BATCH_ROWS))
    # each block meets each batch
    left = base.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "code",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(batches - 1))).alias("batch"))
    right = codes.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1))).alias("block"), "code",
                         F.pmod(F.xxhash64("code"), F.lit(batches)).alias("batch"))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"code": [], "neighbour": [], "distance": []}).astype("int64")
        index = Index(held["code"].to_numpy().astype(np.uint64), held["id"].to_numpy())
        codes = wanted["code"].to_numpy()
        parts = []
        for a in range(0, len(codes), AT_ONCE):
            q, ids, distance = index.search(codes[a:a + AT_ONCE].astype(np.uint64), k + 1)
            parts.append(pd.DataFrame({"code": codes[a + q], "neighbour": ids, "distance": distance}))
        return pd.concat(parts)

    found = left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInPandas(
        search, "code bigint, neighbour bigint, distance bigint")
    order = Window.partitionBy("code").orderBy("distance", "neighbour")
    best = (found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
            .groupBy("code").agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return asked.join(best, "code").select("id", F.posexplode(others).alias("rank", "hit")).select(
        "id", "hit.neighbour", "hit.distance", (F.col("rank") + 1).alias("rank"))
