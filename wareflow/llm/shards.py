"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered by their key.  A Feistel network over the smallest even number of bits
that holds all numbers permutes them; a result beyond the last row goes through the network
again until it falls inside (cycle walking), which keeps the permutation one-to-one.  The
shard is the new number modulo the shard count and the slot is the quotient, so anyone who
knows the seed and the row count can tell where row *i* lies without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.operators.ids import assign_ids_counted

ROUNDS = 6


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64 bits of each number (the finalizer of splitmix64)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The permutation of 0 .. ``n`` - 1 that ``seed`` picks, applied to ``numbers``."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, seed * ROUNDS + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shuffled(number: Column, n: int, seed: int = 0) -> Column:
    """New place of each row ``number`` (from 0) among ``n`` rows."""
    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    return place(number)


def assign_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to each row of ``df``.

    Rows are numbered by ``order_by``, nulls first; pass columns that tell rows apart, since rows
    equal in them may change places from run to run.  Shards differ by one row at most; with fewer
    rows than shards, some stay empty.  Columns of ``df`` that are not needed should be left out.
    """
    numbered, n = assign_ids_counted(df, order_by, -1, "_number")
    placed = numbered.withColumn("_place", shuffled(F.col("_number"), n, seed))
    return placed.select(*df.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                         F.expr(f"_place div {shards}").alias("slot"))
