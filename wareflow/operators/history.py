"""Change feeds and type-2 history over a series of full snapshots.

Input: one row per (snapshot, key), e.g. the latest row per key of each
daily extract.  The snapshot times are a small list (one per run), so the
mapping from each snapshot to its predecessor is built on the driver and
broadcast; all row-level work is joins and per-key windows whose size is
bounded by the number of snapshots, never by the number of rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.instants import collect_instants


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _snapshot_index(df: DataFrame, version: str,
                    versions: list[int] | None = None) -> tuple[DataFrame, list[int]]:
    spark = df.sparkSession
    versions = collect_instants(df, version) if versions is None else sorted(versions)
    index = spark.createDataFrame(
        [(v, i, versions[i + 1] if i + 1 < len(versions) else None)
         for i, v in enumerate(versions)],
        T.StructType([T.StructField("_v", T.LongType()), T.StructField("_idx", T.IntegerType()),
                      T.StructField("_next", T.LongType())]))
    # One row per snapshot run: small by construction, so it is broadcast.
    return F.broadcast(index), versions


def change_feed(snapshots: DataFrame, key: str, version: str,
                columns: Sequence[str], versions: list[int] | None = None) -> DataFrame:
    """Keys added, removed or changed between each snapshot and the previous one.

    Returns ``version`` (the later snapshot), ``key``, ``change`` ('added',
    'removed', 'changed') and ``changed_columns`` (sorted names of the
    differing columns, NULL equal to NULL; empty for added or removed).
    ``versions`` (micros) may list the snapshot times when the caller knows
    them more cheaply than by scanning ``snapshots``.
    """
    index, versions = _snapshot_index(snapshots, version, versions)
    snaps = snapshots.withColumn("_v", F.unix_micros(F.col(version)))
    snaps = snaps.join(index, "_v")
    # Current side: each snapshot except the first, paired with itself.
    cur = snaps.where(F.col("_idx") > 0).select(
        F.col(key).alias("_key"), F.col("_v").alias("_pair"),
        *[F.col(c).alias("c_" + c) for c in columns], F.lit(True).alias("_c"))
    # Previous side: each snapshot except the last, paired with its successor.
    prev = snaps.where(F.col("_next").isNotNull()).select(
        F.col(key).alias("_key"), F.col("_next").alias("_pair"),
        *[F.col(c).alias("p_" + c) for c in columns], F.lit(True).alias("_p"))
    j = cur.join(prev, ["_key", "_pair"], "full")
    diffs = F.array_sort(F.array_compact(F.array(*[
        F.when(~_same(F.col("c_" + c), F.col("p_" + c)), F.lit(c)) for c in columns])))
    in_c, in_p = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    empty = F.array().cast("array<string>")
    change = (F.when(in_c & ~in_p, "added").when(~in_c & in_p, "removed")
              .when(F.size(diffs) > 0, "changed"))
    return (j.select(F.timestamp_micros(F.col("_pair")).alias(version),
                     F.col("_key").alias(key), change.alias("change"),
                     F.when(in_c & in_p, diffs).otherwise(empty).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def scd2_history(snapshots: DataFrame, key: str, version: str,
                 columns: Sequence[str], versions: list[int] | None = None) -> DataFrame:
    """Type-2 versions: one row per unbroken run of identical values of a key.

    A version starts when the key appears or any column differs from the
    previous snapshot (NULL equal to NULL), and ends at the first snapshot
    where it changed or the key is absent.  Returns ``key``, ``columns``,
    ``valid_from``, ``valid_to`` (NULL while current) and ``is_current``.
    """
    index, versions = _snapshot_index(snapshots, version, versions)
    last_idx = len(versions) - 1
    spark = snapshots.sparkSession
    ends = F.broadcast(spark.createDataFrame(
        [(i, versions[i]) for i in range(len(versions))],
        "_end_idx int, _end_v bigint"))
    snaps = snapshots.withColumn("_v", F.unix_micros(F.col(version))).join(index, "_v")
    w = Window.partitionBy(key).orderBy("_idx")
    changed = None
    for c in columns:
        cond = ~_same(F.col(c), F.lag(c).over(w))
        changed = cond if changed is None else changed | cond
    starts = (F.lag("_idx").over(w).isNull()
              | (F.lag("_idx").over(w) != F.col("_idx") - 1) | changed)
    marked = snaps.withColumn("_start", F.when(starts, 1).otherwise(0))
    marked = marked.withColumn("_grp", F.sum("_start").over(w))
    packed = F.struct(*[F.col(c) for c in columns])
    runs = (marked.groupBy(key, "_grp")
            .agg(F.min("_idx").alias("_from_idx"), F.max("_idx").alias("_to_idx"),
                 F.min_by(packed, F.col("_idx")).alias("_vals")))
    runs = runs.withColumn("_end_idx", F.when(F.col("_to_idx") < last_idx, F.col("_to_idx") + 1))
    runs = runs.join(ends, "_end_idx", "left")
    starts_v = index.select(F.col("_idx").alias("_from_idx"), F.col("_v").alias("_from_v"))
    runs = runs.join(starts_v, "_from_idx")
    return runs.select(
        F.col(key), *[F.col("_vals")[c].alias(c) for c in columns],
        F.timestamp_micros(F.col("_from_v")).alias("valid_from"),
        F.timestamp_micros(F.col("_end_v")).alias("valid_to"),
        F.col("_end_v").isNull().alias("is_current"))
