"""Lookups, key matching, latest-row selection and set-based upserts.

Parquet tables have no UPDATE or MERGE, so every operator here takes
DataFrames and returns the new state of the target.  A snapshot sync is one
full outer join on the key followed by one projection: rows whose key is in
the source take the source's values (NULLs included, never coalesced), rows
only in the target are kept, and audit columns follow the run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.instants import Instant, ts_lit
from wareflow.functions.keys import key_of, pad_key

KEY = "_k"


def latest_per_key(df: DataFrame, keys: Mapping[str, Column], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` values.

    Written as ``max(struct(order..., rest...))`` per key rather than a
    ranked window: the aggregate combines map-side, so a key that holds a
    large share of the rows is reduced in every partition before the
    shuffle, and no single task has to sort all of its rows.  Rows tied on
    the order columns are compared on the remaining columns, so the choice
    is deterministic.  Returns the key columns followed by ``df``'s columns.
    """
    rest = [c for c in df.columns if c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("_row")
    names = list(keys)
    return (df.select(*[v.alias(k) for k, v in keys.items()], packed)
            .groupBy(*names).agg(F.max("_row").alias("_row"))
            .select(*names, *[F.col("_row")[c].alias(c) for c in df.columns]))


def lookup(df: DataFrame, other: DataFrame, df_key: Column, other_key: Column,
           columns: Sequence[str], *, hot_rows: int = 100_000, salts: int = 64) -> DataFrame:
    """Left outer equi-join adding ``columns`` of ``other``.

    No match gives NULL; several matches multiply the row.  NULL keys never
    match.  The join strategy is left to Spark (adaptive execution turns it
    into a broadcast join when the lookup side is measured small).

    A key with more than ``hot_rows`` rows in ``other`` would put all of them,
    and every row they produce, in one task.  Such keys are spread over
    ``salts`` buckets on the ``other`` side and the matching ``df`` rows are
    repeated once per bucket, so each task joins a slice.  Hot keys number
    at most ``len(other) / hot_rows``, which bounds the broadcast list of them.
    """
    right = other.select(other_key.alias("_lk"), *[F.col(c) for c in columns])
    counts = (right.where(F.col("_lk").isNotNull()).groupBy("_lk")
              .agg(F.count(F.lit(1)).alias("_n")))
    hot = F.broadcast(counts.where(F.col("_n") > hot_rows)
                      .select("_lk", F.lit(True).alias("_hot")))
    # A random bucket, not a hash of the row: identical copies must spread too.  Spark
    # treats a shuffle keyed on a random value as indeterminate and re-runs it whole
    # after a lost map output, so retries cannot duplicate or drop rows.
    bucket = (F.rand(17) * salts).cast("int")
    right = (right.join(hot, "_lk", "left")
             .withColumn("_salt", F.when(F.col("_hot"), bucket).otherwise(F.lit(0)))
             .withColumn("_matched", F.lit(True)).drop("_hot"))
    left = (df.withColumn("_lk", df_key).join(hot, "_lk", "left")
            .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                           .otherwise(F.array(F.lit(0))))))
    joined = left.join(right, ["_lk", "_salt"], "left")
    # A hot key has rows in every non-empty bucket; its empty buckets must not add NULL rows.
    keep = F.col("_hot").isNull() | F.col("_matched").isNotNull()
    return joined.where(keep).drop("_lk", "_salt", "_hot", "_matched")


def lookup_summary(other: DataFrame, other_key: Column, column: str) -> DataFrame:
    """One row per lookup key: ``_links`` (matching rows) and the value when unique.

    Joining this instead of the raw lookup keeps the join one-to-one, so a
    key with thousands of links cannot multiply rows or overload one task;
    ``_links > 1`` tells the caller the plain join would have fanned out.
    """
    return (other.select(other_key.alias(KEY), F.col(column))
            .where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("_links"), F.max(column).alias(column)))


def match_keys(target: DataFrame, source: DataFrame, target_key: Column,
               source_key: Column, target_columns: Sequence[str] = ()) -> DataFrame:
    """Classify every key as 'matched', 'source_only' or 'target_only'.

    Both inputs must hold each key at most once.  Returns ``_k``, ``side``
    and the requested target columns (NULL when the key is not in the target).
    """
    t = target.select(target_key.alias(KEY), F.lit(True).alias("_t"),
                      *[F.col(c) for c in target_columns])
    s = source.select(source_key.alias(KEY), F.lit(True).alias("_s"))
    j = t.join(s, KEY, "full").where(F.col(KEY).isNotNull())
    side = (F.when(F.col("_t") & F.col("_s"), "matched")
            .when(F.col("_s"), "source_only").otherwise("target_only"))
    return j.select(KEY, side.alias("side"), *target_columns)


def update_all(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE without WHERE: every row gets the assignments, nothing is removed."""
    return df.withColumns(dict(assignments))


def merge_snapshot(target: DataFrame, source: DataFrame, *, run_ts: Instant,
                   schema: T.StructType, key: str = "officer_code", key_width: int = 8,
                   insert_only: Sequence[str] = (), soft_delete: bool = True,
                   created: str = "created_dt", updated: str = "updated_dt",
                   touched: str = "data_updated_dt", status: str = "record_status",
                   active: str = "A", inactive: str = "I",
                   observation: Observation | None = None) -> DataFrame:
    """New state of a keyed dimension after applying one source snapshot.

    ``source`` must hold each key (compared without trailing spaces) once.

    ================  =============  ==========  ===========  ============  ======
    key is in         payload        ``created``  ``updated``  ``touched``   status
    ================  =============  ==========  ===========  ============  ======
    source only       source         run         run          run           active
    both              source, NULLs  kept        run          run           active
    target only       kept           kept        kept         run / kept    inactive / kept
    ================  =============  ==========  ===========  ============  ======

    ``soft_delete=False`` gives a plain upsert: target-only rows are left
    entirely unchanged.  ``insert_only`` columns take the source value for
    new keys and keep the target value for matched keys; columns the source
    lacks are kept for matched keys and NULL for new ones.

    One full outer join on the key: both sides shuffle once on the key.  An
    ``observation`` gets the counts of ``merge_counts`` while the result is written.
    """
    run = ts_lit(run_ts)
    tcols = schema.names
    scols = [c for c in source.columns if c in tcols and c != key]
    t = target.select(key_of(key).alias(KEY), F.lit(True).alias("_t"),
                      *[F.col(c).alias("t_" + c) for c in tcols if c in target.columns])
    s = source.select(key_of(key).alias(KEY), F.lit(True).alias("_s"),
                      *[F.col(c).alias("s_" + c) for c in scols])
    j = t.join(s, KEY, "full")
    if observation is not None:
        j = j.observe(observation, *_counts("t_" + status, active, inactive, soft_delete))
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()

    def tv(c: str) -> Column:
        return F.col("t_" + c) if c in target.columns else F.lit(None)

    out = []
    for f in schema.fields:
        c = f.name
        if c == key:
            v = pad_key(F.col(KEY), key_width)
        elif c == created:
            v = F.when(in_t, tv(c)).otherwise(run)
        elif c == updated:
            v = F.when(in_s, run).otherwise(tv(c))
        elif c == touched:
            v = run if soft_delete else F.when(in_s, run).otherwise(tv(c))
        elif c == status:
            v = F.when(in_s, F.lit(active)).otherwise(F.lit(inactive) if soft_delete else tv(c))
        elif c in scols and c not in insert_only:
            v = F.when(in_s, F.col("s_" + c)).otherwise(tv(c))
        elif c in scols:
            v = F.when(in_t, tv(c)).otherwise(F.col("s_" + c))
        else:
            v = F.when(in_t, tv(c))
        out.append(v.cast(f.dataType).alias(c))
    return j.select(*out)


def merge_counts(target: DataFrame, source: DataFrame, *, key: str = "officer_code",
                 status: str = "record_status", active: str = "A",
                 inactive: str = "I", soft_delete: bool = True) -> DataFrame:
    """What ``merge_snapshot`` does to each key, counted in one aggregate.

    Columns: inserted, updated, reactivated (matched keys that were
    inactive), deactivated (active keys absent from the source),
    inactive_after and rows_after.
    """
    t = target.select(key_of(key).alias(KEY), F.lit(True).alias("_t"), F.col(status).alias("_st"))
    s = source.select(key_of(key).alias(KEY), F.lit(True).alias("_s"))
    return t.join(s, KEY, "full").agg(*_counts("_st", active, inactive, soft_delete))


def _counts(before: str, active: str, inactive: str, soft_delete: bool) -> list[Column]:
    """Counts over the joined sides; column ``before`` has the status before the merge."""
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    after_inactive = (~in_s & (F.lit(soft_delete) | (F.col(before) == inactive)))
    return [
        F.count(F.when(in_s & ~in_t, 1)).alias("inserted"),
        F.count(F.when(in_s & in_t, 1)).alias("updated"),
        F.count(F.when(in_s & in_t & (F.col(before) == inactive), 1)).alias("reactivated"),
        F.count(F.when(~in_s & (F.col(before) == active) & F.lit(soft_delete), 1)).alias("deactivated"),
        F.count(F.when(after_inactive, 1)).alias("inactive_after"),
        F.count(F.lit(1)).alias("rows_after"),
    ]


def sync_snapshot(target: DataFrame, source: DataFrame, run_ts: Instant, schema: T.StructType, *,
                  key: str = "officer_code", key_width: int = 8,
                  insert_only: Sequence[str] = ()) -> DataFrame:
    """Snapshot sync with soft delete: mark everything inactive, then upsert, in one pass.

    Keys in ``source`` end active with ``run_ts`` as their last sighting;
    keys only in ``target`` are kept, marked inactive; every row gets
    ``run_ts`` as its last-run time.  ``source`` holds each key once.
    """
    return merge_snapshot(target, source, run_ts=run_ts, schema=schema, key=key,
                          key_width=key_width, insert_only=insert_only, soft_delete=True)


def upsert(target: DataFrame, source: DataFrame, run_ts: Instant, schema: T.StructType, *,
           key: str = "officer_code", key_width: int = 8,
           insert_only: Sequence[str] = ()) -> DataFrame:
    """Set-based INSERT ... ON CONFLICT DO UPDATE: target-only rows stay untouched.

    Matched keys take every source column, NULLs included, except
    ``insert_only`` columns and the creation time, which keep their values.
    """
    return merge_snapshot(target, source, run_ts=run_ts, schema=schema, key=key,
                          key_width=key_width, insert_only=insert_only, soft_delete=False)


def upsert_ordered(target: DataFrame, source: DataFrame, run_ts: Instant, schema: T.StructType,
                   order_by: Sequence[str], *, key: str = "officer_code", key_width: int = 8,
                   insert_only: Sequence[str] = (), soft_delete: bool = False) -> DataFrame:
    """Row-by-row upsert semantics on a set: the last row per key (by ``order_by``) wins.

    Equivalent to applying the rows one at a time in ``order_by`` order, but
    computed as one aggregate and one merge.
    """
    latest = latest_per_key(source, {"_uk": key_of(key)}, order_by).drop("_uk")
    return merge_snapshot(target, latest, run_ts=run_ts, schema=schema, key=key,
                          key_width=key_width, insert_only=insert_only, soft_delete=soft_delete)
