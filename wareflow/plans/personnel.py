"""Personnel dimension sync: a daily full snapshot into a keyed type-1 table.

Two variants share one merge:

* **staged** - the extract is joined to the advisor lookup, its campus code
  is recoded, and it is loaded into a staging table whose types, required
  key and unique key are enforced.  Any broken rule fails the run and the
  dimension is left as it was.
* **direct** - the extract goes straight into the dimension without lookup
  or recode; repeated keys are allowed and the last row (greatest
  ``row_no``) wins.  Advisors are kept for existing keys and NULL for new ones.

Both then apply one soft-delete merge: keys in the extract end active with
the run time as ``updated_dt``; keys only in the dimension are kept but
marked inactive; ``data_updated_dt`` is the run time on every row; nothing
is deleted.  Keys are ``char(8)``: compared without trailing spaces and
written blank-padded.

Each run is checked before anything is written, and the new state is
committed once, so a failed run never leaves a half-updated table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.functions.conform import in_smallint, to_smallint
from wareflow.functions.instants import (Instant, collect_instants, min_instant, to_micros,
                                         ts_lit)
from wareflow.functions.keys import key_of, pad_key
from wareflow.operators.columns import CAMPUS_RECODE, recode
from wareflow.operators.merge import (latest_per_key, lookup_summary, merge_counts,
                                      merge_snapshot)
from wareflow.session import new_workspace
from wareflow.sources.parquet import read_named
from wareflow.sources.tables import Table, conform_to


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------
def load_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three personnel tables under ``base_dir``, with declared schemas."""
    return {name: read_named(spark, base_dir, name)
            for name in ("hr_extract", "advisor_links", "personnel_current")}


def extract_at(hr: DataFrame, run: Instant) -> DataFrame:
    """Rows of one extract.  The equality reaches the Parquet scan as a pushed filter."""
    return hr.where(F.col("extract_ts") == ts_lit(run))


def first_run(hr: DataFrame) -> int:
    """The earliest extract time, in micros (the run time of "today's" sync)."""
    run = min_instant(hr, "extract_ts")
    if run is None:
        raise ValueError("hr_extract holds no extract")
    return run


def as_dimension(df: DataFrame) -> DataFrame:
    """A stored dimension conformed to the written schema (officer_type smallint)."""
    return conform_to(df, S.PERSONNEL)


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class CheckReport:
    """Counts of rows or keys that break the staging table's rules."""

    rows: int = 0
    null_keys: int = 0
    long_keys: int = 0
    bad_type: int = 0
    duplicate_keys: int = 0
    advisor_fanout: int = 0

    @property
    def direct_ok(self) -> bool:
        """Key and type rules hold (what the direct sync requires)."""
        return self.null_keys == 0 and self.long_keys == 0 and self.bad_type == 0

    @property
    def staged_ok(self) -> bool:
        """Every staging rule holds, unique key and one advisor per key included."""
        return self.direct_ok and self.duplicate_keys == 0 and self.advisor_fanout == 0


def staged_candidate(extract: DataFrame, advisors: DataFrame,
                     campus_recode: dict[str, str] = CAMPUS_RECODE) -> DataFrame:
    """Extract rows with their advisor and recoded campus, ready for staging.

    The advisor side is first reduced to one row per key with its link
    count, so the join is one-to-one and skew-free; ``_links > 1`` marks a
    key whose plain join would have multiplied the row (which the unique
    key then rejects).  Helper columns ``_k``, ``_links`` and ``_type_raw``
    carry what the checks need.
    """
    summary = lookup_summary(advisors, key_of(S.KEY), "advisor_id")
    ex = extract.withColumn("_k", key_of(S.KEY))
    j = ex.join(summary, "_k", "left")
    cols = []
    for c in S.STAGING_COLUMNS:
        if c == S.KEY:
            v = F.when(F.length("_k") <= S.KEY_WIDTH, pad_key("_k", S.KEY_WIDTH))
        elif c == "officer_type":
            v = to_smallint("officer_type")
        elif c == "campus_code":
            v = recode("campus_code", campus_recode)
        else:
            v = F.col(c)
        cols.append(v.alias(c))
    return j.select(*cols, "_k", F.coalesce("_links", F.lit(0)).alias("_links"),
                    F.col("officer_type").alias("_type_raw"))


def _check_aggregate(per_key: DataFrame) -> CheckReport:
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.length("_k") > S.KEY_WIDTH, F.col("n"))), F.lit(0)).alias("long_keys"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_type"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("n") > 1), 1)).alias("duplicate_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("links") > 1), 1)).alias("advisor_fanout"),
    ).first()
    return CheckReport(**{k: int(row[k]) for k in row.asDict()})


def _bad_type(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~in_smallint(c)


def staged_checks(candidate: DataFrame) -> CheckReport:
    """All staging rules in one action: a grouped count per key, then one global row."""
    per_key = (candidate.groupBy("_k")
               .agg(F.count(F.lit(1)).alias("n"), F.max("_links").alias("links"),
                    F.count(F.when(_bad_type("_type_raw"), 1)).alias("bad")))
    return _check_aggregate(per_key)


def direct_checks(extract: DataFrame) -> CheckReport:
    """Key and type rules for the direct sync (repeated keys are allowed)."""
    row = extract.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(S.KEY).isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.length(key_of(S.KEY)) > S.KEY_WIDTH, 1)).alias("long_keys"),
        F.count(F.when(_bad_type("officer_type"), 1)).alias("bad_type"),
    ).first()
    return CheckReport(**{k: int(row[k]) for k in row.asDict()})


# ---------------------------------------------------------------------------
# One run
# ---------------------------------------------------------------------------
@dataclass
class SyncResult:
    """Outcome of one sync run: the state after it, whether it applied, and its checks."""

    state: DataFrame
    applied: bool
    report: CheckReport
    source: DataFrame | None = None


def stage(extract: DataFrame, advisors: DataFrame, staging: Table | None = None,
          campus_recode: dict[str, str] = CAMPUS_RECODE) -> tuple[DataFrame, CheckReport]:
    """Load the staging table: checked rows, or nothing when a rule is broken.

    The checks read only the columns they need, and no copy of the candidate rows is kept.
    """
    candidate = staged_candidate(extract, advisors, campus_recode)
    report = staged_checks(candidate)
    rows = candidate.select(*S.STAGING_COLUMNS)
    if staging is not None:
        if report.staged_ok:
            staging.replace(rows)
        else:
            staging.truncate()
        rows = staging.read()
    elif not report.staged_ok:
        rows = rows.limit(0)
    return rows, report


def apply_staged_sync(extract: DataFrame, advisors: DataFrame, target: DataFrame,
                      run_ts: Instant, *, staging: Table | None = None,
                      dimension: Table | None = None) -> SyncResult:
    """Staged sync of one extract into ``target`` (the dimension's current state)."""
    rows, report = stage(extract, advisors, staging)
    if not report.staged_ok:
        return _unchanged(target, dimension, report)
    state = merge_snapshot(target, rows, run_ts=run_ts, schema=S.PERSONNEL)
    return _commit(state, dimension, report, rows)


def direct_source(extract: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Latest row per key of an extract (greatest ``order_by``), key padded, type narrowed."""
    latest = latest_per_key(extract.select(S.KEY, *S.PAYLOAD_COLUMNS, order_by),
                            {"_k": key_of(S.KEY)}, [order_by])
    return latest.select(pad_key("_k", S.KEY_WIDTH).alias(S.KEY),
                         *[(to_smallint(c) if c == "officer_type" else F.col(c)).alias(c)
                           for c in S.PAYLOAD_COLUMNS])


def apply_direct_sync(extract: DataFrame, target: DataFrame, run_ts: Instant, *,
                      dimension: Table | None = None, soft_delete: bool = True,
                      insert_only: tuple[str, ...] = (), order_by: str = "row_no") -> SyncResult:
    """Direct sync: last row per key (greatest ``order_by``) wins, no lookup, advisors kept."""
    report = direct_checks(extract)
    if not report.direct_ok:
        return _unchanged(target, dimension, report)
    source = direct_source(extract, order_by)
    state = merge_snapshot(target, source, run_ts=run_ts, schema=S.PERSONNEL,
                           soft_delete=soft_delete, insert_only=insert_only)
    return _commit(state, dimension, report, source)


def _unchanged(target: DataFrame, dimension: Table | None, report: CheckReport) -> SyncResult:
    """A rejected run: the dimension keeps its state (created from it if absent)."""
    state = as_dimension(target)
    if dimension is not None:
        dimension.ensure(state)
        state = dimension.read()
    return SyncResult(state, False, report)


def _commit(state: DataFrame, dimension: Table | None, report: CheckReport,
            source: DataFrame) -> SyncResult:
    if dimension is not None:
        dimension.replace(state)
        state = dimension.read()
    return SyncResult(state, True, report, source)


# ---------------------------------------------------------------------------
# Replays over every extract
# ---------------------------------------------------------------------------
_RUN_COUNTS = ["inserted", "updated", "reactivated", "deactivated", "inactive_after", "rows_after"]


def recorded_sync(dimension: Table, batch_id: str, extract: DataFrame, run: int, variant: str,
                  advisors: DataFrame | None = None) -> bool:
    """Apply one sync to the stored dimension and record it there; False if it was rejected.

    An applied run stores the new state together with its record (run, job and counts, gathered while
    the state is written); a rejected one is recorded only.  A batch recorded before changes nothing.
    """
    done = dimension.batches()
    if batch_id in done:
        return done[batch_id]["applied"]
    target = dimension.read()
    if variant == "staged":
        source, report = stage(extract, advisors)
        applied = report.staged_ok
    else:
        source, applied = direct_source(extract), direct_checks(extract).direct_ok
    about = {"run": run, "job": variant, "applied": applied}
    if applied:
        seen = Observation()
        state = merge_snapshot(target, source, run_ts=run, schema=S.PERSONNEL, observation=seen)
        dimension.replace(state, batch_id=batch_id, meta=lambda: {**about, **seen.get})
    else:
        sizes = target.agg(*_sizes()).first().asDict()
        dimension.record(batch_id, {**about, **dict.fromkeys(_RUN_COUNTS, 0), **sizes})
    return applied


def _sizes() -> list[Column]:
    return [F.count(F.when(F.col(S.STATUS) == S.INACTIVE, 1)).alias("inactive_after"),
            F.count(F.lit(1)).alias("rows_after")]


def fill_dimension(dimension: Table, initial: DataFrame) -> None:
    """Create the stored dimension from ``initial`` if it is absent."""
    dimension.ensure(as_dimension(initial))


def replay_syncs(hr: DataFrame, initial: DataFrame, *, variant: str, dimension: Table,
                 advisors: DataFrame | None = None) -> DataFrame:
    """Apply the sync once per extract, in time order, each from the previous state.

    A restart skips recorded runs and resumes from the stored state.  Returns the final
    state; ``run_log(dimension)`` gives the per-run records.
    """
    fill_dimension(dimension, initial)
    for run in collect_instants(hr, "extract_ts"):
        recorded_sync(dimension, str(run), extract_at(hr, run), run, variant, advisors)
    return dimension.read()


def run_log(dimension: Table) -> DataFrame:
    """One row per recorded sync run (a handful per table: one per extract)."""
    rows = [(m["run"], m["applied"], *[int(m[c]) for c in _RUN_COUNTS])
            for m in dimension.batches().values() if "run" in m]
    df = dimension.spark.createDataFrame(
        rows, "m bigint, applied boolean, " + ", ".join(f"{c} bigint" for c in _RUN_COUNTS))
    return df.select(F.timestamp_micros("m").alias("extract_ts"), "applied", *_RUN_COUNTS)


def _failed_runs(hr: DataFrame, variant: str, advisors: DataFrame | None) -> set[int]:
    """Extract times (micros) whose run is rejected; one aggregate over all extracts."""
    ex = hr.withColumn("_i", F.unix_micros("extract_ts")).withColumn("_k", key_of(S.KEY))
    bad = (F.col(S.KEY).isNull() | (F.length("_k") > S.KEY_WIDTH)
           | (F.col("officer_type").isNotNull() & ~in_smallint("officer_type")))
    if variant == "staged":
        summary = lookup_summary(advisors, key_of(S.KEY), "advisor_id")
        per_key = (ex.groupBy("_i", "_k").agg(F.count(F.lit(1)).alias("_n"),
                                              F.count(F.when(bad, 1)).alias("_bad"))
                   .join(summary, "_k", "left"))
        failed_expr = ((F.col("_bad") > 0) | (F.col("_k").isNotNull()
                       & ((F.col("_n") > 1) | (F.coalesce("_links", F.lit(0)) > 1))))
        failed_runs = per_key.where(failed_expr).select("_i").distinct()
    else:
        failed_runs = ex.where(bad).select("_i").distinct()
    return {r["_i"] for r in failed_runs.collect()}  # at most one row per extract


def backfill_syncs(hr: DataFrame, initial: DataFrame, *, variant: str,
                   advisors: DataFrame | None = None) -> DataFrame:
    """Final state after syncing every extract in time order, computed in one pass.

    Whether a run applies depends only on its own extract (and the advisor
    links), never on the dimension, so the runs need not be replayed one by
    one: each key's final row comes from the last applied extract that holds
    it (created at the first one, unless the dimension already had it), it is
    active only if that extract is the last applied one, and keys never seen
    keep their stored row, marked inactive once any run applied.  One
    aggregate per key replaces a full dimension rewrite per extract, which is
    what catching up on many missed days needs.
    """
    spark = hr.sparkSession
    runs = collect_instants(hr, "extract_ts")
    ex = hr.withColumn("_i", F.unix_micros("extract_ts")).withColumn("_k", key_of(S.KEY))
    failed = _failed_runs(hr, variant, advisors)
    if variant == "staged":
        summary = lookup_summary(advisors, key_of(S.KEY), "advisor_id")
    applied = [r for r in runs if r not in failed]
    state = as_dimension(initial)
    if not applied:
        return state
    rows = ex.where(F.col("_i").isin(applied))
    if variant == "staged":
        rows = (rows.join(summary, "_k", "left")
                .withColumn("campus_code", recode("campus_code", CAMPUS_RECODE)))
    else:
        rows = latest_per_key(rows.select("_i", "_k", "row_no", *S.PAYLOAD_COLUMNS),
                              {"_ik": F.col("_i"), "_kk": F.col("_k")}, ["row_no"])
        rows = rows.withColumn("advisor_id", F.lit(None).cast("string"))
    payload = S.PAYLOAD_COLUMNS + ["advisor_id"]
    packed = F.struct("_i", *[(to_smallint(c) if c == "officer_type" else F.col(c)).alias(c)
                              for c in payload])
    seen = (rows.groupBy("_k")
            .agg(F.min("_i").alias("_first"), F.max(packed).alias("_last")))
    last_run = max(applied)
    t = state.select(key_of(S.KEY).alias("_k"), F.lit(True).alias("_t"),
                     *[F.col(c).alias("t_" + c) for c in S.DIMENSION_COLUMNS])
    j = t.join(seen, "_k", "full")
    in_s, in_t = F.col("_last").isNotNull(), F.col("_t").isNotNull()
    last_i = F.col("_last")["_i"]
    out = []
    for f in S.PERSONNEL.fields:
        c = f.name
        if c == S.KEY:
            v = pad_key("_k", S.KEY_WIDTH)
        elif c == "advisor_id" and variant == "direct":
            v = F.col("t_advisor_id")
        elif c in payload:
            v = F.when(in_s, F.col("_last")[c]).otherwise(F.col("t_" + c))
        elif c == "created_dt":
            v = F.when(in_t, F.col("t_created_dt")).otherwise(F.timestamp_micros("_first"))
        elif c == "updated_dt":
            v = F.when(in_s, F.timestamp_micros(last_i)).otherwise(F.col("t_updated_dt"))
        elif c == "data_updated_dt":
            v = ts_lit(last_run)
        else:
            v = F.when(in_s & (last_i == F.lit(last_run)), F.lit(S.ACTIVE)).otherwise(F.lit(S.INACTIVE))
        out.append(v.cast(f.dataType).alias(c))
    return j.select(*out)


def backfill_run_log(hr: DataFrame, initial: DataFrame, *, variant: str,
                     advisors: DataFrame | None = None) -> DataFrame:
    """Per-run counts of a backfill, as the run-by-run replay would record them.

    Derived per key from the applied runs in which it appears (a short,
    ordered list): its first appearance is an insert; an appearance whose
    previous one is not the previous applied run is a reactivation (the
    key was inactive); a key present in an applied run but not in the next
    applied run is deactivated there.  Table sizes follow from running
    sums over the run list, so no key is ever paired with every run.
    """
    spark = hr.sparkSession
    runs = collect_instants(hr, "extract_ts")
    failed = _failed_runs(hr, variant, advisors)
    applied = [r for r in runs if r not in failed]
    nxt = {a: b for a, b in zip(applied, applied[1:])}
    prv = {b: a for a, b in zip(applied, applied[1:])}
    target = initial.select(key_of(S.KEY).alias("_k"), F.col(S.STATUS).alias("_st"))
    tgt = target.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("_st") == S.INACTIVE, 1)).alias("i")).first()
    counts = {r: dict(inserted=0, updated=0, reactivated=0, deactivated=0, present=0)
              for r in applied}
    if applied:
        seen = (hr.where(F.unix_micros("extract_ts").isin(applied))
                .select(F.unix_micros("extract_ts").alias("_i"), key_of(S.KEY).alias("_k"))
                .distinct())
        keys = seen.join(target, "_k", "left")
        w = Window.partitionBy("_k").orderBy("_i")
        first_applied = F.lit(applied[0])
        prev_map = F.create_map(*[x for a, b in prv.items() for x in (F.lit(a), F.lit(b))]) \
            if prv else None
        next_map = F.create_map(*[x for a, b in nxt.items() for x in (F.lit(a), F.lit(b))]) \
            if nxt else None
        prev_seen = F.lag("_i").over(w)
        next_seen = F.lead("_i").over(w)
        expected_prev = prev_map[F.col("_i")] if prev_map is not None else F.lit(None)
        expected_next = next_map[F.col("_i")] if next_map is not None else F.lit(None)
        in_target = F.col("_st").isNotNull()
        was_before = prev_seen.isNotNull() | in_target
        # active before run i: seen in the previous applied run, or (first run) stored as active
        active_before = (F.when(F.col("_i") == first_applied, F.col("_st") == S.ACTIVE)
                         .otherwise(prev_seen.eqNullSafe(expected_prev)))
        flags = keys.select(
            "_i",
            (~was_before).alias("_ins"),
            (was_before & ~F.coalesce(active_before, F.lit(False))).alias("_react"),
            (expected_next.isNotNull() & ~next_seen.eqNullSafe(expected_next)).alias("_gone"),
            expected_next.alias("_next"))
        per_run = flags.groupBy("_i").agg(
            F.count(F.lit(1)).alias("present"),
            F.count(F.when(F.col("_ins"), 1)).alias("inserted"),
            F.count(F.when(F.col("_react"), 1)).alias("reactivated"))
        gone = (flags.where(F.col("_gone")).groupBy(F.col("_next").alias("_i"))
                .agg(F.count(F.lit(1)).alias("deactivated")))
        for r in per_run.collect():  # one row per applied run
            counts[r["_i"]].update(present=r["present"], inserted=r["inserted"],
                                   reactivated=r["reactivated"],
                                   updated=r["present"] - r["inserted"])
        for r in gone.collect():
            counts[r["_i"]]["deactivated"] = r["deactivated"]
        # target keys active before the first applied run and absent from it
        first_keys = seen.where(F.col("_i") == applied[0]).select("_k")
        counts[applied[0]]["deactivated"] = (target.where(F.col("_st") == S.ACTIVE)
                                             .join(first_keys, "_k", "left_anti").count())
    rows, size, inactive = [], tgt["n"], tgt["i"]
    for r in runs:
        if r in counts:
            c = counts[r]
            size += c["inserted"]
            inactive = size - c["present"]
            rows.append((r, True, c["inserted"], c["updated"], c["reactivated"],
                         c["deactivated"], inactive, size))
        else:
            rows.append((r, False, 0, 0, 0, 0, inactive, size))
    df = spark.createDataFrame(
        rows, "m bigint, applied boolean, " + ", ".join(f"{c} bigint" for c in _RUN_COUNTS))
    return df.select(F.timestamp_micros("m").alias("extract_ts"), "applied", *_RUN_COUNTS)


# ---------------------------------------------------------------------------
# Jobs over the stored tables: (spark, base_dir) -> DataFrame
# ---------------------------------------------------------------------------
def _workspace_tables(spark: SparkSession, label: str, workspace: str | None):
    ws = workspace or new_workspace(spark, label)
    return (Table(spark, f"{ws}/staging", S.STAGING),
            Table(spark, f"{ws}/personnel", S.PERSONNEL))


def _held(dimension: Table, initial: DataFrame) -> DataFrame:
    """What the dimension table holds, or ``initial`` before its first run."""
    return dimension.read() if dimension.exists() else initial


def sync_staged(spark: SparkSession, base_dir: str, run_ts: Instant | None = None,
                workspace: str | None = None) -> DataFrame:
    """Staged daily sync of the earliest extract (or the one at ``run_ts``).

    Creates the staging and dimension tables if absent, enforces the
    staging rules, replaces the staging table, and commits the new dimension
    once.  A failed run leaves the dimension as it was.  Returns the state.
    With a ``workspace`` used before, the run continues from the dimension there.
    """
    t = load_inputs(spark, base_dir)
    run = to_micros(run_ts) if run_ts is not None else first_run(t["hr_extract"])
    staging, dimension = _workspace_tables(spark, "sync-staged", workspace)
    result = apply_staged_sync(extract_at(t["hr_extract"], run), t["advisor_links"],
                               _held(dimension, t["personnel_current"]), run, staging=staging,
                               dimension=dimension)
    return result.state


def sync_direct(spark: SparkSession, base_dir: str, run_ts: Instant | None = None,
                workspace: str | None = None) -> DataFrame:
    """Direct daily sync of the earliest extract (or the one at ``run_ts``).

    With a ``workspace`` used before, the run continues from the dimension there.
    """
    t = load_inputs(spark, base_dir)
    run = to_micros(run_ts) if run_ts is not None else first_run(t["hr_extract"])
    _, dimension = _workspace_tables(spark, "sync-direct", workspace)
    result = apply_direct_sync(extract_at(t["hr_extract"], run),
                               _held(dimension, t["personnel_current"]), run, dimension=dimension)
    return result.state


def stage_snapshot(spark: SparkSession, base_dir: str, run_ts: Instant | None = None,
                   workspace: str | None = None) -> DataFrame:
    """Load one extract into the staging table; returns what the table holds."""
    t = load_inputs(spark, base_dir)
    run = to_micros(run_ts) if run_ts is not None else first_run(t["hr_extract"])
    staging, _ = _workspace_tables(spark, "stage", workspace)
    rows, _ = stage(extract_at(t["hr_extract"], run), t["advisor_links"], staging)
    return rows


def table_truncate_load(spark: SparkSession, base_dir: str,
                        run_ts: Instant = "2026-03-05T01:00:00+00:00",
                        workspace: str | None = None) -> DataFrame:
    """Truncate-and-load of the staging table with a later extract.

    The table first holds the earliest extract's staged rows; loading the
    extract at ``run_ts`` replaces them all, or leaves the table empty when
    that batch fails its checks.
    """
    t = load_inputs(spark, base_dir)
    staging, _ = _workspace_tables(spark, "truncate-load", workspace)
    first = first_run(t["hr_extract"])
    stage(extract_at(t["hr_extract"], first), t["advisor_links"], staging)
    stage(extract_at(t["hr_extract"], to_micros(run_ts)), t["advisor_links"], staging)
    return staging.read()


def _replay(spark: SparkSession, base_dir: str, variant: str, workspace: str | None):
    t = load_inputs(spark, base_dir)
    _, dimension = _workspace_tables(spark, f"replay-{variant}", workspace)
    state = replay_syncs(t["hr_extract"], t["personnel_current"], variant=variant,
                         dimension=dimension, advisors=t["advisor_links"])
    return state, dimension


def sync_replay_staged(spark: SparkSession, base_dir: str,
                       workspace: str | None = None) -> DataFrame:
    """Final dimension after the staged sync of every extract in time order."""
    return _replay(spark, base_dir, "staged", workspace)[0]


def sync_replay_direct(spark: SparkSession, base_dir: str,
                       workspace: str | None = None) -> DataFrame:
    """Final dimension after the direct sync of every extract in time order."""
    return _replay(spark, base_dir, "direct", workspace)[0]


def sync_run_summary(spark: SparkSession, base_dir: str,
                     workspace: str | None = None) -> DataFrame:
    """Per-run counts of the staged replay, one row per extract."""
    return run_log(_replay(spark, base_dir, "staged", workspace)[1])


def staged_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension after today's staged sync, computed without writing."""
    t = load_inputs(spark, base_dir)
    run = first_run(t["hr_extract"])
    return apply_staged_sync(extract_at(t["hr_extract"], run), t["advisor_links"],
                             t["personnel_current"], run).state


def sync_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension after the staged sync of every extract, as one set-based catch-up job."""
    t = load_inputs(spark, base_dir)
    return backfill_syncs(t["hr_extract"], t["personnel_current"], variant="staged",
                          advisors=t["advisor_links"])


def sync_backfill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run counts of the one-pass staged backfill, as a run-by-run replay records them."""
    t = load_inputs(spark, base_dir)
    return backfill_run_log(t["hr_extract"], t["personnel_current"], variant="staged",
                            advisors=t["advisor_links"])
