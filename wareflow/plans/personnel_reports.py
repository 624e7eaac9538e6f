"""Checks, previews and reports around the personnel sync.

Everything here reads the landed tables and returns a DataFrame; nothing is
written.  Keys follow the ``char(8)`` rule: compared without trailing
spaces, NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.functions.conform import char_n, in_smallint, to_smallint
from wareflow.functions.instants import Instant, collect_instants, to_micros, ts_lit
from wareflow.functions.keys import key_of, pad_key
from wareflow.functions.text import (double_space, edge_space, has_invisible, idcard_reason,
                                     strip_space)
from wareflow.operators.columns import (CAMPUS_RECODE, project, recode, with_constants,
                                        with_defaults)
from wareflow.operators.constraints import duplicate_keys as duplicate_key_counts
from wareflow.operators.constraints import null_violations as null_rows
from wareflow.operators.history import change_feed, scd2_history
from wareflow.operators.merge import latest_per_key as latest_rows
from wareflow.operators.merge import lookup, merge_counts, merge_snapshot, update_all
from wareflow.operators.merge import match_keys as classify_keys
from wareflow.plans.personnel import (apply_direct_sync, as_dimension, extract_at, first_run,
                                      load_inputs, stage, staged_state)
from wareflow.sources.parquet import read_named


def _first_extract(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    hr = read_named(spark, base_dir, "hr_extract")
    run = first_run(hr)
    return extract_at(hr, run), run


def _latest_per_extract(hr: DataFrame) -> DataFrame:
    """Greatest row_no per (extract, trimmed key); NULL keys dropped."""
    rows = hr.where(F.col(S.KEY).isNotNull())
    return latest_rows(rows, {"_ts": F.col("extract_ts"), "_k": key_of(S.KEY)}, ["row_no"])


# ---------------------------------------------------------------------------
# Single operators on the first extract
# ---------------------------------------------------------------------------
def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows projected to the dimension's 27 leading columns, values unchanged."""
    ex, _ = _first_extract(spark, base_dir)
    return project(ex, [S.KEY] + S.PAYLOAD_COLUMNS)


def recode_campus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged sync's campus remap next to the stored code."""
    ex, _ = _first_extract(spark, base_dir)
    return ex.select("extract_ts", "row_no", "campus_code",
                     recode("campus_code", CAMPUS_RECODE).alias("campus_code_new"))


def audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and audit columns a new dimension row receives, one clock reading per run."""
    ex, run = _first_extract(spark, base_dir)
    rows = with_constants(ex.select("row_no"), {"advisor_id": (None, "string"),
                                                S.STATUS: (S.ACTIVE, "string")})
    rows = with_defaults(rows, {c: ts_lit(run) for c in S.AUDIT_COLUMNS})
    return rows.select("row_no", "advisor_id", *S.AUDIT_COLUMNS, S.STATUS)


def conform_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extract row conformed to the staging types, with an ``ok`` flag."""
    hr = read_named(spark, base_dir, "hr_extract")
    code = char_n(S.KEY, S.KEY_WIDTH)
    typ = to_smallint("officer_type")
    flag = char_n("active_flag", S.FLAG_WIDTH)
    lost = ((F.col("officer_type").isNotNull() & typ.isNull())
            | (F.col("active_flag").isNotNull() & flag.isNull())
            | code.isNull())
    return hr.select("extract_ts", "row_no", code.alias("officer_code_conformed"),
                     typ.alias("officer_type_conformed"), flag.alias("active_flag_conformed"),
                     (~lost).alias("ok"))


def null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose required columns are NULL, in the extract and the landing table."""
    hr = read_named(spark, base_dir, "hr_extract")
    fr = read_named(spark, base_dir, "feed_responses")
    return (null_rows(hr, [S.KEY], "row_no", "hr_extract")
            .unionByName(null_rows(fr, ["body", "http_status"], "response_id", "feed_responses")))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on two or more rows, per extract and in the advisor links."""
    hr = read_named(spark, base_dir, "hr_extract")
    adv = read_named(spark, base_dir, "advisor_links")
    scope = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("extract_ts")),
                          "yyyy-MM-dd HH:mm:ss")
    per_extract = duplicate_key_counts(hr, [scope, key_of(S.KEY)], ["scope", S.KEY])
    links = duplicate_key_counts(adv, [F.lit("advisor_links"), key_of(S.KEY)], ["scope", S.KEY])
    return per_extract.unionByName(links)


def advisor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows left-joined to every matching advisor link."""
    ex, _ = _first_extract(spark, base_dir)
    adv = read_named(spark, base_dir, "advisor_links")
    joined = lookup(ex.select("row_no", S.KEY), adv, key_of(S.KEY), key_of(adv[S.KEY]),
                    ["advisor_id"])
    return joined.select("row_no", S.KEY, "advisor_id")


def match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key of the dimension and the first extract: matched, source or target only."""
    ex, _ = _first_extract(spark, base_dir)
    cur = read_named(spark, base_dir, "personnel_current")
    source = ex.select(key_of(S.KEY).alias("_sk")).where(F.col("_sk").isNotNull()).distinct()
    out = classify_keys(cur, source, key_of(S.KEY), F.col("_sk"), [S.STATUS])
    return out.select(pad_key("_k", S.KEY_WIDTH).alias(S.KEY), "side",
                      F.col(S.STATUS).alias("target_status"))


def mark_inactive(spark: SparkSession, base_dir: str,
                  run_ts: Instant = "2026-03-02T01:00:00+00:00") -> DataFrame:
    """Every dimension row marked inactive and stamped with the run time."""
    cur = as_dimension(read_named(spark, base_dir, "personnel_current"))
    return update_all(cur, {S.STATUS: F.lit(S.INACTIVE), "data_updated_dt": ts_lit(run_ts)})


def upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-based upsert of the staged first extract, without the soft delete."""
    t = load_inputs(spark, base_dir)
    run = first_run(t["hr_extract"])
    rows, report = stage(extract_at(t["hr_extract"], run), t["advisor_links"])
    cur = t["personnel_current"]
    if not report.staged_ok:
        return as_dimension(cur)
    return merge_snapshot(cur, rows, run_ts=run, schema=S.PERSONNEL, soft_delete=False)


def upsert_ordered(spark: SparkSession, base_dir: str,
                   run_ts: Instant = "2026-03-04T01:00:00+00:00") -> DataFrame:
    """Row-ordered upsert: last row per key wins; advisor and created time only on insert."""
    t = load_inputs(spark, base_dir)
    return apply_direct_sync(extract_at(t["hr_extract"], to_micros(run_ts)),
                             t["personnel_current"], run_ts, soft_delete=False).state


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last row per trimmed key within each extract, by position in the extract."""
    hr = read_named(spark, base_dir, "hr_extract")
    return _latest_per_extract(hr).select("extract_ts", "row_no", S.KEY, *S.PAYLOAD_COLUMNS)


# ---------------------------------------------------------------------------
# Extract quality
# ---------------------------------------------------------------------------
def _extract_key_counts(hr: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per (extract, trimmed key): rows, rows with a bad type, advisor links."""
    links = (advisors.where(F.col(S.KEY).isNotNull())
             .groupBy(key_of(S.KEY).alias("_k")).agg(F.count(F.lit(1)).alias("_links")))
    per = (hr.groupBy("extract_ts", key_of(S.KEY).alias("_k"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("officer_type").isNotNull() & ~in_smallint("officer_type"), 1))
                .alias("bad")))
    return per.join(links, "_k", "left")


def snapshot_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract: counts of rows and keys that break the staging rules."""
    hr = read_named(spark, base_dir, "hr_extract")
    adv = read_named(spark, base_dir, "advisor_links")
    per = _extract_key_counts(hr, adv)
    has_k = F.col("_k").isNotNull()
    out = per.groupBy("extract_ts").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~has_k, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.length("_k") > S.KEY_WIDTH, F.col("n"))), F.lit(0))
        .cast("bigint").alias("long_keys"),
        F.sum("bad").cast("bigint").alias("bad_type"),
        F.count(F.when(has_k & (F.col("n") > 1), 1)).alias("duplicate_keys"),
        F.count(F.when(has_k & (F.col("_links") > 1), 1)).alias("advisor_fanout"))
    direct_ok = (F.col("null_keys") == 0) & (F.col("long_keys") == 0) & (F.col("bad_type") == 0)
    staged_ok = direct_ok & (F.col("duplicate_keys") == 0) & (F.col("advisor_fanout") == 0)
    return out.select("*", staged_ok.alias("staged_ok"), direct_ok.alias("direct_ok"))


def snapshot_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows that cannot be loaded, one row per broken rule, with the reason.

    Repeated keys are found with a grouped count joined back on (extract,
    key) rather than a window, so a key repeated on a large share of the
    rows is counted map-side; the join back is split by adaptive skew
    handling.  Only the key is output, no other personal column.
    """
    hr = read_named(spark, base_dir, "hr_extract")
    rows = hr.select("extract_ts", "row_no", S.KEY, "officer_type",
                     key_of(S.KEY).alias("_k"))
    dups = (rows.where(F.col("_k").isNotNull()).groupBy("extract_ts", "_k")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    j = rows.join(dups, ["extract_ts", "_k"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col(S.KEY).isNull(), F.lit("null_key")),
        F.when(F.length("_k") > S.KEY_WIDTH, F.lit("long_key")),
        F.when(F.col("officer_type").isNotNull() & ~in_smallint("officer_type"), F.lit("bad_type")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_key"))))
    return j.select("extract_ts", "row_no", S.KEY, F.explode(reasons).alias("reason"))


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per extract, with the exact row count.

    ``rsd=0.01`` keeps the estimate within 5% with overwhelming probability
    while each partition ships only a fixed-size sketch.
    """
    hr = read_named(spark, base_dir, "hr_extract")
    return hr.groupBy("extract_ts").agg(
        F.approx_count_distinct(key_of(S.KEY), rsd).cast("bigint").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"))


def name_text_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name values with stray blanks or invisible characters, one row per issue."""
    hr = read_named(spark, base_dir, "hr_extract")
    cells = hr.select("extract_ts", "row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in S.NAME_COLUMNS])).alias("_c"))
    v = F.col("_c.value")
    issues = F.array_compact(F.array(
        F.when(edge_space(v), F.lit("edge_space")),
        F.when(double_space(v), F.lit("double_space")),
        F.when(has_invisible(v), F.lit("invisible"))))
    return (cells.where(v.isNotNull())
            .select("extract_ts", "row_no", F.col("_c.column_name").alias("column_name"),
                    F.explode(issues).alias("issue")))


def idcard_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose national id is not exactly 13 digits, with the reason only."""
    hr = read_named(spark, base_dir, "hr_extract")
    reason = idcard_reason("idcard")
    return (hr.select("extract_ts", "row_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def account_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login names shared by different staff in the latest extract (case and blanks ignored)."""
    hr = read_named(spark, base_dir, "hr_extract")
    latest = hr.agg(F.max(F.unix_micros("extract_ts")).alias("m")).first()["m"]
    ex = extract_at(hr, latest) if latest is not None else hr.limit(0)
    pairs = (ex.select(F.lower(strip_space("nontri_account")).alias("account"),
                       key_of(S.KEY).alias("_k"))
             .where(F.col("account").isNotNull() & F.col("_k").isNotNull())
             .distinct())
    return (pairs.groupBy("account").agg(F.count(F.lit(1)).alias("n_keys"))
            .where(F.col("n_keys") >= 2))


def key_padding_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed codes stored in two or more spellings across the three tables."""
    t = load_inputs(spark, base_dir)
    values = (t["hr_extract"].select(S.KEY)
              .unionByName(t["advisor_links"].select(S.KEY))
              .unionByName(t["personnel_current"].select(S.KEY))
              .where(F.col(S.KEY).isNotNull()).distinct())
    # After the distinct, a code's group holds only its distinct spellings.
    return (values.groupBy(key_of(S.KEY).alias("_k"))
            .agg(F.array_sort(F.collect_list(S.KEY)).alias("spellings"))
            .where(F.size("spellings") >= 2)
            .select(F.col("_k").alias(S.KEY), "spellings"))


# ---------------------------------------------------------------------------
# Dimension and lookup reports
# ---------------------------------------------------------------------------
def dimension_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows breaking a status, audit-time order or key-form rule."""
    cur = read_named(spark, base_dir, "personnel_current")
    ordered = ((F.col("created_dt") <= F.col("updated_dt"))
               & (F.col("updated_dt") <= F.col("data_updated_dt")))
    rules = F.array_compact(F.array(
        F.when(~F.coalesce(F.col(S.STATUS).isin(S.ACTIVE, S.INACTIVE), F.lit(False)), F.lit("status")),
        F.when(~F.coalesce(ordered, F.lit(False)), F.lit("time_order")),
        F.when((F.length(S.KEY) != S.KEY_WIDTH) | (F.rtrim(S.KEY) == ""), F.lit("key_form"))))
    return cur.select(S.KEY, F.explode(rules).alias("rule"))


def reactivated_personnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inactive dimension rows whose key is back in the first extract."""
    ex, _ = _first_extract(spark, base_dir)
    cur = read_named(spark, base_dir, "personnel_current")
    # distinct first: a key repeated on many extract rows collapses map-side
    keys = ex.select(key_of(S.KEY).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    inactive = cur.where(F.col(S.STATUS) == S.INACTIVE).withColumn("_k", key_of(S.KEY))
    return (inactive.join(keys, "_k", "left_semi")
            .select(S.KEY, "created_dt", F.col("updated_dt").alias("last_seen")))


def departed_personnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active dimension rows whose key is missing from the first extract."""
    ex, _ = _first_extract(spark, base_dir)
    cur = read_named(spark, base_dir, "personnel_current")
    # distinct first: a key repeated on many extract rows collapses map-side
    keys = ex.select(key_of(S.KEY).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    active = cur.where(F.col(S.STATUS) == S.ACTIVE).withColumn("_k", key_of(S.KEY))
    return (active.join(keys, "_k", "left_anti")
            .select(S.KEY, "faculty_code", "campus_code", "created_dt"))


def advisor_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advisor links whose staff code no extract and no dimension row knows."""
    t = load_inputs(spark, base_dir)
    known = (t["hr_extract"].select(key_of(S.KEY).alias("_k"))
             .unionByName(t["personnel_current"].select(key_of(S.KEY).alias("_k")))
             .where(F.col("_k").isNotNull()).distinct())
    links = t["advisor_links"].withColumn("_k", key_of(S.KEY))
    return links.join(known, "_k", "left_anti").select(S.KEY, "advisor_id")


def advisor_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff codes with two or more advisor links."""
    adv = read_named(spark, base_dir, "advisor_links")
    per_pair = (adv.where(F.col(S.KEY).isNotNull())
                .groupBy(key_of(S.KEY).alias(S.KEY), "advisor_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.groupBy(S.KEY)
            .agg(F.sum("_n").cast("bigint").alias("n_links"),
                 F.count("advisor_id").alias("n_advisors"))
            .where(F.col("n_links") >= 2))


def column_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payload column: staff whose value the first sync will change."""
    t = load_inputs(spark, base_dir)
    ex = extract_at(t["hr_extract"], first_run(t["hr_extract"])).where(F.col(S.KEY).isNotNull())
    src = latest_rows(ex, {"_k": key_of(S.KEY)}, ["row_no"])
    tgt = t["personnel_current"].select(key_of(S.KEY).alias("_k"),
                                        *[F.col(c).alias("t_" + c) for c in S.PAYLOAD_COLUMNS])
    j = src.join(tgt, "_k")
    counts = j.agg(*[F.count(F.when(~F.col(c).eqNullSafe(F.col("t_" + c)), 1)).alias(c)
                     for c in S.PAYLOAD_COLUMNS])
    return counts.unpivot([], S.PAYLOAD_COLUMNS, "column_name", "changed")


def headcount_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active headcount per (campus, faculty) after today's staged sync."""
    state = staged_state(spark, base_dir)
    return (state.where(F.col(S.STATUS) == S.ACTIVE)
            .groupBy("campus_code", "faculty_code")
            .agg(F.count(F.lit(1)).alias("headcount"),
                 F.count(F.when(F.col("officer_type") == 1, 1)).alias("academic")))


def advisor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active advisees per advisor after today's staged sync, and whether the advisor is active."""
    active = staged_state(spark, base_dir).where(F.col(S.STATUS) == S.ACTIVE)
    loads = (active.where(F.col("advisor_id").isNotNull())
             .groupBy("advisor_id").agg(F.count(F.lit(1)).alias("advisees")))
    active_keys = active.select(key_of(S.KEY).alias("_ak"), F.lit(True).alias("_on")).distinct()
    return (loads.join(active_keys, key_of(loads["advisor_id"]) == active_keys["_ak"], "left")
            .select("advisor_id", "advisees",
                    F.coalesce("_on", F.lit(False)).alias("advisor_active")))


# ---------------------------------------------------------------------------
# Change history across extracts
# ---------------------------------------------------------------------------
def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys added, removed or changed (with the changed columns) between consecutive extracts."""
    hr = read_named(spark, base_dir, "hr_extract")
    latest = _latest_per_extract(hr).select("_k", "extract_ts", *S.PAYLOAD_COLUMNS)
    runs = collect_instants(hr, "extract_ts")
    out = change_feed(latest, "_k", "extract_ts", S.PAYLOAD_COLUMNS, runs)
    return out.select("extract_ts", F.col("_k").alias(S.KEY), "change", "changed_columns")


def personnel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history: one version per unbroken run of identical attributes."""
    hr = read_named(spark, base_dir, "hr_extract")
    latest = _latest_per_extract(hr).select("_k", "extract_ts", *S.PAYLOAD_COLUMNS)
    runs = collect_instants(hr, "extract_ts")
    hist = scd2_history(latest, "_k", "extract_ts", S.PAYLOAD_COLUMNS, runs)
    return hist.select(pad_key("_k", S.KEY_WIDTH).alias(S.KEY), *S.PAYLOAD_COLUMNS,
                       "valid_from", "valid_to", "is_current")


def sync_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of today's staged sync: what it would check, insert, update and deactivate.

    One row: the run time, whether the run would apply, the staging check
    counts, and the key counts the merge would produce.  Nothing is written,
    so operators can look before a sync is applied.
    """
    t = load_inputs(spark, base_dir)
    run = first_run(t["hr_extract"])
    rows, report = stage(extract_at(t["hr_extract"], run), t["advisor_links"])
    target = t["personnel_current"]
    if report.staged_ok:
        counts = merge_counts(target, rows).first().asDict()
    else:
        counts = target.agg(
            F.count(F.when(F.col(S.STATUS) == S.INACTIVE, 1)).alias("inactive_after"),
            F.count(F.lit(1)).alias("rows_after")).first().asDict()
        counts.update(inserted=0, updated=0, reactivated=0, deactivated=0)
    names = ["null_keys", "long_keys", "bad_type", "duplicate_keys", "advisor_fanout",
             "inserted", "updated", "reactivated", "deactivated", "inactive_after", "rows_after"]
    values = {**report.__dict__, **counts}
    out = spark.createDataFrame(
        [(run, report.staged_ok, *[int(values[n]) for n in names])],
        "m bigint, applied boolean, " + ", ".join(f"{n} bigint" for n in names))
    return out.select(F.timestamp_micros("m").alias("run_ts"), "applied", *names)


def sync_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, what today's staged sync does to it, for auditing a run before or after it.

    ``action``: 'insert' (new key), 'update' (key in both; ``changed_columns``
    lists the payload and advisor columns whose value changes, NULL equal to
    NULL), 'reactivate' (an inactive key that returns; changed columns too) or
    'deactivate' (an active key missing from the extract).  Keys that stay
    inactive are not listed.  No rows when the run would be rejected.
    """
    t = load_inputs(spark, base_dir)
    run = first_run(t["hr_extract"])
    rows, report = stage(extract_at(t["hr_extract"], run), t["advisor_links"])
    cols = S.PAYLOAD_COLUMNS + ["advisor_id"]
    if not report.staged_ok:
        return spark.createDataFrame([], "officer_code string, action string, "
                                         "changed_columns array<string>")
    src = rows.select(key_of(S.KEY).alias("_k"), F.lit(True).alias("_s"),
                      *[F.col(c).alias("s_" + c) for c in cols])
    tgt = t["personnel_current"].select(
        key_of(S.KEY).alias("_k"), F.col(S.STATUS).alias("_st"),
        *[(F.col(c).cast("smallint") if c == "officer_type" else F.col(c)).alias("t_" + c)
          for c in cols])
    j = src.join(tgt, "_k", "full")
    in_s, in_t = F.col("_s").isNotNull(), F.col("_st").isNotNull()
    diffs = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("s_" + c).eqNullSafe(F.col("t_" + c)), F.lit(c)) for c in cols])))
    action = (F.when(in_s & ~in_t, "insert")
              .when(in_s & (F.col("_st") == S.INACTIVE), "reactivate")
              .when(in_s, "update")
              .when(F.col("_st") == S.ACTIVE, "deactivate"))
    empty = F.array().cast("array<string>")
    return (j.select(pad_key("_k", S.KEY_WIDTH).alias(S.KEY), action.alias("action"),
                     F.when(in_s & in_t, diffs).otherwise(empty).alias("changed_columns"))
            .where(F.col("action").isNotNull()))
