"""Replays of the sync over every extract, against a row-by-row dictionary model."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import duckdb
import pytest

from tests.compare import spark_rows
from wareflow import schemas as S
from wareflow.functions.instants import to_micros
from wareflow.plans import dimension_states, personnel

RECODE = {"Z": "S", "S": "C"}


def _k(code):
    return None if code is None else code.rstrip(" ")


def _pad(k):
    return k if len(k) >= 8 else k.ljust(8)


def _fetch(base, table):
    rel = duckdb.sql(f"SELECT * FROM '{base}/{table}.parquet'")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def model_replay(base, *variants):
    """Apply the given jobs, in this order, for each extract."""
    hr, links, current = (_fetch(base, t) for t in ("hr_extract", "advisor_links", "personnel_current"))
    link_map = defaultdict(list)
    for r in links:
        if r[S.KEY] is not None:
            link_map[_k(r[S.KEY])].append(r["advisor_id"])
    state = {_k(r[S.KEY]): dict(r) for r in current}
    for r in state.values():
        for c in S.AUDIT_COLUMNS:
            r[c] = to_micros(r[c])
    runs = []
    for ts, variant in product(sorted({r["extract_ts"] for r in hr}), variants):
        run = to_micros(ts)
        ex = [r for r in hr if r["extract_ts"] == ts]
        bad = any(r[S.KEY] is None or len(_k(r[S.KEY])) > 8
                  or (r["officer_type"] is not None and not -32768 <= r["officer_type"] <= 32767)
                  for r in ex)
        if variant == "staged":
            per_key = Counter(_k(r[S.KEY]) for r in ex)
            bad = bad or any(n * max(1, len(link_map.get(k, []))) > 1 for k, n in per_key.items())
        if bad:
            runs.append((run, False, 0, 0, 0, 0,
                         sum(r[S.STATUS] == "I" for r in state.values()), len(state)))
            continue
        source = {}
        for r in sorted(ex, key=lambda r: r["row_no"]):
            row = {c: r[c] for c in S.PAYLOAD_COLUMNS}
            if variant == "staged":
                row["campus_code"] = RECODE.get(row["campus_code"], row["campus_code"])
                row["advisor_id"] = (link_map.get(_k(r[S.KEY])) or [None])[0]
            source[_k(r[S.KEY])] = row
        inserted = sum(k not in state for k in source)
        updated = sum(k in state for k in source)
        reactivated = sum(k in state and state[k][S.STATUS] == "I" for k in source)
        deactivated = sum(k not in source and r[S.STATUS] == "A" for k, r in state.items())
        for k, r in state.items():
            if k not in source:
                r[S.STATUS], r["data_updated_dt"] = "I", run
        for k, row in source.items():
            old = state.get(k)
            new = dict(row)
            new[S.KEY] = _pad(k)
            if variant == "direct":
                new["advisor_id"] = old["advisor_id"] if old else None
            new["created_dt"] = old["created_dt"] if old else run
            new["updated_dt"] = new["data_updated_dt"] = run
            new[S.STATUS] = "A"
            state[k] = new
        runs.append((run, True, inserted, updated, reactivated, deactivated,
                     sum(r[S.STATUS] == "I" for r in state.values()), len(state)))
    final = Counter(tuple(r[c] for c in S.DIMENSION_COLUMNS) for r in state.values())
    return final, Counter(runs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("variant", ["staged", "direct"])
def test_replay_matches_model(spark, data_dir, scale, variant):
    base = f"{data_dir}/{scale}"
    final, runs = model_replay(base, variant)
    state, dimension = personnel._replay(spark, base, variant, None)
    assert spark_rows(state)[1] == final
    if variant == "staged":
        assert spark_rows(personnel.run_log(dimension))[1] == runs


def test_replay_resumes_after_the_last_recorded_run(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    ws = str(tmp_path / "ws")
    first, dim = personnel._replay(spark, base, "direct", ws)
    versions = len(dim.batches())
    again, _ = personnel._replay(spark, base, "direct", ws)
    assert len(dim.batches()) == versions  # nothing re-applied
    assert spark_rows(again)[1] == spark_rows(first)[1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_both_daily_jobs_share_one_table(spark, data_dir, tmp_path, scale):
    base, ws = f"{data_dir}/{scale}", str(tmp_path / "ws")
    final, runs = model_replay(base, "direct", "staged")
    for day in sorted({r["extract_ts"] for r in _fetch(base, "hr_extract")}):
        state = dimension_states.sync_daily(spark, base, run_ts=day, workspace=ws)
    assert spark_rows(state)[1] == final
    dimension = dimension_states._dimension(spark, "", ws)
    assert spark_rows(personnel.run_log(dimension))[1] == runs
    states = dimension.states()
    again = dimension_states.sync_daily(spark, base, run_ts=day, workspace=ws)
    assert spark_rows(again)[1] == final and dimension.states() == states
