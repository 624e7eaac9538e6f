"""Properties of the snapshot merge on generated inputs, against a dictionary model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import T0, T1, by_key, dim_row, dimension
from wareflow import schemas as S
from wareflow.operators.merge import merge_snapshot, update_all
from wareflow.functions.instants import ts_lit

T2 = T1 + dt.timedelta(days=1)
KEYS = [f"K{i}" for i in range(8)]

snapshots = st.fixed_dictionaries({
    "target": st.dictionaries(st.sampled_from(KEYS),
                              st.tuples(st.sampled_from(["A", "I"]), st.sampled_from(["x", "y", None])),
                              max_size=6),
    "source": st.dictionaries(st.sampled_from(KEYS), st.sampled_from(["x", "y", "z", None]),
                              max_size=6),
})


def frames(spark, case):
    target = dimension(spark, [dim_row(k, status=s, last_name_en=v)
                               for k, (s, v) in case["target"].items()])
    source = spark.createDataFrame(
        [(k.ljust(8), v) for k, v in case["source"].items()],
        "officer_code string, last_name_en string")
    return target, source


def model(case):
    out = {}
    for k, (status, v) in case["target"].items():
        out[k.ljust(8)] = {"status": "I", "value": v, "created": T0, "updated": T0}
    for k, v in case["source"].items():
        prev = out.get(k.ljust(8))
        out[k.ljust(8)] = {"status": "A", "value": v, "created": prev["created"] if prev else T1,
                           "updated": T1}
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(case=snapshots)
def test_merge_properties(spark, case):
    target, source = frames(spark, case)
    state = merge_snapshot(target, source, run_ts=T1, schema=S.PERSONNEL)
    rows = by_key(state)
    # keys unique and none lost
    assert state.count() == len(rows) == len(set(case["target"]) | set(case["source"]))
    # the dictionary model
    want = model(case)
    got = {k: {"status": r["record_status"], "value": r["last_name_en"],
               "created": r["created_dt"], "updated": r["updated_dt"]} for k, r in rows.items()}
    assert got == want
    # active keys are exactly the source keys; every row carries the run time
    assert {k for k, r in rows.items() if r["record_status"] == "A"} == \
        {k.ljust(8) for k in case["source"]}
    assert all(r["data_updated_dt"] == T1 for r in rows.values())
    # applying the same snapshot again at the same time changes nothing
    again = merge_snapshot(state, source, run_ts=T1, schema=S.PERSONNEL)
    assert by_key(again) == rows
    # fused soft delete == mark every row inactive, then a plain upsert
    marked = update_all(target, {S.STATUS: F.lit("I"), "data_updated_dt": ts_lit(T1)})
    two_step = merge_snapshot(marked, source, run_ts=T1, schema=S.PERSONNEL, soft_delete=False)
    assert by_key(two_step) == rows
    # a later run never changes creation times of existing keys
    later = by_key(merge_snapshot(state, source, run_ts=T2, schema=S.PERSONNEL))
    assert all(later[k]["created_dt"] == r["created_dt"] for k, r in rows.items())
