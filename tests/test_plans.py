"""Plan shape: filters reach the scan, no Python outside the fetch, no Cartesian products."""

from __future__ import annotations

import pytest

from wareflow.__main__ import jobs
from wareflow.plans import feed, personnel, personnel_reports
from wareflow.plans.personnel import extract_at, first_run, load_inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_filter_is_pushed_to_the_scan(spark, data_dir):
    t = load_inputs(spark, f"{data_dir}/sf0.001")
    run = first_run(t["hr_extract"])
    plan = plan_of(extract_at(t["hr_extract"], run).select("officer_code"))
    assert "PushedFilters: [IsNotNull(extract_ts), EqualTo(extract_ts," in plan
    assert "ReadSchema: struct<officer_code:string,extract_ts:timestamp>" in plan


@pytest.mark.parametrize("job", [
    personnel.staged_state, personnel_reports.snapshot_changes, personnel_reports.personnel_history,
    personnel_reports.headcount_by_unit, personnel_reports.snapshot_quarantine,
    feed.area_daily_counts, feed.rolling_new_cases, feed.feed_coverage_gaps, feed.cumulative_check,
    feed.feed_body_validation, feed.backdated_records,
])
def test_jobs_stay_in_the_jvm_and_avoid_cartesian_products(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_latest_row_per_key_is_an_aggregate_not_a_window(spark, data_dir):
    plan = plan_of(personnel_reports.latest_per_key(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan
    assert "partial_max" in plan


ALL_JOBS = sorted(n for n in jobs() if n != "http_fetch")


@pytest.mark.parametrize("name", ALL_JOBS)
def test_every_job_plan_is_jvm_only_and_join_safe(spark, data_dir, name):
    df = jobs()[name](spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
