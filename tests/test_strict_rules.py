"""What counts as JSON, as a record and as a format, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.functions.feed_json import explode_records, response_verdict, update_instant
from wareflow.functions.text import idcard_reason
from wareflow.plans import personnel
from wareflow.plans.feed import current_max_id, feed_body_validation, quarantine_report
from wareflow.sources.tables import Table

GOOD = {"txn_date": "2024-01-01", **{c: 1 for c in S.COUNTERS}, "update_date": "2024-01-01 08:00:00"}
ONE = json.dumps([GOOD])

BODIES = [
    (ONE, "ok"),
    (f" {ONE}\n", "ok"),
    (json.dumps([GOOD]).replace('"', "'"), "not_json"),
    (ONE + ONE, "not_json"),
    (ONE + " junk ]", "not_json"),
    (ONE[:-1], "not_json"),
    (ONE.replace(": 1,", ": NaN,", 1), "not_json"),
    (ONE.replace(": 1,", ": 01,", 1), "not_json"),
    ('{"a":1}{"b":2}', "not_json"),
    ("{'a':1}", "not_json"),
    ("", "not_json"),
    ("1, 2", "not_json"),
    ('{"a":1}', "not_array"),
    ("-1.5e3", "not_array"),
    (json.dumps("x" * 200_000), "not_array"),
    (json.dumps(json.dumps(GOOD)), "not_array"),
    ("[]", "empty"),
    (json.dumps([json.dumps(GOOD)]), "bad_record"),
    (json.dumps([GOOD, json.dumps(GOOD)]), "bad_record"),
    (json.dumps([1]), "bad_record"),
    ('["' + " " * 200_000 + 'x"]', "bad_record"),
    ('["' + "\\n" * 200_000 + 'x"]', "bad_record"),
    (json.dumps([{**GOOD, "txn_date": "2024-01-01\n"}]), "bad_record"),
    (json.dumps([{**GOOD, "update_date": "2024-01-01 08:00:00\n"}]), "bad_record"),
    (json.dumps([{**GOOD, "new_case": "5\n"}]), "bad_record"),
    (json.dumps([{**GOOD, "new_case": "1e3"}]), "ok"),
    (json.dumps([{**GOOD, "note": 'a "b" \\ {1, 2} -3'}]), "ok"),
]


def test_verdicts(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    got = {r.i: r.v for r in rows.select("i", response_verdict(F.lit(200), "body").alias("v")).collect()}
    assert [(b[:60], got[i]) for i, (b, _) in enumerate(BODIES)] == [(b[:60], v) for b, v in BODIES]


def test_numbers_keep_their_text(spark):
    body = '[{"a": 1.50, "b": 1E3, "c": 12345678901234567890.10, "d": "7-1", "e": -0.0, "f": null}]'
    row = explode_records(spark.createDataFrame([(body,)], "body string"), "body").first()
    assert row.record == {"a": "1.50", "b": "1E3", "c": "12345678901234567890.10", "d": "7-1", "e": "-0.0", "f": None}


def test_local_times_do_not_pass_through_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # clocks go back that night
        at = spark.createDataFrame([("2025-11-02 16:30:00",)], "t string").select(
            F.unix_seconds(update_instant(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert dt.datetime.fromtimestamp(at, dt.timezone.utc).hour == 9


def test_id_card_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("1234567890123",), ("1234567890123\n",)], "c string")
    assert [r[0] for r in df.select(idcard_reason("c")).collect()] == [None, "malformed"]


def test_ids_start_again_when_the_rows_are_gone(spark, tmp_path):
    table = Table(spark, str(tmp_path / "stat"), S.DAILY_CASE_STAT)
    table.ensure()
    rows = spark.range(1, 6).select("id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in S.DAILY_CASE_STAT.fields[1:]))
    table.append(rows, batch_id="a", meta={"max_id": 5})
    assert current_max_id(table) == 5
    table.replace(rows.where("id = 1"), batch_id="b", meta={"max_id": 1})
    assert current_max_id(table) == 1
    table.truncate()
    assert current_max_id(table) == 0


@pytest.mark.parametrize("job, replay", [(personnel.sync_staged, personnel.sync_replay_staged),
                                         (personnel.sync_direct, personnel.sync_replay_direct)])
def test_daily_runs_in_one_workspace_equal_a_replay(spark, data_dir, tmp_path, job, replay):
    base = f"{data_dir}/sf0.001"
    for day in (2, 3, 4, 5):
        state = job(spark, base, run_ts=f"2026-03-0{day}T01:00:00+00:00", workspace=str(tmp_path / "jobs"))
    assert sorted(map(str, state.collect())) == sorted(map(str, replay(spark, base).select(state.columns).collect()))


def test_quarantine_report_counts_each_rejected_response_once(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    verdicts = feed_body_validation(spark, base).where("verdict != 'ok'").groupBy("verdict").count().collect()
    for _ in range(2):  # the second time, the same responses are loaded again
        report = quarantine_report(spark, base, workspace=str(tmp_path / "jobs"))
        totals = report.groupBy("verdict").agg(F.sum("responses").alias("n")).collect()
        assert {r.verdict: r.n for r in totals} == {r["verdict"]: r["count"] for r in verdicts}
    assert report.where("first_fetched > last_fetched or day is null").count() == 0
