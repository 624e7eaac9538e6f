"""Feed validation and loading on hand-made bodies, and against a brute-force model."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import feed_model as ref
from wareflow import schemas as S
from wareflow.functions.instants import to_micros
from wareflow.plans import feed
from wareflow.sources.tables import Table

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 2, 1, tzinfo=UTC)


def record(**overrides):
    """One feed record with invented counter values."""
    rec = {"txn_date": "2024-01-30", "new_case": 5, "total_case": 100,
           "new_case_excludeabroad": 4, "total_case_excludeabroad": 90, "new_death": 0,
           "total_death": 3, "new_recovered": 2, "total_recovered": 80,
           "update_date": "2024-01-30 07:30:00"}
    rec.update(overrides)
    return {k: v for k, v in rec.items() if v is not ...}


def responses(spark, bodies, status=200):
    t = dt.datetime(2024, 1, 31, tzinfo=UTC)
    rows = [(i + 1, "https://feed.example/a", t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i),
             status, "application/json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, S.FEED_RESPONSES)


def verdicts(spark, bodies, first_only=False, status=200):
    df = feed.classify(responses(spark, bodies, status), first_only=first_only)
    return [r.verdict for r in df.orderBy("response_id").collect()]


# The bodies below are made up for the test; several are deliberately malformed.
@pytest.mark.parametrize("body,all_verdict,first_verdict", [
    (json.dumps([record(), record(txn_date="2024-01-31")]), "ok", "ok"),
    ("[]", "empty", "empty"),
    ("not json at all", "not_json", "not_json"),
    ('[{"txn_date": "2024-01-30"', "not_json", "not_json"),
    (json.dumps(record()), "not_array", "not_array"),
    (json.dumps([record(new_case=...)]), "bad_record", "bad_record"),
    (json.dumps([record(), record(new_case=...)]), "bad_record", "ok"),
    (json.dumps([record(new_death=None)]), "ok", "ok"),
    (json.dumps([record(txn_date=None)]), "bad_record", "bad_record"),
    (json.dumps([record(update_date=None)]), "bad_record", "bad_record"),
    (json.dumps([record(extra="ignored", more={"a": 1})]), "ok", "ok"),
    (json.dumps([record(new_case="12")]), "ok", "ok"),
    (json.dumps([record(new_case="12abc")]), "bad_record", "bad_record"),
    (json.dumps([record(total_case=3000000000)]), "bad_record", "bad_record"),
    (json.dumps([record(update_date="2024-01-30T07:30:00+07:00")]), "ok", "ok"),
    (json.dumps([record(update_date="30/01/2024 07:30")]), "bad_record", "bad_record"),
    (json.dumps([record(txn_date="2024-02-30")]), "bad_record", "bad_record"),
    (json.dumps([7, record()]), "bad_record", "bad_record"),
    (json.dumps([record()]) + " trailing", "not_json", "not_json"),
    ('{"a": 1} trailing', "not_json", "not_json"),
    ('"just a string"', "not_array", "not_array"),
    ("12.5", "not_array", "not_array"),
    (" [ ] ", "empty", "empty"),
])
def test_feed_body_rules(spark, body, all_verdict, first_verdict):
    assert verdicts(spark, [body]) == [all_verdict]
    assert verdicts(spark, [body], first_only=True) == [first_verdict]


def test_status_rules(spark):
    body = json.dumps([record()])
    assert verdicts(spark, [body], status=503) == ["http_error"]
    assert verdicts(spark, [None]) == ["no_response"]
    assert verdicts(spark, [body], status=None) == ["no_response"]


def test_conversion_rounds_half_away_from_zero_and_reads_bangkok_time(spark):
    body = json.dumps([record(new_case=2.5, new_death=-2.5, total_death="7.5",
                              update_date="2024-01-30 07:00:00"),
                       record(update_date="2024-01-30T07:00:00+00:00")])
    df = feed.classify(responses(spark, [body]))
    rows = feed.explode_records(df, ["response_id"]).orderBy("pos").collect()
    assert (rows[0].new_case, rows[0].new_death, rows[0].total_death) == (3, -3, 8)
    assert rows[0].updated_dt.replace(tzinfo=None) == dt.datetime(2024, 1, 30, 0, 0)
    assert rows[1].updated_dt.replace(tzinfo=None) == dt.datetime(2024, 1, 30, 7, 0)


def _counter(spark, tmp_path, name="stat"):
    return Table(spark, str(tmp_path / name), S.DAILY_CASE_STAT)


def test_load_appends_every_record_with_continuing_ids(spark, tmp_path):
    counter = _counter(spark, tmp_path)
    bodies = [json.dumps([record(), record(txn_date="2024-01-31")]), "[]", json.dumps([record()])]
    first = feed.load_batch(responses(spark, bodies), counter, None, RUN, batch_id="a")
    assert sorted(r.id for r in first.collect()) == [1, 2, 3]
    # the same bodies again are appended again, with new ids
    again = feed.load_batch(responses(spark, bodies), counter, None, RUN, batch_id="b")
    assert sorted(r.id for r in again.collect()) == [4, 5, 6]
    assert counter.read().count() == 6


def test_load_first_only_takes_element_zero(spark, tmp_path):
    counter = _counter(spark, tmp_path)
    bodies = [json.dumps([record(), record(new_case=...)])]
    out = feed.load_batch(responses(spark, bodies), counter, None, RUN, first_only=True)
    assert out.count() == 1


def test_rejected_responses_are_quarantined(spark, tmp_path):
    counter, quarantine = _counter(spark, tmp_path), Table(spark, str(tmp_path / "q"),
                                                           S.FEED_QUARANTINE)
    bodies = [json.dumps([record()]), "oops", "[]"]
    feed.load_batch(responses(spark, bodies), counter, quarantine, RUN)
    assert sorted(r.verdict for r in quarantine.read().collect()) == ["empty", "not_json"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_all_matches_brute_force_model(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    rows = duckdb.sql(
        f"SELECT DISTINCT response_id, url, fetched_at, http_status, body "
        f"FROM '{base}/feed_responses.parquet'").fetchall()
    start = duckdb.sql(f"SELECT coalesce(max(id), 0) FROM '{base}/daily_case_stat.parquet'").fetchall()[0][0]
    expected = []
    for rid, url, fetched, status, body in rows:
        verdict, _, records = ref.verdict(status, body)
        for pos, r in enumerate(records):
            expected.append(((to_micros(fetched), rid, pos), r))
    expected.sort(key=lambda x: x[0])
    want = {start + i + 1: r for i, (_, r) in enumerate(expected)}
    got = feed.ingest_all(spark, base).withColumn("updated_dt", F.unix_micros("updated_dt")).collect()
    assert len(got) == len(want)
    for row in got:
        r = want[row.id]
        assert row.txn_date == r["txn_date"]
        assert row.updated_dt == to_micros(r["updated_dt"])
        assert [row[c] for c in S.COUNTERS] == [r[c] for c in S.COUNTERS]


@pytest.mark.parametrize("scale", ["odd"])
def test_ingest_first_matches_brute_force_model(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"SELECT DISTINCT response_id, http_status, body "
                      f"FROM '{base}/feed_responses.parquet'").fetchall()
    n_ok = sum(1 for rid, st, b in rows if ref.verdict(st, b, first_only=True)[0] == "ok")
    assert feed.ingest_first(spark, base).count() == n_ok


def test_rerun_without_batch_id_appends_again(spark, tmp_path):
    counter = _counter(spark, tmp_path)
    bodies = [json.dumps([record()])]
    feed.load_batch(responses(spark, bodies), counter, None, RUN)
    feed.load_batch(responses(spark, bodies), counter, None, RUN)
    assert sorted(r.id for r in counter.read().collect()) == [1, 2]


def test_reports_from_saved_records_equal_reports_from_landing(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    saved = feed.save_records(spark, base, str(tmp_path / "records"))
    for report in (feed.area_daily_counts, feed.rolling_new_cases, feed.cumulative_check,
                   feed.counter_revisions, feed.feed_coverage_gaps, feed.endpoint_freshness,
                   feed.backdated_records):
        direct = report(spark, base).collect()
        reused = report(spark, base, records=saved).collect()
        assert sorted(map(tuple, direct)) == sorted(map(tuple, reused)), report.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_national_series_has_each_day_once(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"SELECT DISTINCT response_id, kind, fetched_at, http_status, body FROM '{base}/feed_responses.parquet' "
                      f"JOIN '{base}/feed_endpoints.parquet' USING (url) WHERE kind LIKE 'national%'").fetchall()
    best = {}
    for rid, kind, fetched, status, body in rows:
        for pos, r in enumerate(ref.verdict(status, body)[2]):
            rank = (kind == "national_today", to_micros(r["updated_dt"]), to_micros(fetched), rid, pos)
            best[r["txn_date"]] = max(best.get(r["txn_date"], ((False, 0, 0, -1, 0),)), (rank, kind, r), key=lambda b: b[0])
    got = feed.national_series(spark, base).withColumn("updated_dt", F.unix_micros("updated_dt")).sort("txn_date").collect()
    first, last = min(best), max(best)
    assert [r.txn_date for r in got] == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for row in got:
        _, kind, r = best.get(row.txn_date, (None, None, {}))
        assert row.source == kind and row.updated_dt == (r and to_micros(r["updated_dt"]) or None)
        assert [row[c] for c in S.COUNTERS] == [r.get(c) for c in S.COUNTERS]


@pytest.mark.parametrize("job", [feed.records_of, feed.national_series, feed.feed_body_validation, feed.json_all_records,
                                 feed.feed_status_summary, feed.late_landings])
def test_no_body_is_shuffled(spark, data_dir, tmp_path, capsys, job):
    for name, files in (("feed_responses", 40), ("feed_endpoints", 1)):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(files).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # so that each small file is a piece of its own
    try:
        job(spark, str(tmp_path)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    shuffles = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: (.*)$", capsys.readouterr().out, re.M)
    assert shuffles and not any("body#" in columns or "_arr#" in columns or "_maps#" in columns or "_records#" in columns for columns in shuffles)


def test_each_record_is_converted_once(spark, data_dir, capsys):
    feed.records_of(spark, f"{data_dir}/sf0.001").explain()
    assert capsys.readouterr().out.count("Asia/Bangkok") == 1
