"""Streaming ingest across restarts and replays; fetching with an injected transport."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.sources.http import append_to_landing, as_landed, fetch, read_raw_bodies
from wareflow.sources.tables import Table
from wareflow.streaming.ingest import (batch_loader, start_incremental_ingest,
                                       start_landing_dedup, streamed_rows)

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 31, tzinfo=UTC)


def body(day):
    """A one-record feed body with invented counters."""
    return json.dumps([{"txn_date": day, "new_case": 1, "total_case": 2,
                        "new_case_excludeabroad": 1, "total_case_excludeabroad": 2,
                        "new_death": 0, "total_death": 0, "new_recovered": 1,
                        "total_recovered": 1, "update_date": f"{day} 08:00:00"}])


def landed(spark, rows):
    return spark.createDataFrame(
        [(rid, "https://feed.example/a", T + dt.timedelta(hours=rid), T + dt.timedelta(hours=rid, minutes=5),
          200, "application/json", b) for rid, b in rows], S.FEED_RESPONSES)


def test_stream_loads_each_response_once_across_restarts(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    counter = Table(spark, str(tmp_path / "stat"), S.DAILY_CASE_STAT)
    # run 1: responses 1, 2 and a copy of 2 in a separate file (each write is one file,
    # so files arrive in write order)
    landed(spark, [(1, body("2024-01-01")), (2, body("2024-01-02"))]).coalesce(1) \
        .write.mode("append").parquet(landing)
    landed(spark, [(2, body("2024-01-02"))]).coalesce(1).write.mode("append").parquet(landing)
    start_incremental_ingest(spark, landing, counter, None, ckpt, max_files_per_trigger=1).awaitTermination()
    assert streamed_rows(counter).count() == 2
    # run 2 (restart): another copy of 1 and a new response 3
    landed(spark, [(1, body("2024-01-01")), (3, body("2024-01-03"))]).coalesce(1) \
        .write.mode("append").parquet(landing)
    start_incremental_ingest(spark, landing, counter, None, ckpt).awaitTermination()
    rows = streamed_rows(counter).orderBy("id").collect()
    assert [str(r.txn_date) for r in rows] == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert [r.id for r in rows] == [1, 2, 3]


def test_replayed_batch_adds_nothing(spark, tmp_path):
    counter = Table(spark, str(tmp_path / "stat"), S.DAILY_CASE_STAT)
    counter.ensure()
    load = batch_loader(counter, None, clock=lambda: T)
    batch = landed(spark, [(1, body("2024-01-01"))])
    load(batch, 0)
    load(batch, 0)
    assert counter.read().count() == 1


def test_landing_dedup_stream(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    landed(spark, [(1, "a"), (2, "b")]).write.mode("append").parquet(landing)
    start_landing_dedup(spark, landing, out, ckpt).awaitTermination()
    landed(spark, [(2, "b"), (3, None)]).write.mode("append").parquet(landing)
    start_landing_dedup(spark, landing, out, ckpt).awaitTermination()
    got = spark.read.schema(S.FEED_RESPONSES).parquet(out)
    assert sorted(r.response_id for r in got.collect()) == [1, 2, 3]


def fake_transport(url, timeout):
    """Invented responses standing in for real endpoints."""
    if url.endswith("/down"):
        return None, None, None, "TimeoutError: timed out"
    if url.endswith("/error"):
        return 503, "text/html", "<html>unavailable</html>", None
    return 200, "application/json", body("2024-01-05"), None


def test_fetch_lands_every_outcome(spark):
    urls = spark.createDataFrame([("https://feed.example/ok",), ("https://feed.example/down",),
                                  ("https://feed.example/error",)], "url string")
    out = as_landed(fetch(urls, transport=fake_transport), T)
    rows = {r.url.rsplit("/", 1)[1]: r for r in out.collect()}
    assert rows["ok"].http_status == 200 and rows["ok"].body.startswith("[")
    assert rows["down"].http_status is None and rows["down"].body is None
    assert rows["error"].http_status == 503
    assert out.select("response_id").distinct().count() == 3
    assert out.where(F.col("landed_at").isNull()).count() == 0


def test_fetched_responses_land_and_stream(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    urls = spark.createDataFrame([("https://feed.example/ok",), ("https://feed.example/error",)],
                                 "url string")
    append_to_landing(as_landed(fetch(urls, transport=fake_transport), T), landing)
    counter = Table(spark, str(tmp_path / "stat"), S.DAILY_CASE_STAT)
    quarantine = Table(spark, str(tmp_path / "q"), S.FEED_QUARANTINE)
    start_incremental_ingest(spark, landing, counter, quarantine, ckpt).awaitTermination()
    assert streamed_rows(counter).count() == 1
    assert [r.verdict for r in quarantine.read().collect()] == ["http_error"]


class StopsAfterCommit(Table):
    """A counter table whose process ends right after its first append."""

    def append(self, *args, **kwargs):
        super().append(*args, **kwargs)
        raise RuntimeError("stopped")


def test_stream_restarts_after_a_stop_between_both_commits(spark, tmp_path):
    landing, ckpt, stat = (str(tmp_path / n) for n in ("landing", "ckpt", "stat"))
    landed(spark, [(1, body("2024-01-01")), (2, body("2024-01-02"))]).write.parquet(landing)
    with pytest.raises(StreamingQueryException):
        start_incremental_ingest(spark, landing, StopsAfterCommit(spark, stat, S.DAILY_CASE_STAT), None,
                                 ckpt).awaitTermination()
    counter = Table(spark, stat, S.DAILY_CASE_STAT)
    start_incremental_ingest(spark, landing, counter, None, ckpt).awaitTermination()
    assert counter.read().count() == 2
    landed(spark, [(2, body("2024-01-02")), (3, body("2024-01-03"))]).write.mode("append").parquet(landing)
    start_incremental_ingest(spark, landing, counter, None, ckpt).awaitTermination()
    assert sorted(r.id for r in counter.read().collect()) == [1, 2, 3]


def test_two_streams_fill_one_table(spark, tmp_path):
    counter = Table(spark, str(tmp_path / "stat"), S.DAILY_CASE_STAT)
    for name, day in (("a", "2024-01-01"), ("b", "2024-01-02")):
        landed(spark, [(1, body(day))]).write.parquet(str(tmp_path / name))
        start_incremental_ingest(spark, str(tmp_path / name), counter, None,
                                 str(tmp_path / f"ckpt-{name}")).awaitTermination()
    assert counter.read().count() == 2


def test_raw_body_files_are_read_whole(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # made-up bodies for the test, one pretty-printed over several lines
    (folder / "a.json").write_text(json.dumps(json.loads(body("2024-01-01")), indent=2))
    (folder / "b.json").write_text(body("2024-01-02"))
    rows = read_raw_bodies(spark, str(folder)).collect()
    assert len(rows) == 2
    assert all(json.loads(r.body)[0]["new_case"] == 1 for r in rows)
