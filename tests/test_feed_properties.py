"""Generated feed bodies: Spark's verdicts and conversions equal the brute-force model's."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import feed_model as ref
from wareflow import schemas as S
from wareflow.functions.instants import to_micros
from wareflow.plans import feed

UTC = dt.timezone.utc
MISSING = object()

counter = st.one_of(
    st.integers(-5, 10**6), st.integers(2**31 - 3, 2**31 + 3), st.none(),
    st.decimals(min_value=-1000, max_value=1000, places=1, allow_nan=False),
    st.integers(0, 999).map(str), st.sampled_from(["12abc", "", " 7", "1e3", True]),
    st.just(MISSING))
day = st.one_of(st.dates(dt.date(2025, 1, 1), dt.date(2026, 12, 31)).map(str),
                st.sampled_from(["2026-02-30", "2026/01/01", None, 20260101]), st.just(MISSING))
stamp = st.one_of(
    st.datetimes(dt.datetime(2025, 1, 1), dt.datetime(2026, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.datetimes(dt.datetime(2025, 1, 1), dt.datetime(2026, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S+07:00")),
    st.sampled_from(["2026-01-01 07:00:00.123456", "2026-01-01", "yesterday", None]),
    st.just(MISSING))


@st.composite
def element(draw):
    if draw(st.integers(0, 30)) == 0:
        return draw(st.sampled_from([7, "text", None, [1]]))
    rec = {"txn_date": draw(day), "update_date": draw(stamp)}
    for c in S.COUNTERS:
        rec[c] = draw(counter)
    if draw(st.booleans()):
        rec["extra"] = "ignored"
    return {k: v for k, v in rec.items() if v is not MISSING}


def body_text(elements, tail):
    # made-up bodies for the test; some deliberately malformed
    text = json.dumps(elements, default=lambda d: float(d))
    return text + tail


bodies = st.lists(st.tuples(st.lists(element(), max_size=3),
                            st.sampled_from(["", "", "", " ", " junk"])), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=bodies)
def test_verdicts_and_records_match_the_model(spark, batch):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(i, "https://feed.example/x", t, t, 200, None, body_text(els, tail))
            for i, (els, tail) in enumerate(batch)]
    df = spark.createDataFrame(rows, S.FEED_RESPONSES)
    classified = feed.classify(df)
    got = {r.response_id: (r.verdict, r.n_records) for r in classified.collect()}
    records = feed.explode_records(classified, ["response_id"]) \
        .withColumn("updated_dt", F.unix_micros("updated_dt")).collect()
    got_records = {(r.response_id, r.pos): r for r in records}
    for rid, _, _, _, status, _, body in rows:
        verdict, n, recs = ref.verdict(status, body)
        assert got[rid] == (verdict, n), body
        for pos, want in enumerate(recs):
            row = got_records[(rid, pos)]
            assert row.txn_date == want["txn_date"]
            assert row.updated_dt == to_micros(want["updated_dt"])
            assert [row[c] for c in S.COUNTERS] == [want[c] for c in S.COUNTERS], body


def test_model_rounds_half_away_from_zero():
    assert ref.to_counter(Decimal("2.5")) == (True, 3)
    assert ref.to_counter(Decimal("-2.5")) == (True, -3)
