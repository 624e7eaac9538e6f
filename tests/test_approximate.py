"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from wareflow.plans import feed, personnel_reports


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_keys_within_five_percent(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exact = dict(duckdb.sql(
        f"SELECT epoch_us(extract_ts), count(DISTINCT rtrim(officer_code, ' ')) "
        f"FROM '{base}/hr_extract.parquet' GROUP BY 1").fetchall())
    rows = dict(duckdb.sql(
        f"SELECT epoch_us(extract_ts), count(*) FROM '{base}/hr_extract.parquet' GROUP BY 1").fetchall())
    got = personnel_reports.approx_distinct_keys(spark, base).selectExpr(
        "unix_micros(extract_ts) AS m", "approx_keys", "rows").collect()
    assert {r.m for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_keys - exact[r.m]) <= 0.05 * exact[r.m]
        assert r.rows == rows[r.m]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_body_length_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    lengths = duckdb.sql(f"""
        SELECT coalesce(e.kind, 'unregistered') AS kind, length(r.body) AS len
        FROM (SELECT DISTINCT response_id, url, body FROM '{base}/feed_responses.parquet'
              WHERE body IS NOT NULL) r
        LEFT JOIN '{base}/feed_endpoints.parquet' e ON e.url = r.url""").fetchall()
    by_kind: dict[str, list[int]] = {}
    for kind, n in lengths:
        by_kind.setdefault(kind, []).append(n)
    got = {r.kind: r for r in feed.body_size_quantiles(spark, base).collect()}
    assert set(got) == set(by_kind)
    for kind, values in by_kind.items():
        values.sort()
        n = len(values)
        assert got[kind].n == n
        for q, v in ((0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)):
            target = math.ceil(q * n)
            # ranks (1-based) that the returned value occupies among the sorted lengths
            lo = next(i for i, x in enumerate(values, 1) if x == v)
            hi = max(i for i, x in enumerate(values, 1) if x == v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (kind, q)
