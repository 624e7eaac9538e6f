"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.instants import to_micros

TABLES = ["hr_extract", "personnel_current", "advisor_links", "feed_endpoints",
          "feed_responses", "daily_case_stat"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return to_micros(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
        for n, t in zip(names, types))
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    return names, Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} rows only in SQL, e.g. {list(only_d)[:3]}")
    return sum(s_rows.values())
