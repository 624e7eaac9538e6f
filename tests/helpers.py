"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wareflow import schemas as S

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 2, 1, tzinfo=UTC)


def person(code, campus="B", row_no=1, extract_ts=T1, **values) -> dict:
    """One extract row; payload columns default to simple invented values."""
    row = {c: f"{c}-{code}" for c in S.PAYLOAD_COLUMNS}
    row.update(officer_type=1, active_flag="Y", campus_code=campus)
    row.update(values)
    row.update(officer_code=code, extract_ts=extract_ts, row_no=row_no)
    return row


def dim_row(code, advisor=None, status="A", campus="B", ts=T0, **values) -> dict:
    row = person(code, campus=campus, **values)
    row.update(advisor_id=advisor, created_dt=ts, updated_dt=ts, data_updated_dt=ts,
               record_status=status)
    return row


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def extract(spark, rows):
    return frame(spark, rows, S.HR_EXTRACT)


def dimension(spark, rows):
    return frame(spark, rows, S.PERSONNEL_STORED)


def advisors(spark, pairs):
    return spark.createDataFrame(pairs, S.ADVISOR_LINKS)


def by_key(df: DataFrame) -> dict:
    """Rows keyed by officer_code, timestamps as aware UTC datetimes."""
    from pyspark.sql import functions as F
    cols = [F.unix_micros(c).alias(c) if c in S.AUDIT_COLUMNS else F.col(c) for c in df.columns]
    out = {}
    for r in df.select(*cols).collect():
        d = r.asDict()
        for c in S.AUDIT_COLUMNS:
            if c in d and d[c] is not None:
                d[c] = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=d[c])
        out[d[S.KEY]] = d
    return out
