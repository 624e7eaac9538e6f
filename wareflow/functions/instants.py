"""Run times as exact instants.

A run stamps one instant on every row it writes.  Python datetimes are
ambiguous (naive values are read in the machine's zone when turned into
Spark literals, and collected timestamps come back in it), so run times
travel as microseconds since the epoch and become literals through
``timestamp_micros``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

Instant = dt.datetime | str | int


def to_micros(value: Instant) -> int:
    """Microseconds since the epoch.

    Accepts an aware datetime, a naive datetime (read as UTC), an ISO text
    (read as UTC unless it carries an offset) or an int already in micros.
    """
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    delta = value - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def to_datetime(value: Instant) -> dt.datetime:
    """Aware UTC datetime of an instant."""
    return _EPOCH + dt.timedelta(microseconds=to_micros(value))


def ts_lit(value: Instant) -> Column:
    """Timestamp literal of an instant, independent of any time zone setting."""
    return F.timestamp_micros(F.lit(to_micros(value)).cast("bigint"))


def collect_instants(df: DataFrame, column: str) -> list[int]:
    """Distinct non-NULL values of a timestamp column, ascending, as micros.

    For small dimensions only (such as the run times of an extract table).
    """
    rows = (df.where(F.col(column).isNotNull())
            .select(F.unix_micros(F.col(column)).alias("m")).distinct().orderBy("m").collect())
    return [r["m"] for r in rows]


def min_instant(df: DataFrame, column: str) -> int | None:
    """Earliest value of a timestamp column, in micros (None when empty)."""
    row = df.agg(F.min(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None else row["m"]


def max_instant(df: DataFrame, column: str) -> int | None:
    """Latest value of a timestamp column, in micros (None when empty)."""
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None else row["m"]
