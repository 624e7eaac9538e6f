"""Not-null and unique-key checks that Parquet tables cannot enforce.

The report functions return DataFrames, so they run distributed and scale
with the data.  The ``require_*`` forms run one small action and raise
before anything is written.  Error messages carry counts and key names
only, never row values, since rows hold personal data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """A batch breaks a table rule; nothing was written."""


def null_violations(df: DataFrame, columns: Sequence[str], ref: Column | str,
                    source: str) -> DataFrame:
    """One row per (row, required column) that is NULL: source_table, row_ref, column_name."""
    ref = F.col(ref) if isinstance(ref, str) else ref
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(ref.cast("bigint").alias("row_ref"),
                      F.explode(F.array_compact(checks)).alias("column_name"))
            .select(F.lit(source).alias("source_table"), "row_ref", "column_name"))


def duplicate_keys(df: DataFrame, keys: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """Keys (NULLs ignored) on two or more rows, with their row count ``n``.

    A grouped count with map-side partial aggregation: a key holding a large
    share of the rows is counted in every partition first, so no task ever
    holds all of its rows.
    """
    cols = [k.alias(n) for k, n in zip(keys, names)]
    not_null = None
    for n in names:
        cond = F.col(n).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.select(*cols).where(not_null)
            .groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ConstraintError`` (with counts only) when a required column holds NULL."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise ConstraintError(f"NULL in required columns: {bad}")


def require_unique(df: DataFrame, keys: Sequence[Column], names: Sequence[str]) -> None:
    """Raise ``ConstraintError`` (with a count only) when a key occurs twice."""
    n = duplicate_keys(df, keys, names).count()
    if n:
        raise ConstraintError(f"{n} duplicate values of key ({', '.join(names)})")
