"""Projection, recoding, constants and audit columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The staged sync's campus-code remap, applied once: Z becomes S, S becomes C.
CAMPUS_RECODE = {"Z": "S", "S": "C"}


def project(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` in order and bind them by position to ``names``."""
    out = df.select(*columns)
    return out.toDF(*names) if names is not None else out


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact-match remap in one pass; unmapped values and NULL pass through.

    One pass means a value produced by one rule is never fed to another, so
    with {'Z': 'S', 'S': 'C'} a 'Z' ends as 'S', never 'C'.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None
               else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def with_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add literal columns: ``{name: (value, type)}``; a None value gives a typed NULL."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def stamp(df: DataFrame, columns: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    """Set audit timestamp columns to the run time.

    ``run_ts`` is read once by the caller, so every row of a run gets the same
    instant (``current_timestamp()`` would change between actions).
    """
    return df.withColumns({c: F.lit(run_ts).cast("timestamp") for c in columns})


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the caller omitted; a column that is present is kept, NULLs included."""
    missing = {n: v for n, v in defaults.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df
