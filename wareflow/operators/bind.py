"""Evaluate expensive expressions once per row.

Catalyst inlines a column's defining expression into every place that reads
it when it collapses projections or pushes a filter below them.  For a JSON
parse read by a verdict, a filter and an explosion, that means parsing the
same body dozens of times.  ``bind`` computes the expressions inside a
one-row generator (``inline`` of a one-element array of structs); generator
outputs are plain attributes that no rule copies back, so each expression is
evaluated exactly once per row and downstream code reads its result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``df`` plus the given columns, each computed once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
