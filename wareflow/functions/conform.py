"""Conversions a warehouse insert performs implicitly.

Each function returns NULL where the warehouse would reject the value, so a
caller can both conform a column and count what could not be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.keys import _col, fits_width, key_of, pad_key
from wareflow.schemas import TableSpec

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
INT_MIN, INT_MAX = -2147483648, 2147483647


def char_n(c: Column | str, width: int) -> Column:
    """Value as stored in char(width): trailing blanks dropped, padded; NULL if too long."""
    c = _col(c)
    return F.when(fits_width(c, width), pad_key(key_of(c), width))


def in_smallint(c: Column | str) -> Column:
    """True when the value fits a smallint (NULL for NULL)."""
    c = _col(c)
    return c.between(SMALLINT_MIN, SMALLINT_MAX)


def to_smallint(c: Column | str) -> Column:
    """smallint value, NULL when NULL or out of range."""
    c = _col(c)
    return F.when(in_smallint(c), c.cast("smallint"))


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero (as the warehouse does)."""
    return F.round(_col(c), 0)


def decimal_text_to_int(c: Column | str) -> Column:
    """Integer column value of a decimal text, NULL if not a number or outside int.

    Spark's integer cast truncates 1.5 to 1; the warehouse rounds it to 2, so
    the text goes through a wide decimal and ``round`` first.
    """
    d = round_half_away(_col(c).try_cast("decimal(38,18)"))
    return F.when(d.between(INT_MIN, INT_MAX), d.cast("int"))


_INT_RANGES = {
    T.ByteType: (-128, 127),
    T.ShortType: (SMALLINT_MIN, SMALLINT_MAX),
    T.IntegerType: (INT_MIN, INT_MAX),
}


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``df`` to a table spec the way a warehouse insert would.

    ``char(n)`` columns are padded (NULL when too long), integer columns are
    rounded half away from zero and range-checked, other columns are cast
    with ``try_cast``.  A column the input omits takes the spec's default
    (a Column), else NULL; a column present with NULL stays NULL.  Adds
    ``_rejected``: the names of the columns whose non-NULL value could not
    be stored, plus required columns that are NULL.  Rows with a non-empty
    ``_rejected`` must not be loaded.
    """
    out, problems = [], []
    for f in spec.schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
        else:
            src = spec.defaults.get(f.name, F.lit(None).cast(f.dataType))
        if f.name in spec.char_widths:
            v = char_n(src, spec.char_widths[f.name])
        elif type(f.dataType) in _INT_RANGES:
            lo, hi = _INT_RANGES[type(f.dataType)]
            d = round_half_away(src.try_cast("decimal(38,18)"))
            v = F.when(d.between(lo, hi), d.cast(f.dataType))
        else:
            v = src.try_cast(f.dataType)
        out.append(v.alias(f.name))
        lost = src.isNotNull() & v.isNull()
        if f.name in spec.required:
            lost = lost | src.isNull()
        problems.append(F.when(lost, F.lit(f.name)))
    return df.select(*out, F.array_compact(F.array(*problems)).alias("_rejected"))
