"""Fixed-width character keys.

The warehouse stores staff codes as ``char(8)``: values are blank-padded,
trailing blanks are ignored when comparing, and longer values are rejected.
Spark strings do none of this, so keys are compared through ``key_of``
(trailing spaces removed) and written through ``pad_key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_of(c: Column | str) -> Column:
    """Comparison form of a char(n) value: trailing spaces removed.

    Only U+0020 is removed; leading blanks, tabs and case still count.
    """
    return F.rtrim(_col(c))


def pad_key(c: Column | str, width: int) -> Column:
    """Blank-pad to ``width``; values already that long are kept whole."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.rpad(c, width, " "))


def fits_width(c: Column | str, width: int) -> Column:
    """True when the value, without trailing spaces, fits in char(width)."""
    return F.length(key_of(c)) <= width
