"""Text hygiene checks for names and national ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wareflow.functions.keys import _col

# Characters that are invisible or look like a plain space: zero-width
# space, zero-width non-joiner, zero-width joiner, byte-order mark and
# no-break space.
INVISIBLE_CHARS = "\u200b\u200c\u200d\ufeff\u00a0"

WHITESPACE = r"[ \t\n\r\f\x0B]"


def edge_space(c: Column | str) -> Column:
    """Value starts or ends with white space."""
    return _col(c).rlike(f"^{WHITESPACE}|{WHITESPACE}$")


def double_space(c: Column | str) -> Column:
    """Value holds two white space characters in a row."""
    return _col(c).rlike(f"{WHITESPACE}{WHITESPACE}")


def has_invisible(c: Column | str) -> Column:
    """Value holds a zero-width or no-break character."""
    return _col(c).rlike("[" + INVISIBLE_CHARS + "]")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only U+0020)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def idcard_reason(c: Column | str) -> Column:
    """NULL for a well-formed 13-digit id (or NULL); else 'separators' or 'malformed'.

    Never returns the value itself, so reports built on it expose no ids.
    """
    c = _col(c)
    digits_only = F.regexp_replace(c, "[- ]", "")
    return (F.when(c.isNull() | c.rlike(r"^[0-9]{13}\z"), F.lit(None).cast("string"))
            .when(digits_only.rlike(r"^[0-9]{13}\z"), F.lit("separators"))
            .otherwise(F.lit("malformed")))
