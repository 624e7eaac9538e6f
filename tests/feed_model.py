"""Brute-force, row-at-a-time model of the feed rules, for tests only.

Uses Python's own JSON parser and exact decimals, independently of the
Spark column expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

FIELDS = ["txn_date", "new_case", "total_case", "new_case_excludeabroad",
          "total_case_excludeabroad", "new_death", "total_death", "new_recovered",
          "total_recovered", "update_date"]
COUNTERS = FIELDS[1:9]
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}\Z", re.ASCII)
TS_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\Z", re.ASCII)
NUM_RE = re.compile(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\Z", re.ASCII)
BANGKOK = ZoneInfo("Asia/Bangkok")
UTC = dt.timezone.utc


def parse(body):
    try:
        return True, json.loads(body, parse_float=Decimal)
    except (ValueError, TypeError):
        return False, None


def to_date(v):
    if not isinstance(v, str) or not DATE_RE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def to_instant(v):
    if not isinstance(v, str):
        return None
    m = TS_RE.match(v)
    if not m:
        return None
    frac = (m.group(3) or "")[:7].ljust(7, "0") if m.group(3) else ""
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{frac}")
    except ValueError:
        return None
    off = m.group(4)
    if off is None:
        return base.replace(tzinfo=BANGKOK).astimezone(UTC)
    if off == "Z":
        return base.replace(tzinfo=UTC)
    sign = -1 if off[0] == "-" else 1
    digits = off[1:].replace(":", "")
    hours, minutes = int(digits[:2]), int(digits[2:] or 0)
    tz = dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes))
    return base.replace(tzinfo=tz).astimezone(UTC)


def to_counter(v):
    """(ok, value) for one counter."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and NUM_RE.match(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return False, None
    else:
        return False, None
    r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if not -2**31 <= r <= 2**31 - 1:
        return False, None
    return True, r


def convert(el):
    """Converted record, or None when the element breaks a record rule."""
    if not isinstance(el, dict) or any(k not in el for k in FIELDS):
        return None
    day = to_date(el["txn_date"])
    upd = to_instant(el["update_date"])
    if day is None or upd is None:
        return None
    out = {"txn_date": day, "updated_dt": upd}
    for c in COUNTERS:
        ok, val = to_counter(el[c])
        if not ok:
            return None
        out[c] = val
    return out


def verdict(status, body, first_only=False):
    """(verdict, n_records, converted records of an 'ok' response)."""
    valid, doc = (False, None) if body is None else parse(body)
    n = len(doc) if valid and isinstance(doc, list) else None
    if status is None or body is None:
        return "no_response", n, []
    if not 200 <= status <= 299:
        return "http_error", n, []
    if not valid:
        return "not_json", n, []
    if not isinstance(doc, list):
        return "not_array", n, []
    if not doc:
        return "empty", n, []
    elements = doc[:1] if first_only else doc
    records = [convert(el) for el in elements]
    if any(r is None for r in records):
        return "bad_record", n, []
    return "ok", n, records
