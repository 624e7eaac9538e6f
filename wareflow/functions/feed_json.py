"""Column functions over landed feed responses.

A feed body should be a JSON array of flat objects, each carrying the ten
keys in ``schemas.FEED_FIELDS``.  The parser is Spark's own:

* The body is parsed inside another array with a last element of ours behind
  it.  Spark stops after the first complete value, so only this shows text that
  follows the body's own; single quotes and ``NaN`` are no JSON either.
* ``from_json(..., 'array<string>')`` splits the array and keeps each element's
  JSON text.  Bare numbers are put in quotes first, which keeps them as written.
* ``from_json(element, 'map<string,string>')`` turns an object into a map
  whose values are the decoded strings or the numbers as written.  A key
  holding JSON ``null`` is present with a NULL value, so a missing key and a
  ``null`` stay distinguishable; a non-object element gives NULL.

Validation runs per response with higher-order functions (``forall`` over
the elements), so no shuffle is needed to decide whether a response loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.functions.conform import decimal_text_to_int
from wareflow.functions.keys import _col
from wareflow.schemas import COUNTERS, FEED_FIELDS

DEFAULT_SOURCE_TZ = "Asia/Bangkok"

# Formats a record's text fields must follow.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
SHORT_INT_TEXT = r"^-?[0-9]{1,9}\z"
TIME_PART = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Fields of a converted record.
RECORD_FIELDS = ["txn_date", *COUNTERS, "updated_dt"]

# Verdicts, in the order the rules are checked.
VERDICTS = ["no_response", "http_error", "not_json", "not_array", "empty", "bad_record", "ok"]


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number outside of strings, with all that stands before it since the last one.
BARE_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# A string that may hold an object's text, where an element or a key can stand.
STRING_LIKE_OBJECT = r'[\[,]\s*+"(?:\s|\\[nrt])*+(?:\{|\\u)'


def json_array(body: Column | str) -> Column:
    """JSON text of each element, or NULL when the body is not a JSON array.

    Numbers in it stand in quotes, as written.  An element that is a string is given decoded,
    or as NULL where that could be taken for an object.
    """
    body = _col(body)
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), "array<array<string>>", STRICT)
    quoted = F.regexp_replace(body, BARE_NUMBER, '$1"$2"')
    elements = F.from_json(quoted, "array<string>", STRICT)
    kinds = F.try_parse_json(body).cast("array<variant>")
    objects = F.transform(elements, lambda x, i: F.when(
        F.schema_of_variant(F.get(kinds, i)).startswith("OBJECT"), x))
    return F.when((F.size(framed) == 2) & F.get(framed, 0).isNotNull(),
                  F.when(body.rlike(STRING_LIKE_OBJECT), objects).otherwise(elements))


def is_json(body: Column | str, arr: Column | None = None) -> Column:
    """True when the body is well-formed JSON of any kind (``arr``: its parsed array, if known)."""
    framed = F.from_json(F.concat(F.lit("["), _col(body), F.lit(',"end"]')), "array<string>", STRICT)
    well_formed = F.coalesce(F.size(framed) == 2, F.lit(False))
    return well_formed if arr is None else arr.isNotNull() | well_formed


def element_maps(arr: Column) -> Column:
    """Each element as a ``map<string,string>``; NULL for non-object elements."""
    return F.transform(arr, lambda x: F.from_json(x, "map<string,string>"))


def update_instant(text: Column, source_tz: str = DEFAULT_SOURCE_TZ) -> Column:
    """Instant of an ``update_date`` text.

    A text with an offset is that instant; one without is wall-clock time in
    ``source_tz``.  The result does not depend on the session time zone.
    """
    return (F.when(text.rlike(TIME_PART + OFFSET_SUFFIX), text.try_cast("timestamp"))
            .otherwise(F.concat(text, F.lit(f" {source_tz}")).try_cast("timestamp")))


def txn_date(text: Column) -> Column:
    """Date of a 'YYYY-MM-DD' text; NULL for any other form or an impossible date."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def counter_value(text: Column) -> Column:
    """Counter as int: the number rounded half away from zero; NULL if unusable."""
    return (F.when(text.rlike(SHORT_INT_TEXT), text.try_cast("int"))  # most are; decimals take longer
            .when(text.rlike(NUMBER_TEXT), decimal_text_to_int(text)))


def checked_records(maps: Column, source_tz: str = DEFAULT_SOURCE_TZ) -> Column:
    """Each element as a struct of its converted fields and ``ok``: whether it satisfies every record rule.

    The element must be an object holding all ten keys; ``txn_date`` a real
    'YYYY-MM-DD' date; ``update_date`` a date, a space or 'T', a time with
    optional fraction and optional offset; each counter JSON null, a number,
    or a string holding a decimal number, that rounds into int range.  Each
    field is converted once, for the rules and for the loaded record.
    """
    def checked(r: Column) -> Column:
        m = r["m"]
        ok = r["txn_date"].isNotNull() & r["updated_dt"].isNotNull() & m["update_date"].rlike(TIMESTAMP_TEXT)
        for c in COUNTERS:  # a value that was converted had its key
            ok = ok & (r[c].isNotNull() | (m[c].isNull() & F.map_contains_key(m, F.lit(c))))
        return F.struct(*[r[c].alias(c) for c in RECORD_FIELDS], F.coalesce(ok, F.lit(False)).alias("ok"))

    converted = F.transform(maps, lambda m: F.struct(m.alias("m"), *converted_fields(m, source_tz)))
    return F.transform(converted, checked)


def response_verdict(status: Column | str, body: Column | str, *, first_only: bool = False,
                     source_tz: str = DEFAULT_SOURCE_TZ, check_status: bool = True,
                     arr: Column | None = None, records: Column | None = None) -> Column:
    """First rule a landed response breaks, or 'ok'.

    ``first_only`` checks only element 0, for loaders that read nothing else.
    ``arr`` and ``records`` may pass columns already holding ``json_array(body)``
    and ``checked_records`` of its elements, so the body is parsed once per row.
    """
    status, body = _col(status), _col(body)
    arr = json_array(body) if arr is None else arr
    records = checked_records(element_maps(arr), source_tz) if records is None else records
    if first_only:
        records_ok = F.coalesce(F.try_element_at(records, F.lit(1))["ok"], F.lit(False))
    else:
        records_ok = F.forall(records, lambda r: r["ok"])
    if check_status:
        verdict = (F.when(status.isNull() | body.isNull(), F.lit("no_response"))
                   .when(~status.between(200, 299), F.lit("http_error")))
    else:
        verdict = F.when(body.isNull(), F.lit("no_response"))
    return (verdict
            .when(arr.isNull() & ~is_json(body, arr), F.lit("not_json"))
            .when(arr.isNull(), F.lit("not_array"))
            .when(F.size(arr) == 0, F.lit("empty"))
            .when(~records_ok, F.lit("bad_record"))
            .otherwise(F.lit("ok")))


def raw_fields(m: Column) -> list[Column]:
    """The ten feed fields as text (NULL for JSON null or an absent key), plus ``missing``."""
    cols = [m[k].alias(k) for k in FEED_FIELDS]
    missing = sum((F.when(F.map_contains_key(m, F.lit(k)), 0).otherwise(1)
                   for k in FEED_FIELDS), F.lit(0))
    return cols + [missing.cast("int").alias("missing")]


def converted_fields(m: Column, source_tz: str = DEFAULT_SOURCE_TZ) -> list[Column]:
    """The record converted to the counter table's column types."""
    return ([txn_date(m["txn_date"]).alias("txn_date")]
            + [counter_value(m[c]).alias(c) for c in COUNTERS]
            + [update_instant(m["update_date"], source_tz).alias("updated_dt")])


# -- record operators over a column of bodies --------------------------------
def parse_records(df: DataFrame, column: str) -> DataFrame:
    """Add ``records``: the body as ``array<map<string,string>>``; NULL when not a JSON array."""
    return df.withColumn("records", element_maps(json_array(column)))


def first_record(df: DataFrame, column: str) -> DataFrame:
    """Add ``record``: element 0 of the body's array as a map (NULL for ``[]`` or a non-array)."""
    return df.withColumn("record", F.try_element_at(element_maps(json_array(column)), F.lit(1)))


def explode_records(df: DataFrame, column: str) -> DataFrame:
    """One row per element of the body's array, with ``pos`` and ``record``; ``[]`` gives none."""
    return df.select("*", F.posexplode(element_maps(json_array(column))).alias("pos", "record"))


def extract_fields(df: DataFrame, column: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Read named keys of a record map into columns (``{json_key: column_name}``).

    Adds ``missing_keys``: the keys absent from the record (a present key
    holding JSON ``null`` gives a NULL value and is not missing).
    """
    mapping = mapping or {k: ("updated_dt" if k == "update_date" else k) for k in FEED_FIELDS}
    m = F.col(column)
    missing = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.map_contains_key(m, F.lit(k)), F.lit(False)), F.lit(k))
        for k in mapping]))
    return df.select("*", *[m[k].alias(name) for k, name in mapping.items()],
                     missing.alias("missing_keys"))
