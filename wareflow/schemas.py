"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas, never inferred.  The personnel
tables follow the warehouse's column order: the key, 26 payload columns,
then the advisor, the three audit timestamps and the record status.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Personnel payload columns in warehouse order (everything between the key
# and the advisor column).
PAYLOAD_COLUMNS = [
    "officer_type",
    "prefix_name_th", "first_name_th", "middle_name_th", "last_name_th",
    "prefix_name_en", "first_name_en", "middle_name_en", "last_name_en",
    "officer_status_code", "officer_status_desc",
    "active_flag",
    "idcard",
    "campus_code", "campus_name_th", "campus_name_en",
    "faculty_code", "faculty_name_th", "faculty_name_en",
    "department_code", "department_name_th", "department_name_en",
    "project_code", "project_name_th", "project_name_en",
    "nontri_account",
]

NAME_COLUMNS = [
    "prefix_name_th", "first_name_th", "middle_name_th", "last_name_th",
    "prefix_name_en", "first_name_en", "middle_name_en", "last_name_en",
]

KEY = "officer_code"
KEY_WIDTH = 8          # officer_code is char(8) in the warehouse
FLAG_WIDTH = 1         # active_flag is char(1)
AUDIT_COLUMNS = ["created_dt", "updated_dt", "data_updated_dt"]
STATUS = "record_status"
ACTIVE, INACTIVE = "A", "I"

# Columns of the dimension after the key and payload.
DIMENSION_TAIL = ["advisor_id", "created_dt", "updated_dt", "data_updated_dt", "record_status"]
STAGING_COLUMNS = [KEY] + PAYLOAD_COLUMNS + ["advisor_id"]
DIMENSION_COLUMNS = [KEY] + PAYLOAD_COLUMNS + DIMENSION_TAIL


def _payload_fields(type_code: T.DataType) -> list[T.StructField]:
    return [T.StructField("officer_type", type_code)] + [
        T.StructField(c, T.StringType()) for c in PAYLOAD_COLUMNS[1:]]


# Daily full extract of the personnel source view, as landed.
HR_EXTRACT = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + _payload_fields(T.IntegerType())
    + [T.StructField("extract_ts", T.TimestampType()),
       T.StructField("row_no", T.LongType())])

# The personnel dimension as stored on disk (officer_type widened to int by
# the landing format; conformed to smallint by the jobs).
PERSONNEL_STORED = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + _payload_fields(T.IntegerType())
    + [T.StructField("advisor_id", T.StringType()),
       T.StructField("created_dt", T.TimestampType()),
       T.StructField("updated_dt", T.TimestampType()),
       T.StructField("data_updated_dt", T.TimestampType()),
       T.StructField(STATUS, T.StringType())])

# The personnel dimension as the sync writes it.
PERSONNEL = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + _payload_fields(T.ShortType())
    + [T.StructField("advisor_id", T.StringType()),
       T.StructField("created_dt", T.TimestampType()),
       T.StructField("updated_dt", T.TimestampType()),
       T.StructField("data_updated_dt", T.TimestampType()),
       T.StructField(STATUS, T.StringType())])

# Staging table of the staged sync: key, payload and advisor.
STAGING = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + _payload_fields(T.ShortType())
    + [T.StructField("advisor_id", T.StringType())])

ADVISOR_LINKS = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("advisor_id", T.StringType()),
])

FEED_ENDPOINTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name_th", T.StringType()),
    T.StructField("area_name_en", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The ten keys every feed record must carry, in payload order.
FEED_FIELDS = [
    "txn_date",
    "new_case", "total_case",
    "new_case_excludeabroad", "total_case_excludeabroad",
    "new_death", "total_death",
    "new_recovered", "total_recovered",
    "update_date",
]
COUNTERS = FEED_FIELDS[1:9]

DAILY_CASE_STAT = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("txn_date", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField("updated_dt", T.TimestampType()),
       T.StructField("data_updated_dt", T.TimestampType())])

# Rejected feed responses, kept with the rule they broke.
FEED_QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("n_records", T.IntegerType()),
])

# One row per sync run of a replay.
SYNC_RUNS = T.StructType([
    T.StructField("extract_ts", T.TimestampType()),
    T.StructField("applied", T.BooleanType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("reactivated", T.LongType()),
    T.StructField("deactivated", T.LongType()),
    T.StructField("inactive_after", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


@dataclass(frozen=True)
class TableSpec:
    """Storage rules of a warehouse table that Parquet cannot enforce."""

    schema: T.StructType
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    char_widths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


STAGING_SPEC = TableSpec(STAGING, keys=(KEY,), required=(KEY,),
                         char_widths={KEY: KEY_WIDTH, "active_flag": FLAG_WIDTH})
PERSONNEL_SPEC = TableSpec(PERSONNEL, keys=(KEY,), required=(KEY,),
                           char_widths={KEY: KEY_WIDTH})
DAILY_CASE_STAT_SPEC = TableSpec(DAILY_CASE_STAT, keys=("id",),
                                 required=("id", "txn_date", "updated_dt", "data_updated_dt"))
