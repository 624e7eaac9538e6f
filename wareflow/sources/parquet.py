"""Parquet readers with declared schemas.

Every source is read with an explicit ``StructType`` so that a changed or
damaged file fails loudly instead of silently changing types.  Filters and
projections applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wareflow import schemas

# Declared schema of each landed table, by table name.
DECLARED = {
    "hr_extract": schemas.HR_EXTRACT,
    "personnel_current": schemas.PERSONNEL_STORED,
    "advisor_links": schemas.ADVISOR_LINKS,
    "feed_endpoints": schemas.FEED_ENDPOINTS,
    "feed_responses": schemas.FEED_RESPONSES,
    "daily_case_stat": schemas.DAILY_CASE_STAT,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table at ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return read_table(spark, table_path(base_dir, name), DECLARED[name])
