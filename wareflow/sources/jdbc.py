"""Relational sources and targets over JDBC.

Reads are split into parallel partitions.  A numeric, roughly uniform column
can drive Spark's own range split (``partition_column`` with bounds).
String keys such as staff codes cannot, so ``hash_predicates`` builds one
WHERE clause per bucket of a database-side hash of the key; each partition
then reads a disjoint slice and the union is the whole table.

A partitioned read runs as several queries at slightly different moments.
For a full snapshot that drives soft deletes, a row missed by every slice
would be marked inactive, so point all slices at one consistent snapshot
(for example a flashback or snapshot-isolation clause in ``table``).

Writes replace a whole table (``truncate`` keeps its definition and grants)
or append; ``batchsize`` rows go per round trip and ``num_partitions``
bounds the concurrent connections.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wareflow import schemas as S
from wareflow.sources.tables import conform_to


def hash_predicates(hash_expr: str, buckets: int) -> list[str]:
    """One predicate per bucket of ``hash_expr`` (a database expression giving 0..buckets-1).

    Rows whose expression is NULL belong to the first bucket.

    Example for an Oracle key: ``hash_predicates("ORA_HASH(officer_code, 15)", 16)``.
    """
    return [f"{hash_expr} = {i}" + f" OR {hash_expr} IS NULL" * (i == 0) for i in range(buckets)]


def read_jdbc(spark: SparkSession, url: str, table: str, *, schema: T.StructType | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None, fetch_size: int = 10000,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``predicates`` each one becomes a partition; with
    ``partition_column`` Spark splits [lower_bound, upper_bound) into
    ``num_partitions`` strides; otherwise one partition reads everything.
    A declared ``schema`` is applied by name, so the source's own types
    never leak into the jobs.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if schema is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    renamed = df.select(*[df[lower[f.name.lower()]].alias(f.name) for f in schema.fields])
    return conform_to(renamed, schema)


def read_personnel_source(spark: SparkSession, url: str, hr_view: str, advisor_view: str, *,
                          key_hash: str, buckets: int,
                          properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The personnel extract and advisor views, read in ``buckets`` parallel slices each."""
    preds = hash_predicates(key_hash, buckets)
    hr_cols = T.StructType([f for f in S.HR_EXTRACT.fields
                            if f.name not in ("extract_ts", "row_no")])
    return {
        "hr_extract": read_jdbc(spark, url, hr_view, schema=hr_cols, predicates=preds,
                                properties=properties),
        "advisor_links": read_jdbc(spark, url, advisor_view, schema=S.ADVISOR_LINKS,
                                   predicates=preds, properties=properties),
    }


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               batch_size: int = 10000, num_partitions: int | None = None,
               properties: Mapping[str, str] | None = None) -> None:
    """Append to, or replace (``mode='overwrite'``, truncating), a database table."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if mode == "overwrite":
        props["truncate"] = "true"
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def export_warehouse(personnel: DataFrame, counter_rows: DataFrame, url: str, *,
                     personnel_table: str, counter_table: str,
                     properties: Mapping[str, str] | None = None) -> None:
    """Publish the synced dimension (replacing the table) and new counter rows (appended).

    Both inputs should be materialised states (read back from their
    tables), so a failure part-way can be retried without recomputation.
    """
    write_jdbc(conform_to(personnel, S.PERSONNEL), url, personnel_table, mode="overwrite",
               properties=properties)
    write_jdbc(conform_to(counter_rows, S.DAILY_CASE_STAT), url, counter_table, mode="append",
               properties=properties)
