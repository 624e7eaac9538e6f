"""wareflow: warehouse table loading on Spark.

Keeps keyed warehouse tables in step with full source snapshots (upserts,
soft deletes, audit timestamps), enriches and recodes rows, enforces column
types, required columns and unique keys, and turns JSON counter feeds into
typed, append-only tables, in batch or incrementally with Structured
Streaming.

Layout:
  sources/    readers and writers: Parquet, JDBC, HTTP fetch, tables that keep earlier states
  functions/  column expressions: key padding, type conformance, JSON fields
  operators/  DataFrame -> DataFrame building blocks: merge, checks, ids
  plans/      the personnel and feed jobs built from the operators
  streaming/  incremental feed ingest and landing de-duplication
"""

__version__ = "0.1.0"
