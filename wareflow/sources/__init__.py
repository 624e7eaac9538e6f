"""Readers and writers: Parquet, JDBC, HTTP fetch and tables that keep earlier states."""

from wareflow.sources.parquet import read_named, read_table, table_path
from wareflow.sources.tables import Table, conform_to

__all__ = ["Table", "conform_to", "read_named", "read_table", "table_path"]
