"""Warehouse tables that keep their earlier states.

A table is a folder with one Parquet folder for each write (``rows/state=<n>``) and a small Parquet
table, ``log``, with a row for each finished write.  The log row is written last, so readers never see half a
write, and a failed one leaves the table as it was; what it left behind is overwritten by the next write.
A replaced table can be read while its successor is written, and every state can be read until
``remove_states`` gives it up.  A table has one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``kind``: 'replace' and 'append' add a state, 'note' records a batch without rows, 'remove' ends a state's
# readability, and 'clear' says that its files are gone.
LOG = {"state": "bigint", "kind": "string", "batch": "string", "meta": "string"}

Meta = dict | Callable[[], dict] | None


def conform_to(df: DataFrame, schema: T.StructType, by_position: bool = False) -> DataFrame:
    """Select and cast ``df`` to ``schema``: by name, or by position."""
    if by_position:
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"positional load needs {len(schema.fields)} columns, got {len(df.columns)}")
        df = df.toDF(*schema.names)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Table:
    """A table of ``schema`` in the folder ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._has_log = False

    # -- what has been written -------------------------------------------------
    def log(self) -> list[Row]:
        """One row for each finished write, oldest first; none if there is no table."""
        if not self._has_log:  # Spark creates it only where there is none
            self._entry(0, "", None, {}).limit(0).write.mode("ignore").parquet(f"{self.location}/log")
            self._has_log = True
        rows = self.spark.read.schema(", ".join(f"{c} {t}" for c, t in LOG.items())).parquet(f"{self.location}/log").coalesce(1).collect()
        order = {"remove": 1, "clear": 2}
        return sorted(rows, key=lambda r: (order.get(r.kind, 0), r.state, r.kind != "note"))

    def _record(self, state: int, kind: str, batch: str | None = None, meta: dict | None = None) -> None:
        self._entry(state, kind, batch, meta or {}).write.mode("append").parquet(f"{self.location}/log")

    def _entry(self, state: int, kind: str, batch: str | None, meta: dict) -> DataFrame:
        values = (state, kind, batch, json.dumps(meta, sort_keys=True))
        return self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(t).alias(c) for v, (c, t) in zip(values, LOG.items(), strict=True)])

    def _nothing(self) -> DataFrame:
        """No rows of the table's schema."""
        return self.spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    @staticmethod
    def _writes(log: list[Row]) -> list[Row]:
        return [r for r in log if r.kind in ("replace", "append")]

    def _folder(self, state: int) -> str:
        return f"{self.location}/rows/state={state}"

    def exists(self) -> bool:
        """True once the table was created."""
        return bool(self.log())

    def states(self) -> list[int]:
        """Numbers of the states that can be read, oldest first."""
        log = self.log()
        removed = {r.state for r in log if r.kind == "remove"}
        return [r.state for r in self._writes(log) if r.state not in removed]

    def batches(self) -> dict[str, dict]:
        """Finished batches and what was recorded for each."""
        return {r.batch: json.loads(r.meta) for r in self.log() if r.batch is not None}

    def history(self) -> list[tuple[int, str, dict]]:
        """Every state ever stored, removed ones included: number, 'replace' or 'append', and what was recorded."""
        return [(r.state, r.kind, json.loads(r.meta)) for r in self._writes(self.log())]

    def current_meta(self) -> list[dict]:
        """What was recorded with the writes that the current rows come from."""
        log = self.log()
        parts = self._parts(log, None)
        return [json.loads(r.meta) for r in self._writes(log) if r.state in parts]

    # -- reading ---------------------------------------------------------------
    def _parts(self, log: list[Row], state: int | None) -> list[int]:
        """The writes that hold the rows of a state: the last replacement and what was appended to it."""
        parts: list[int] = []
        for r in self._writes(log):
            if state is None or r.state <= state:
                parts = [r.state] if r.kind == "replace" else [*parts, r.state]
        return parts

    def _rows(self, parts: Sequence[int]) -> DataFrame:
        if not parts:
            return self._nothing()
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def read(self, state: int | None = None) -> DataFrame:
        """The current rows, or those of an earlier state that was not removed."""
        log = self.log()
        if state is not None and state not in {r.state for r in self._writes(log)}.difference(
                r.state for r in log if r.kind == "remove"):
            raise ValueError(f"{self.location} has no state {state}, or it was removed")
        return self._rows(self._parts(log, state))

    def read_batches(self, batch_ids: Sequence[str]) -> DataFrame:
        """Rows that the given batches added."""
        return self._rows([r.state for r in self._writes(self.log()) if r.batch in set(batch_ids)])

    # -- writing ---------------------------------------------------------------
    def _write(self, df: DataFrame, kind: str, by_position: bool, batch_id: str | None, meta: Meta,
               log: list[Row] | None = None) -> int:
        state = max((r.state for r in self._writes(self.log() if log is None else log)), default=-1) + 1
        written = Observation()
        rows = conform_to(df, self.schema, by_position).observe(written, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(self._folder(state))
        self._record(state, kind, batch_id, {**written.get, **((meta() if callable(meta) else meta) or {})})
        return state

    def ensure(self, initial: DataFrame | None = None) -> bool:
        """Create the table if absent, with the rows of ``initial``; an existing table is left as it is.

        Returns True when this call created the table.
        """
        if self.exists():
            return False
        self.replace(self._nothing() if initial is None else initial)
        return True

    def replace(self, df: DataFrame, by_position: bool = False,
                batch_id: str | None = None, meta: Meta = None) -> int:
        """Make ``df`` the whole content; returns the new state's number.

        ``df`` may read the table itself.  ``meta`` is recorded together with the new content or not at all; a
        function is called for it once the rows are written.
        """
        return self._write(df, "replace", by_position, batch_id, meta)

    def truncate(self) -> None:
        """Remove every row; the table and its record of batches stay."""
        self.replace(self._nothing())

    def append(self, df: DataFrame, batch_id: str | None = None,
               by_position: bool = False, meta: dict | None = None) -> bool:
        """Add ``df``'s rows; existing rows stay.

        A ``batch_id`` that was appended before adds nothing, so a replayed batch is harmless.  Returns
        False when skipped.
        """
        log = self.log()
        if batch_id is not None and any(r.batch == batch_id for r in log):
            return False
        self._write(df, "append", by_position, batch_id, meta, log)
        return True

    def record(self, batch_id: str, meta: dict) -> None:
        """Record a batch that changes no rows (e.g. a rejected run)."""
        self._record(max((r.state for r in self._writes(self.log())), default=-1), "note", batch_id, meta)

    # -- giving up earlier states ------------------------------------------------
    def remove_states(self, keep: int = 1) -> list[int]:
        """Give up all but the newest ``keep`` states; returns the numbers of those removed by this call.

        Rows that only removed states hold are gone from the disk afterwards, as is what a failed write left.
        States become unreadable first and lose their files then, so that an interrupted call harms no kept
        state, and the next one completes it.
        """
        if keep < 1:
            raise ValueError("the current state has to stay")
        self.ensure()
        log, states = self.log(), self.states()
        gone = states[:-keep]
        for state in gone:
            self._record(state, "remove")
        needed = {part for state in states[-keep:] for part in self._parts(log, state)}
        cleared = {r.state for r in log if r.kind == "clear"}
        nothing = self._nothing()
        for r in self._writes(log):
            if r.state not in needed | cleared:
                nothing.write.mode("overwrite").parquet(self._folder(r.state))
                self._record(r.state, "clear")
        nothing.write.mode("overwrite").parquet(self._folder(states[-1] + 1))  # where a failed write may have left files
        return gone


# -- table operations as functions ------------------------------------------
def ensure_table(spark: SparkSession, location: str, schema: T.StructType,
                 initial: DataFrame | None = None) -> Table:
    """CREATE TABLE IF NOT EXISTS: an existing table keeps its rows and definition."""
    table = Table(spark, location, schema)
    table.ensure(initial)
    return table


def truncate(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Remove every row; the table itself stays."""
    Table(spark, location, schema).truncate()


def replace(df: DataFrame, location: str, schema: T.StructType, by_position: bool = True) -> None:
    """Truncate and bulk-load, binding columns by position by default."""
    Table(df.sparkSession, location, schema).replace(df, by_position=by_position)


def append(df: DataFrame, location: str, schema: T.StructType,
           batch_id: str | None = None) -> bool:
    """Add rows, keeping existing ones; a repeated ``batch_id`` adds nothing."""
    return Table(df.sparkSession, location, schema).append(df, batch_id=batch_id)


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Current content of a table, with its declared schema."""
    return Table(spark, location, schema).read()
