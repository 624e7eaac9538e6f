"""The stored personnel dimension over time: daily runs on one table, comparing states, removing old ones.

Every applied sync stores a new numbered state; number 0 is what the dimension was first filled with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.functions.instants import Instant, collect_instants, to_micros
from wareflow.functions.keys import key_of, pad_key
from wareflow.plans.personnel import extract_at, fill_dimension, load_inputs, recorded_sync, replay_syncs
from wareflow.session import new_workspace
from wareflow.sources.tables import Table

COMPARED_COLUMNS = [*S.PAYLOAD_COLUMNS, "advisor_id", S.STATUS]


def _dimension(spark: SparkSession, label: str, workspace: str | None) -> Table:
    return Table(spark, f"{workspace or new_workspace(spark, label)}/personnel", S.PERSONNEL)


def _replayed(spark: SparkSession, base_dir: str, label: str, workspace: str | None) -> Table:
    """The dimension after the staged sync of every extract, with all its states."""
    dimension = _dimension(spark, label, workspace)
    t = load_inputs(spark, base_dir)
    replay_syncs(t["hr_extract"], t["personnel_current"], variant="staged", dimension=dimension,
                 advisors=t["advisor_links"])
    return dimension


def sync_daily(spark: SparkSession, base_dir: str, run_ts: Instant | None = None,
               workspace: str | None = None) -> DataFrame:
    """Both daily jobs on one lasting table: the direct sync of an extract, then its staged sync.

    ``run_ts`` names the extract of the day; without it, every extract is applied in time order.  The table in
    ``workspace`` is filled from ``personnel_current`` if it is absent, and each job starts from what the one before
    it stored.  A job whose checks fail leaves the table as it found it, so an extract with repeated keys still
    comes in by the direct sync.  ``run_log`` tells for each run and job whether it was applied.
    """
    t = load_inputs(spark, base_dir)
    dimension = _dimension(spark, "sync-daily", workspace)
    fill_dimension(dimension, t["personnel_current"])
    runs = collect_instants(t["hr_extract"], "extract_ts") if run_ts is None else [to_micros(run_ts)]
    for run in runs:
        extract = extract_at(t["hr_extract"], run)
        for job in ("direct", "staged"):
            recorded_sync(dimension, f"{run}-{job}", extract, run, job, t["advisor_links"])
    return dimension.read()


def compare_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells that differ between two states of the dimension, with both values as text.

    One row for each key and compared column (audit times don't count).  A key that a state lacks counts as NULL
    in every column; NULL equals NULL.  ``change`` says whether the key was added, removed or changed.
    """
    def side(state: DataFrame, name: str) -> DataFrame:
        cells = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED_COLUMNS])
        return state.select(key_of(S.KEY).alias("_k"), cells.alias(name))

    both = side(before, "_old").join(side(after, "_new"), "_k", "full")
    cells = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"),
                           F.col(f"_new.{c}").alias("new_value")) for c in COMPARED_COLUMNS]),
        lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed"))
    return both.select(pad_key("_k", S.KEY_WIDTH).alias(S.KEY), change.alias("change"), F.inline(cells))


def dimension_diff(spark: SparkSession, base_dir: str, from_state: int = 0, to_state: int | None = None,
                   workspace: str | None = None) -> DataFrame:
    """What differs between two stored states of the dimension; by default the first and the newest."""
    dimension = _replayed(spark, base_dir, "dimension-diff", workspace)
    return compare_states(dimension.read(from_state), dimension.read(to_state))


def upkeep(table: Table, keep: int = 1) -> DataFrame:
    """Remove all but the newest ``keep`` states of a table; returns one row for each state ever stored.

    ``run_ts`` is the run that stored it (NULL where none was recorded), ``rows`` how many rows it held then, and
    ``readable`` whether it is still there.
    """
    table.remove_states(keep)
    readable, rows, held = set(table.states()), [], 0
    for state, kind, about in table.history():
        held = about["rows"] + (held if kind == "append" else 0)
        rows.append((state, about.get("run"), held, state in readable))
    found = table.spark.createDataFrame(rows, "state bigint, run bigint, rows bigint, readable boolean")
    return found.select("state", F.timestamp_micros("run").alias("run_ts"), "rows", "readable")


def table_upkeep(spark: SparkSession, base_dir: str, keep: int = 1, workspace: str | None = None) -> DataFrame:
    """Sync every extract, then remove superseded states of the dimension with their files."""
    return upkeep(_replayed(spark, base_dir, "table-upkeep", workspace), keep)
