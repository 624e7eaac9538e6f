"""Tables that keep earlier states, and dense surrogate ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wareflow.operators.ids import assign_ids
from wareflow.sources.tables import Table

SCHEMA = "id bigint, v string"


def _table(spark, tmp_path, name="t"):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    return Table(spark, str(tmp_path / name), schema)


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_ensure_creates_once_and_never_alters(spark, tmp_path):
    t = _table(spark, tmp_path)
    assert t.ensure() is True
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    assert t.ensure() is False
    assert _rows(t) == [(1, "a")]


def test_append_keeps_rows_and_skips_a_replayed_batch(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.ensure()
    assert t.append(spark.createDataFrame([(1, "a")], SCHEMA), batch_id="b1")
    assert not t.append(spark.createDataFrame([(1, "a")], SCHEMA), batch_id="b1")
    assert t.append(spark.createDataFrame([(2, "b")], SCHEMA))
    assert _rows(t) == [(1, "a"), (2, "b")]


def test_replace_and_truncate(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    t.replace(spark.createDataFrame([(3, "c")], SCHEMA))
    assert _rows(t) == [(3, "c")]
    t.truncate()
    assert _rows(t) == []


def test_replace_can_read_the_table_it_replaces(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    t.replace(t.read().withColumn("id", F.col("id") + 10))
    assert _rows(t) == [(11, "a")]


def test_positional_load(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.replace(spark.createDataFrame([(5, "x")], "a bigint, b string"), by_position=True)
    assert _rows(t) == [(5, "x")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.createDataFrame([("x", "y")], "id string, v string").select(
        F.col("id").cast("int").alias("id"), "v")  # ANSI cast fails while writing
    with pytest.raises(Exception):
        t.replace(bad)
    assert _rows(t) == [(1, "a")]


def test_a_new_table_can_start_with_existing_rows(spark, tmp_path):
    existing = spark.createDataFrame([(7, "z")], SCHEMA)
    t = _table(spark, tmp_path)
    assert t.ensure(existing)
    t.append(spark.createDataFrame([(8, "w")], SCHEMA))
    assert not t.ensure(existing)
    assert _rows(t) == [(7, "z"), (8, "w")]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ids_are_dense_and_follow_the_order(spark, partitions):
    # one value of ``grp`` holds a third of the rows, as a hot key would
    df = spark.range(3000).select(
        (F.col("id") * 7919 % 3000).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("grp"))
    out = assign_ids(df, ["grp", "k"], start=41, num_partitions=partitions).collect()
    ordered = sorted(out, key=lambda r: (r.grp, r.k))
    assert [r.id for r in ordered] == list(range(42, 42 + 3000))


def test_the_plan_does_not_grow_with_the_partitions(spark):
    sizes = [assign_ids(spark.range(300), ["id"], 0, id_col="n", num_partitions=n)._jdf.queryExecution().optimizedPlan().toString().count("\n")
             for n in (2, 40)]
    assert sizes[0] == sizes[1]


def test_ids_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert assign_ids(df, ["k"], start=5).count() == 0


def test_merging_small_files_keeps_rows_and_replay_protection(spark, tmp_path):
    t = _table(spark, tmp_path)
    for i in range(4):
        t.append(spark.createDataFrame([(i, "x")], SCHEMA), batch_id=f"b{i}")
    t.replace(t.read().coalesce(1))
    assert _rows(t) == [(i, "x") for i in range(4)]
    assert not t.append(spark.createDataFrame([(0, "x")], SCHEMA), batch_id="b0")


def test_earlier_states_stay_readable(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.append(spark.createDataFrame([(1, "a")], SCHEMA))
    first = t.replace(spark.createDataFrame([(2, "b")], SCHEMA))
    t.append(spark.createDataFrame([(3, "c")], SCHEMA))
    assert t.states() == [0, 1, 2]
    assert [sorted(tuple(r) for r in t.read(n).collect()) for n in t.states()] == [[(1, "a")], [(2, "b")], [(2, "b"), (3, "c")]]
    assert first == 1


def _holds(folder, text):
    """Whether any file below a folder holds the text."""
    return any(text.encode() in f.read_bytes() for f in folder.rglob("*") if f.is_file())


def test_removed_states_are_gone_from_the_disk(spark, tmp_path):
    t = _table(spark, tmp_path)
    for i in range(4):
        t.replace(spark.createDataFrame([(i, f"person-{i}")], SCHEMA))
    assert _holds(tmp_path, "person-1")
    assert t.remove_states(keep=9) == []
    assert t.remove_states(keep=2) == [0, 1]
    assert t.states() == [2, 3] and _rows(t) == [(3, "person-3")]
    assert [r.v for r in t.read(2).collect()] == ["person-2"]
    assert not _holds(tmp_path, "person-0") and not _holds(tmp_path, "person-1")
    with pytest.raises(ValueError):
        t.read(1)
    assert t.remove_states(keep=2) == []
    with pytest.raises(ValueError):
        t.remove_states(keep=0)


def test_appended_rows_outlive_the_states_they_came_with(spark, tmp_path):
    t = _table(spark, tmp_path)
    for i in range(3):
        t.append(spark.createDataFrame([(i, f"row-{i}")], SCHEMA))
    assert t.remove_states() == [0, 1]
    assert _rows(t) == [(i, f"row-{i}") for i in range(3)]


class Interrupted(Table):
    """A table whose process ends before any file is cleared."""

    def _record(self, state, kind, batch=None, meta=None):
        if kind == "clear":
            raise InterruptedError
        super()._record(state, kind, batch, meta)


def test_an_interrupted_removal_harms_no_kept_state_and_is_completed(spark, tmp_path):
    t = _table(spark, tmp_path)
    for i in range(3):
        t.replace(spark.createDataFrame([(i, f"person-{i}")], SCHEMA))
    with pytest.raises(InterruptedError):
        Interrupted(spark, t.location, t.schema).remove_states()
    assert t.states() == [2] and _rows(t) == [(2, "person-2")] and _holds(tmp_path, "person-1")
    assert t.remove_states() == []
    assert _rows(t) == [(2, "person-2")] and not _holds(tmp_path, "person-1")


def test_what_a_failed_write_left_is_removed(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.append(spark.createDataFrame([(1, "kept")], SCHEMA))
    spark.createDataFrame([(2, "leftover")], SCHEMA).write.parquet(t._folder(1))  # the process ended before the log row
    assert _rows(t) == [(1, "kept")]
    t.remove_states()
    assert _rows(t) == [(1, "kept")] and not _holds(tmp_path, "leftover")
