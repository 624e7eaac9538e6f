"""Comparing and removing stored states of the personnel dimension."""

from __future__ import annotations

from collections import Counter

from tests.compare import spark_rows
from tests.helpers import dim_row, dimension
from wareflow import schemas as S
from wareflow.plans.dimension_states import _dimension, compare_states, dimension_diff, table_upkeep, upkeep
from wareflow.plans.personnel import as_dimension
from wareflow.sources.tables import Table


def test_cells_of_added_removed_and_changed_keys(spark):
    old = as_dimension(dimension(spark, [dim_row("P1"), dim_row("P2", advisor="A"), dim_row("P3")]))
    new = as_dimension(dimension(spark, [{**dim_row("P1"), S.KEY: "P1      "}, dim_row("P2", advisor=None, officer_type=7), dim_row("P4", idcard=None)]))
    found = {(r.officer_code, r.change, r.column_name): (r.old_value, r.new_value) for r in compare_states(old, new).collect()}
    assert found.pop(("P2      ", "changed", "advisor_id")) == ("A", None)
    assert found.pop(("P2      ", "changed", "officer_type")) == ("1", "7")
    filled = len(S.PAYLOAD_COLUMNS) + 1  # all payload columns and the status; no advisor
    assert Counter(key[:2] for key in found) == {("P3      ", "removed"): filled, ("P4      ", "added"): filled - 1}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = Counter((r.officer_code, swapped[r.change], r.column_name, r.new_value, r.old_value) for r in compare_states(new, old).collect())
    assert back == Counter(map(tuple, compare_states(old, new).collect()))
    assert compare_states(old, old).count() == 0


def test_any_two_states_can_be_compared_until_upkeep(spark, data_dir, tmp_path):
    base, ws = f"{data_dir}/sf0.01", str(tmp_path / "ws")
    states = _dimension(spark, "", ws)
    whole = dimension_diff(spark, base, workspace=ws).count()
    numbers = states.states()
    assert whole > 0 and len(numbers) > 2
    assert dimension_diff(spark, base, numbers[1], numbers[1], workspace=ws).count() == 0
    kept = spark_rows(states.read())[1]
    assert all(r.readable for r in table_upkeep(spark, base, keep=9, workspace=ws).collect())
    report = table_upkeep(spark, base, keep=1, workspace=ws).sort("state").collect()
    assert [r.readable for r in report] == [False] * (len(numbers) - 1) + [True]
    assert report[0].run_ts is None and all(r.run_ts for r in report[1:])
    assert [r.rows for r in report][-1] == sum(kept.values())
    assert spark_rows(states.read())[1] == kept and states.states() == numbers[-1:]


def test_upkeep_of_an_appended_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "stat"), S.ADVISOR_LINKS)
    for i in range(3):
        table.append(spark.createDataFrame([(str(i), "x")] * (i + 1), S.ADVISOR_LINKS))
    assert [(r.state, r.rows, r.readable) for r in upkeep(table).sort("state").collect()] == [
        (0, 1, False), (1, 3, False), (2, 6, True)]
    assert table.read().count() == 6
