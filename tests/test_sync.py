"""Sync semantics on hand-sized inputs: the golden case and the edge cases."""

from __future__ import annotations

import pytest

from tests.helpers import (T0, T1, advisors, by_key, dim_row, dimension, extract, person)
from wareflow import schemas as S
from wareflow.plans.personnel import apply_direct_sync, apply_staged_sync
from wareflow.sources.tables import Table

# Target before the run: every row campus B, all timestamps T0.
BEFORE = [
    dim_row("P0000001", advisor="OLD1"),
    dim_row("P0000002", advisor="OLD2"),
    dim_row("P0000003", advisor="OLD3"),
    dim_row("P0000004", advisor=None, status="I"),
    dim_row("P0000005", advisor=None, status="I"),
]
SOURCE = [
    person("P0000001", campus="Z", row_no=1),
    person("P0000002", campus="S", row_no=2),
    person("P0000004", campus="C", row_no=3),
    person("P0000006", campus=None, row_no=4),
]
LINKS = [("P0000001", "NEW1"), ("P0000006", "NEW6"), ("P0000009", "ORPHAN")]

# key -> (campus, advisor) after each variant
EXPECT_DIRECT = {"P0000001": ("Z", "OLD1"), "P0000002": ("S", "OLD2"), "P0000003": ("B", "OLD3"),
                 "P0000004": ("C", None), "P0000005": ("B", None), "P0000006": (None, None)}
EXPECT_STAGED = {"P0000001": ("S", "NEW1"), "P0000002": ("C", None), "P0000003": ("B", "OLD3"),
                 "P0000004": ("C", None), "P0000005": ("B", None), "P0000006": (None, "NEW6")}
# key -> (created, updated, data_updated, status), the same for both variants
EXPECT_AUDIT = {"P0000001": (T0, T1, T1, "A"), "P0000002": (T0, T1, T1, "A"),
                "P0000003": (T0, T0, T1, "I"), "P0000004": (T0, T1, T1, "A"),
                "P0000005": (T0, T0, T1, "I"), "P0000006": (T1, T1, T1, "A")}


def _run(spark, variant, source=SOURCE, links=LINKS, before=BEFORE):
    ex, tgt = extract(spark, source), dimension(spark, before)
    if variant == "staged":
        return apply_staged_sync(ex, advisors(spark, links), tgt, T1)
    return apply_direct_sync(ex, tgt, T1)


@pytest.mark.parametrize("variant,expect", [("direct", EXPECT_DIRECT), ("staged", EXPECT_STAGED)])
def test_golden_case(spark, variant, expect):
    result = _run(spark, variant)
    assert result.applied
    rows = by_key(result.state)
    assert sorted(rows) == sorted(expect)
    for key, (campus, advisor) in expect.items():
        r = rows[key]
        assert (r["campus_code"], r["advisor_id"]) == (campus, advisor), key
        audit = (r["created_dt"], r["updated_dt"], r["data_updated_dt"], r["record_status"])
        assert audit == EXPECT_AUDIT[key], key
    # payload of a key only in the target is kept; of a source key, replaced
    assert rows["P0000003"]["first_name_en"] == "first_name_en-P0000003"


@pytest.mark.parametrize("variant", ["direct", "staged"])
def test_empty_source_deactivates_everything(spark, variant):
    result = _run(spark, variant, source=[])
    rows = by_key(result.state)
    assert result.applied and {r["record_status"] for r in rows.values()} == {"I"}
    assert all(r["data_updated_dt"] == T1 for r in rows.values())


def test_same_key_twice_last_row_wins_direct(spark):
    source = [person("P0000001", row_no=1, last_name_en="old"),
              person("P0000001", row_no=7, last_name_en="new")]
    rows = by_key(_run(spark, "direct", source=source).state)
    assert rows["P0000001"]["last_name_en"] == "new"


def test_same_key_twice_fails_staged(spark):
    source = [person("P0000001", row_no=1), person("P0000001", row_no=2)]
    result = _run(spark, "staged", source=source)
    assert not result.applied and result.report.duplicate_keys == 1
    assert by_key(result.state) == _unchanged(spark)


def test_two_advisor_rows_fail_staged_only(spark):
    links = [("P0000001", "NEW1"), ("P0000001", "NEW2")]
    staged = _run(spark, "staged", links=links)
    assert not staged.applied and by_key(staged.state) == _unchanged(spark)
    assert _run(spark, "direct", links=links).applied


@pytest.mark.parametrize("variant", ["direct", "staged"])
@pytest.mark.parametrize("bad_row", [
    person(None, row_no=9),                        # NULL key
    person("P12345678", row_no=9),                 # nine non-blank characters
    person("P0000009", row_no=9, officer_type=40000),
])
def test_invalid_rows_fail_the_run(spark, variant, bad_row):
    result = _run(spark, variant, source=SOURCE + [bad_row])
    assert not result.applied
    assert by_key(result.state) == _unchanged(spark)


def _unchanged(spark):
    return by_key(dimension(spark, BEFORE).select(*S.DIMENSION_COLUMNS))


def test_padded_and_unpadded_twins(spark):
    source = [person("AB", row_no=1, last_name_en="first"),
              person("AB      ", row_no=2, last_name_en="second")]
    direct = _run(spark, "direct", source=source)
    assert direct.applied
    rows = by_key(direct.state)
    assert rows["AB      "]["last_name_en"] == "second" and "AB" not in rows
    assert not _run(spark, "staged", source=source).applied


@pytest.mark.parametrize("variant", ["direct", "staged"])
def test_null_in_source_overwrites_target_value(spark, variant):
    source = [person("P0000001", row_no=1, first_name_th=None)]
    rows = by_key(_run(spark, variant, source=source).state)
    assert rows["P0000001"]["first_name_th"] is None


@pytest.mark.parametrize("variant", ["direct", "staged"])
def test_inactive_flag_in_source_still_loads_active(spark, variant):
    source = [person("P0000001", row_no=1, active_flag="N")]
    rows = by_key(_run(spark, variant, source=source).state)
    assert rows["P0000001"]["active_flag"] == "N"
    assert rows["P0000001"]["record_status"] == "A"


def test_recode_applies_once(spark):
    source = [person("P0000001", campus="Z"), person("P0000002", campus="z", row_no=2),
              person("P0000004", campus="Z ", row_no=3)]
    rows = by_key(_run(spark, "staged", source=source).state)
    assert [rows[k]["campus_code"] for k in ("P0000001", "P0000002", "P0000004")] == ["S", "z", "Z "]


def test_rerun_with_same_time_changes_nothing(spark):
    first = _run(spark, "staged").state
    again = apply_staged_sync(extract(spark, SOURCE), advisors(spark, LINKS), first, T1).state
    assert by_key(first) == by_key(again)


def test_input_partitioning_does_not_change_result(spark):
    base = by_key(_run(spark, "direct").state)
    ex = extract(spark, SOURCE).repartition(7)
    tgt = dimension(spark, BEFORE).repartition(3)
    assert by_key(apply_direct_sync(ex, tgt, T1).state) == base


def test_rejected_run_leaves_the_dimension_table_as_it_was(spark, tmp_path):
    dim = Table(spark, str(tmp_path / "dim"), S.PERSONNEL)
    bad = SOURCE + [person(None, row_no=9)]
    result = apply_staged_sync(extract(spark, bad), advisors(spark, LINKS),
                               dimension(spark, BEFORE), T1, dimension=dim)
    assert not result.applied
    assert by_key(dim.read()) == _unchanged(spark)
