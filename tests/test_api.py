"""Table functions, spec-driven conformance and record operators."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.helpers import T0, T1, by_key, dim_row, dimension, extract, person
from wareflow import schemas as S
from wareflow.functions.conform import conform
from wareflow.functions.feed_json import explode_records, extract_fields, first_record, parse_records
from wareflow.operators.merge import sync_snapshot, upsert, upsert_ordered
from wareflow.plans.personnel import direct_source
from wareflow.sources.tables import append, ensure_table, read_table, replace, truncate


def test_table_functions(spark, tmp_path):
    loc = str(tmp_path / "t")
    schema = S.ADVISOR_LINKS
    ensure_table(spark, loc, schema)
    append(spark.createDataFrame([("a", "x")], schema), loc, schema, batch_id="1")
    append(spark.createDataFrame([("a", "x")], schema), loc, schema, batch_id="1")
    assert read_table(spark, loc, schema).count() == 1
    replace(spark.createDataFrame([("b", "y"), ("c", "z")], "p string, q string"), loc, schema)
    assert sorted(r.officer_code for r in read_table(spark, loc, schema).collect()) == ["b", "c"]
    truncate(spark, loc, schema)
    assert read_table(spark, loc, schema).count() == 0


def test_conform_pads_rounds_and_rejects(spark):
    df = spark.createDataFrame(
        [("AB", 1.5, "Y "), ("ABCDEFGHI", 40000.0, "YY"), (None, None, None)],
        "officer_code string, officer_type double, active_flag string")
    rows = conform(df, S.STAGING_SPEC).select(S.KEY, "officer_type", "active_flag",
                                               "_rejected").collect()
    assert (rows[0].officer_code, rows[0].officer_type, rows[0].active_flag, rows[0]._rejected) \
        == ("AB      ", 2, "Y", [])
    assert rows[1]._rejected == ["officer_code", "officer_type", "active_flag"]
    assert rows[2]._rejected == ["officer_code"]


def test_sync_snapshot_upsert_and_ordered_upsert(spark):
    before = dimension(spark, [dim_row("P1", advisor="OLD1"), dim_row("P2", advisor="OLD2")])
    src = direct_source(extract(spark, [person("P1", campus="Z"), person("P3", row_no=2)]))
    synced = by_key(sync_snapshot(before, src, T1, S.PERSONNEL))
    assert synced["P2      "]["record_status"] == "I" if "P2      " in synced else \
        synced["P2"]["record_status"] == "I"
    upserted = by_key(upsert(before, src, T1, S.PERSONNEL))
    kept = upserted.get("P2") or upserted.get("P2      ")
    assert kept["record_status"] == "A" and kept["data_updated_dt"] == T0
    rows = extract(spark, [person("P1", row_no=1, last_name_en="a"),
                           person("P1", row_no=5, last_name_en="b")]).drop("extract_ts")
    ordered = by_key(upsert_ordered(before, rows, T1, S.PERSONNEL, ["row_no"],
                                    insert_only=("advisor_id",)))
    p1 = ordered.get("P1") or ordered.get("P1      ")
    assert p1["last_name_en"] == "b" and p1["advisor_id"] == "OLD1"


def test_record_operators(spark):
    # made-up bodies for the test
    df = spark.createDataFrame([(1, json.dumps([{"txn_date": "2024-01-01", "new_case": 3},
                                                {"txn_date": None}])), (2, "[]"), (3, "oops")],
                               "id int, body string")
    assert parse_records(df, "body").where(F.col("records").isNull()).count() == 1
    firsts = {r.id: r.record for r in first_record(df, "body").collect()}
    assert firsts[1]["new_case"] == "3" and firsts[2] is None and firsts[3] is None
    exploded = explode_records(df, "body")
    assert sorted((r.id, r.pos) for r in exploded.collect()) == [(1, 0), (1, 1)]
    fields = extract_fields(exploded, "record", {"txn_date": "txn_date", "new_case": "new_case"})
    got = {r.pos: (r.txn_date, r.new_case, r.missing_keys) for r in fields.collect()}
    assert got == {0: ("2024-01-01", "3", []), 1: (None, None, ["new_case"])}
