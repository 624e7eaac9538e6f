"""Who else holds a credential.  All credentials here are made up for the tests."""

from __future__ import annotations

from wareflow.llm import secrets


def test_value_copied_widely_by_one_owner_is_not_live(spark):
    sample, own = "AKIA" + "Q7" * 8, "AKIA" + "R8" * 8
    rows = [(i, f"key {sample}", "one") for i in range(30)] + [(30, f"key {own}", "one"), (31, f"key {own}", "two"), (32, "", "one")]
    found = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all((found[i].n_live, found[i].n_copied) == (0, 1) for i in range(30))
    assert all((found[i].n_live, found[i].n_copied) == (1, 0) for i in (30, 31))
    assert [tuple(x) for x in found[0].holders] == [(4, 24, 1, 30)] and [tuple(x) for x in found[31].holders] == [(4, 24, 2, 2)]
    assert found[32].holders == []
