"""Left lookups, including keys hot enough to be salted, against a brute-force join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wareflow.functions.keys import key_of
from wareflow.operators.merge import lookup


def brute_force(left, right):
    out = []
    for lid, lk in left:
        matches = [a for rk, a in right if lk is not None and rk is not None
                   and rk.rstrip(" ") == lk.rstrip(" ")]
        out += [(lid, lk, a) for a in matches] or [(lid, lk, None)]
    return Counter(out)


@pytest.mark.parametrize("hot_rows", [100_000, 2])
def test_lookup_matches_brute_force(spark, hot_rows):
    # "H" is hot: many links, identical copies among them
    right = [("H", f"A{i % 3}") for i in range(30)] + [("K ", "B1"), ("K", "B2"), ("Q", "C"),
                                                        (None, "N"), ("Z", None)]
    left = [(1, "H"), (2, "H  "), (3, "K"), (4, "X"), (5, None), (6, "Z"), (7, "H")]
    ldf = spark.createDataFrame(left, "id int, code string")
    rdf = spark.createDataFrame(right, "code string, advisor_id string")
    got = lookup(ldf, rdf, key_of("code"), key_of(rdf["code"]), ["advisor_id"],
                 hot_rows=hot_rows, salts=4)
    rows = Counter(tuple(r) for r in got.select("id", "code", "advisor_id").collect())
    assert rows == brute_force(left, right)


def test_salted_plan_has_no_cartesian_product(spark):
    ldf = spark.createDataFrame([("H",), ("K",)] * 5, "code string")
    rdf = spark.createDataFrame([("H", "a"), ("K", "b")] * 5, "code string, advisor_id string")
    plan = lookup(ldf, rdf, F.col("code"), rdf["code"], ["advisor_id"], hot_rows=2)._jdf \
        .queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
