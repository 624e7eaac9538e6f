"""Advisor chains compared with walking them one by one.  All staff codes are made up for the tests."""

from __future__ import annotations

import random

from wareflow.plans.staff_profiles import advisor_hierarchy, hierarchy_of


def walked(parents):
    reached = {}
    for k in parents:
        seen, at = [], k
        while at is not None and at not in seen:
            seen.append(at)
            at = parents[at]
        reached[k] = (seen, at is None)
    return {k: (seen[-1] if ends else None, len(seen) - 1 if ends else None,
                sum(p == k and c != k for c, p in parents.items()),
                sum(k in other for c, (other, _) in reached.items() if c != k))
            for k, (seen, ends) in reached.items()}


def test_chains_and_loops_equal_a_walk(spark):
    r = random.Random(5)
    parents = {f"a{i}": f"a{i - 1}" if i else None for i in range(40)}  # one long chain
    parents |= {f"b{i}": f"b{(i + 1) % 7}" for i in range(7)} | {"c0": "c0", "c1": "c0", "d": None}  # loops
    parents |= {f"e{i}": r.choice([None, *(f"{k}" for k in list(parents))]) for i in range(60)}
    parents |= {f"f{i}": f"f{r.randrange(80)}" for i in range(80)}
    rows = [(k.ljust(8), p if p else r.choice([None, "unknown"])) for k, p in parents.items()]
    got = hierarchy_of(spark.createDataFrame(rows, "officer_code string, advisor_id string")).collect()
    assert len(got) == len(rows)
    assert {x[0].strip(): (x[1] and x[1].strip(), *x[2:]) for x in got} == walked(parents)


def test_levels_and_advisees_add_up(spark, data_dir):
    rows = [x for x in advisor_hierarchy(spark, f"{data_dir}/sf0.001").collect() if x.level is not None]
    assert rows and sum(x.level for x in rows) == sum(x.all_advisees for x in rows)
