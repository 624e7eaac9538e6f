"""The one-pass backfill ends where the run-by-run replay ends, with the same run log."""

from __future__ import annotations

import pytest

from tests.compare import spark_rows
from wareflow.plans import personnel


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("variant", ["staged", "direct"])
def test_backfill_equals_replay(spark, data_dir, scale, variant):
    base = f"{data_dir}/{scale}"
    t = personnel.load_inputs(spark, base)
    replayed, dimension = personnel._replay(spark, base, variant, None)
    backfilled = personnel.backfill_syncs(t["hr_extract"], t["personnel_current"],
                                          variant=variant, advisors=t["advisor_links"])
    assert spark_rows(backfilled)[1] == spark_rows(replayed)[1]
    log = personnel.backfill_run_log(t["hr_extract"], t["personnel_current"], variant=variant,
                                     advisors=t["advisor_links"])
    assert spark_rows(log)[1] == spark_rows(personnel.run_log(dimension))[1]
