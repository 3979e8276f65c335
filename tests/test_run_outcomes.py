"""The stored run log: any order of fetches gives the same outcomes, and a repeated one nothing new."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tenantlens.operators.stored_log import StoredLog
from tenantlens.plans.model import GovernanceModel
from tenantlens.plans.run_outcomes import update_runs
from tests.compare import assert_same, spark_rows


def test_fetches_may_be_loaded_in_any_order_and_again(spark, data_root, scratch):
    m = GovernanceModel(spark, os.path.join(data_root, "sf0.01"))
    refreshes, jobs = m.raw("refresh_records"), m.raw("job_runs")
    whole = spark_rows(update_runs(refreshes, jobs, f"{scratch}/whole"))
    assert any(r[3] != r[4] for r in whole[1])  # some runs moved on after their first fetch
    for part in (2, 0, 1, 2):
        some = F.dayofyear("fetched_date") % 3 == part
        result = update_runs(refreshes.where(some), jobs.where(some), f"{scratch}/parts")
    assert_same(spark_rows(result), whole)
    log = StoredLog(spark, f"{scratch}/parts/bronze/run_outcomes")
    assert log.read(log.loads()[-1:]).count() == 0
