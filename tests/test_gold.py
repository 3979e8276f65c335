"""Gold rules: usage deltas, lifecycle boundaries, the calendar and access listings."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans import silver

AS_OF = dt.date(2024, 7, 1)


def test_usage_delta_over_whole_series(spark):
    rows = [("i1", "w1", d, "Report", "Billable", cu, 0.0, 1, 1, 0, 0, 0, 1)
            for d, cu in [(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 1, 2), 130.0),
                          (dt.date(2024, 1, 3), 90.0)]]
    usage = spark.createDataFrame(rows, "item_id string, workspace_id string, ingestion_date date, "
                                  "artifact_kind string, billing_type string, sum_cu double, "
                                  "sum_duration_s double, count_operations long, "
                                  "count_successful_operations long, count_failure_operations long, "
                                  "count_cancelled_operations long, count_rejected_operations long, "
                                  "count_users long")
    deltas = silver.usage_with_delta(usage).orderBy("ingestion_date").collect()
    assert [r.delta_cu for r in deltas] == [None, 30.0, -40.0]
