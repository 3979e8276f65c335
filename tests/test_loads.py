"""Load jobs called again on one folder: nothing twice, and a new day adds only its own rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tenantlens import jobs
from tenantlens.plans import loads
from tenantlens.plans.model import GovernanceModel
from tests.compare import assert_same, spark_rows

# Each job with its raw table, the day column there, and the stored log.
LOADS = {"activity_ingest": ("activity_events", "batch_date", "bronze/activity"), "refresh_ingest": ("refresh_records", "fetched_date", "bronze/refreshes"),
         "job_run_ingest": ("job_runs", "fetched_date", "bronze/job_runs"), "item_usage_ingest": ("item_usage", "snapshot_date", "bronze/item_usage"),
         "cu_bucket_ingest": ("cu_buckets", "fetched_date", "bronze/cu_buckets"), "silver_activity": ("activity_events", "batch_date", "silver/activity"),
         "silver_refreshes": ("refresh_records", "fetched_date", "silver/refreshes"), "silver_job_runs": ("job_runs", "fetched_date", "silver/job_runs"),
         "item_usage_deltas": ("item_usage", "snapshot_date", "silver/item_usage_deltas")}


def up_to(spark, monkeypatch, table: str, column: str, day: dt.date | None) -> None:
    """Let the model see a raw table as it was landed up to a day."""
    read = GovernanceModel.raw.__wrapped__ if hasattr(GovernanceModel.raw, "__wrapped__") else GovernanceModel.raw

    def raw(self, name):
        rows = read(self, name)
        return rows.where(f"{column} <= date'{day}'") if day and name == table else rows

    raw.__wrapped__ = read
    monkeypatch.setattr(GovernanceModel, "raw", raw)


@pytest.mark.parametrize("name", ["item_history", "datasource_history"])
def test_a_history_is_stored_and_advanced(spark, data_root, scratch, name):
    tables = os.path.join(data_root, "sf0.001")
    first = spark_rows(getattr(jobs, name)(spark, tables, scratch))
    assert_same(spark_rows(getattr(jobs, name)(spark, tables, scratch)), first)
    assert_same(first, spark_rows(GovernanceModel(spark, tables).history(name)))


def test_a_rebuilt_table_replaces_the_one_before(spark, scratch):
    loads.replace_table(spark.range(3), f"{scratch}/t")
    loads.replace_table(spark.range(5), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/run=99999999T000000")
    assert loads.read_table(spark, f"{scratch}/t").count() == 5


def test_a_late_usage_day_is_compared_within_the_whole_series(spark, scratch):
    usage = spark.createDataFrame([("i", dt.date(2024, 1, d), "Billable", cu, 1) for d, cu in ((1, 10.0), (2, 12.0), (3, 17.0), (4, 18.0))],
                                  "item_id string, ingestion_date date, billing_type string, sum_cu double, count_operations long")
    for c in ("workspace_id string", "artifact_kind string", "sum_duration_s double", "count_successful_operations long", "count_failure_operations long",
              "count_cancelled_operations long", "count_rejected_operations long", "count_users long"):
        usage = usage.selectExpr("*", f"cast(null as {c.split()[1]}) {c.split()[0]}")
    items = spark.createDataFrame([], "item_id string, item_name string, workspace_name string, is_current boolean")
    deltas = lambda days: {r.ingestion_date.day: r.delta_cu for r in loads.add_usage_deltas(usage.where(f"day(ingestion_date) in ({days})"), items, scratch).collect()}
    assert deltas("1, 3") == {1: None, 3: 7.0}
    assert deltas("1, 2, 3") == {1: None, 2: 2.0, 3: 7.0}
    assert deltas("4") == {1: None, 2: 2.0, 3: 7.0, 4: 1.0}
