"""Every named job over the small tables with nulls, repeats and repeated keys; the
replay ends at the full history; plans stay free of Python UDFs."""

from __future__ import annotations

import datetime as dt

import os

import pytest

from pyspark.sql import functions as F

from tenantlens import jobs
from tenantlens.plans.model import GovernanceModel
from tenantlens.plans import daily_run

NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
         and getattr(getattr(jobs, n), "__module__", "") == "tenantlens.jobs" and n != "model"]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() >= 0


def test_replay_ends_at_the_full_history(spark, sf001):
    state = daily_run.replay_item_history(spark, sf001)
    last = daily_run.history_backfill_replay(spark, sf001).collect()[-1]
    full = jobs.item_history(spark, sf001)
    replayed = daily_run.stored_history(spark, state, last.snapshot_date)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, full.collect()))
    # A second run resumes from the stored days and changes nothing.
    daily_run.replay_item_history(spark, sf001, state)
    assert daily_run.stored_history(spark, state, last.snapshot_date).count() == full.count()


def test_rows_of_a_newly_landed_file_are_seen(spark, scratch):
    schema = "capacity_id string, snapshot_date date, display_name string, sku string"
    folder = f"{scratch}/capacity_snapshots.parquet/month=1"
    for day, name in ((1, "One"), (15, "Two")):
        row = spark.createDataFrame([("c1", dt.date(2024, 1, day), name, "F64")], schema)
        row.write.mode("append").parquet(folder)
        assert jobs.capacity_history(spark, scratch).count() == (1 if day == 1 else 2)


def test_active_users_are_within_five_percent_in_every_group(spark, sf001):
    model = GovernanceModel(spark, sf001)
    exact = model.fact_activity.where("date_id is not null").groupBy("date_id", "workspace_id").agg(
        F.count_distinct("user_id").alias("n"))
    got = jobs.approx_daily_active_users(spark, sf001)
    same = (exact["date_id"] == got["date_id"]) & exact["workspace_id"].eqNullSafe(got["workspace_id"])
    assert exact.join(got, same).where("abs(approx_users - n) > 0.05 * n").count() == 0
