"""Stored histories: what is written per day, reading any day again, and reports on past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenantlens.plans import histories, history_store
from tests.compare import assert_same, spark_rows

DAY = [dt.date(2024, 1, d) for d in range(1, 9)]
COLUMNS = "capacity_id string, snapshot_date date, fetched_at timestamp, display_name string, sku string, region string, state string"


def listings(spark):
    """Twenty capacities on eight days; one of them changes its size each day, and one is gone for two days."""
    rows = [(f"c{i}", day, dt.datetime.combine(day, dt.time(1)), f"C{i}", f"F{n}" if i == 0 else "F2", "r", "Active")
            for n, day in enumerate(DAY) for i in range(20) if not (i == 1 and n in (3, 4))]
    return spark.createDataFrame(rows, COLUMNS)


def test_days_store_their_changes_and_read_back_as_a_full_build(spark, scratch):
    raw = listings(spark)
    for day in DAY:
        history_store.merge_day(spark, raw, scratch, "capacity_history", day)
    stored = spark.read.parquet(f"{scratch}/capacity_history")
    assert {r.day: r["count"] for r in stored.groupBy("day").count().collect()} == dict(zip(DAY, (20, 2, 2, 3, 2, 3, 2, 2)))
    for day in DAY:
        expected = histories.capacity_history(raw.where(F.col("snapshot_date") <= F.lit(day)))
        assert_same(spark_rows(history_store.read_history(spark, scratch, "capacity_history", until=day)), spark_rows(expected))


def test_open_versions_are_written_whole_again_after_many_changes(spark, scratch):
    raw = listings(spark).where("capacity_id in ('c0', 'c1')")
    for day in DAY:
        history_store.merge_day(spark, raw, scratch, "capacity_history", day)
    stored = spark.read.parquet(f"{scratch}/capacity_history")
    assert stored.where("version_kind = 'open'").select("day").distinct().count() > 2
    assert_same(spark_rows(history_store.read_history(spark, scratch, "capacity_history")), spark_rows(histories.capacity_history(raw)))


def test_changes_by_day(spark):
    raw = listings(spark)
    got = history_store.version_changes_by_day(histories.capacity_history(raw), raw.select("snapshot_date").distinct()).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in got] == [(20, 0, 20, 20), (1, 1, 20, 21), (1, 1, 20, 22), (1, 2, 19, 23), (1, 1, 19, 24), (2, 1, 20, 26), (1, 1, 20, 27), (1, 1, 20, 28)]
