"""Streams over several landed files: late copies, restarts and equality with batch jobs."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans import silver
from tenantlens.sources import ingest
from tenantlens.sources.tables import ACTIVITY_EVENTS, CU_BUCKETS
from tenantlens.streaming import cu_daily
from tenantlens.streaming.activity_dedupe import run_activity_dedupe


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def activity(event_id, batch, hour, user="u"):
    arrived = dt.datetime.combine(batch, dt.time(hour))
    return (event_id, batch, arrived, "2024-03-01T10:00:00Z", "View", user, "w", "n", "i1", None,
            None, None, "Succeeded", None, "{}")


def test_activity_dedupe_remembers_ids_across_batches_and_restarts(spark, scratch):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ckpt"
    land(spark.createDataFrame([activity("e1", d1, 1), activity("e2", d1, 2),
                                activity("e2", d1, 2)], ACTIVITY_EVENTS), landing, "b1")
    run_activity_dedupe(spark, landing, target, ckpt, files_per_batch=1)
    # A re-delivery of e1 and a new event arrive later; the stream restarts from its checkpoint.
    land(spark.createDataFrame([activity("e1", d2, 1, user="late"), activity("e3", d2, 3)],
                               ACTIVITY_EVENTS), landing, "b2")
    run_activity_dedupe(spark, landing, target, ckpt, files_per_batch=1)
    run_activity_dedupe(spark, landing, target, ckpt, files_per_batch=1)
    land(spark.createDataFrame([activity("e3", d3, 1)], ACTIVITY_EVENTS), landing, "b3")
    run_activity_dedupe(spark, landing, target, ckpt, files_per_batch=1)
    got = {r.event_id: (r.ingestion_date, r.user_id) for r in spark.read.parquet(target).collect()}
    assert got == {"e1": (d1, "u"), "e2": (d1, "u"), "e3": (d2, "u")}


def bucket(cap, start, fetched, cus, base=2):
    end = start + dt.timedelta(seconds=30)
    return (cap, fetched, "F2", start, end, start, start, base, 0, cus, *[1.0] * 16)


def test_daily_usage_stream_counts_late_buckets_once(spark, scratch):
    day1, day2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    t = dt.datetime(2024, 3, 1, 23, 59, 0)
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store, daily = f"{scratch}/buckets", f"{scratch}/daily"
    first = [bucket("c1", t, day1, 10.0), bucket("c2", t, day1, 5.0)]
    land(spark.createDataFrame(first, CU_BUCKETS), landing, "f1")
    cu_daily.run_cu_daily(spark, landing, store, daily, ckpt, files_per_batch=1)
    # The next fetch re-delivers a revised copy of a bucket and a late bucket of day 1.
    later = [bucket("c1", t, day2, 99.0), bucket("c1", t + dt.timedelta(seconds=30), day2, 1.0),
             bucket("c1", dt.datetime(2024, 3, 2, 8), day2, 4.0)]
    land(spark.createDataFrame(later, CU_BUCKETS), landing, "f2")
    cu_daily.run_cu_daily(spark, landing, store, daily, ckpt, files_per_batch=1)
    got = {r.date_id: (r.buckets_captured, r.sum_cu) for r in cu_daily.read_daily(spark, daily).collect()}
    assert got == {day1: (3, 16.0), day2: (1, 4.0)}
    batch = silver.daily_capacity_usage(ingest.first_sighted_buckets(
        spark.createDataFrame(first + later, CU_BUCKETS)))
    assert {tuple(r) for r in batch.collect()} == {
        tuple(r) for r in cu_daily.read_daily(spark, daily).collect()}
    assert spark.read.parquet(store).count() == 4


def refresh(ds, fetched_at, req, status, start):
    last = (req, "Scheduled", start, "2024-03-01T12:30:00.000Z", status, None)
    return (ds, fetched_at.date(), fetched_at, "Sales", "w", last, 1, 1, 10.0)


def test_failure_context_updates_when_late_activity_arrives(spark, scratch):
    from tenantlens.streaming import failure_context
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    refresh_dir, activity_dir = f"{scratch}/refreshes", f"{scratch}/activity"
    state = f"{scratch}/state"
    from tenantlens.sources.tables import REFRESH_RECORDS
    start = "2024-03-01T12:00:00.000Z"
    land(spark.createDataFrame([refresh("i1", dt.datetime(2024, 3, 1, 13), "r1", "Failed", start)],
                               REFRESH_RECORDS), refresh_dir, "f1")
    land(spark.createDataFrame([activity("e1", d1, 1)], ACTIVITY_EVENTS), activity_dir, "a1")
    result = failure_context.run_failure_context(spark, refresh_dir, activity_dir, state,
                                                 files_per_batch=1)
    first = {r.refresh_id: r.activity_count for r in failure_context.read_result(spark, result).collect()}
    assert first == {"r1": 1}
    # A late event from before the failure and a second fetch of the same failed run.
    late = activity("e2", d2, 2)
    late = late[:3] + ("2024-03-01T11:00:00Z",) + late[4:]
    land(spark.createDataFrame([late], ACTIVITY_EVENTS), activity_dir, "a2")
    land(spark.createDataFrame([refresh("i1", dt.datetime(2024, 3, 2, 13), "r1", "Failed", start)],
                               REFRESH_RECORDS), refresh_dir, "f2")
    failure_context.run_failure_context(spark, refresh_dir, activity_dir, state, files_per_batch=1)
    rows = failure_context.read_result(spark, result).collect()
    assert [(r.refresh_id, r.activity_count, r.last_activity_time) for r in rows] == [
        ("r1", 2, dt.datetime(2024, 3, 1, 11, 0))]
