"""Logs of appended loads: nothing twice, columns that arrive later, loads ruled out by key."""

from __future__ import annotations

import datetime as dt

import pytest

from tenantlens.operators.stored_log import StoredLog


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_keys_are_stored_once_and_only_loads_that_may_hold_them_are_read(spark, scratch):
    log = StoredLog(spark, f"{scratch}/runs")
    first = spark.createDataFrame([("j1", 1), ("j2", 2), (None, 3)], "job_id string, v int")
    assert log.append_new(first, ["job_id"]) == 3
    assert log.append_new(first, ["job_id"]) == 0
    more = spark.createDataFrame([("j2", 9), ("j3", 4)], "job_id string, v int")
    assert log.append_new(more, ["job_id"]) == 1
    assert rows(log.read()) == {("j1", 1), ("j2", 2), (None, 3), ("j3", 4)}
    key = lambda *names: spark.createDataFrame([(n,) for n in names], "job_id string")
    assert log.may_hold(key("j1"), ["job_id"]) == [1]
    assert log.may_hold(key("j3", None), ["job_id"]) == [1, 3]
    assert log.may_hold(key("other"), ["job_id"]) == []


def test_filters_rule_out_almost_every_foreign_key_and_never_a_stored_one(spark, scratch):
    log = StoredLog(spark, f"{scratch}/many")
    for start in range(0, 8000, 2000):
        log.append_new(spark.range(start, start + 2000).selectExpr("concat('k', id) k"), ["k"])
    assert log.may_hold(spark.range(2000, 4000).selectExpr("concat('k', id) k"), ["k"]) == [2]
    assert log.may_hold(spark.range(10_000, 60_000).selectExpr("concat('k', id) k"), ["k"]) == []


def test_batches_are_stored_once(spark, scratch):
    log = StoredLog(spark, f"{scratch}/log")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([("e1", d1)], "event_id string, ingestion_date date")
    assert log.append_batches(first.limit(0), "ingestion_date") == []
    assert log.read().schema == first.schema and log.read().count() == 0
    assert log.append_batches(first, "ingestion_date") == [d1]
    both = spark.createDataFrame([("e1", d1), ("e9", d1), ("e2", d2)], "event_id string, ingestion_date date")
    assert log.append_batches(both, "ingestion_date") == [d2]
    assert log.append_batches(both, "ingestion_date") == []
    assert rows(log.read()) == {("e1", d1), ("e2", d2)}


def test_columns_that_arrive_later_widen_the_log(spark, scratch):
    log = StoredLog(spark, f"{scratch}/wide")
    log.append_new(spark.createDataFrame([("a", 1)], "k string, v int"), ["k"])
    log.append_new(spark.createDataFrame([("b", 2, 0.5), ("a", 9, 0.1)], "k string, v int, share double"), ["k"])
    log.append_new(spark.createDataFrame([("c", "late")], "k string, note string"), ["k"])
    assert log.read().columns == ["k", "v", "share", "note"]
    assert rows(log.read()) == {("a", 1, None, None), ("b", 2, 0.5, None), ("c", None, None, "late")}
    with pytest.raises(ValueError, match="another type.*: v"):
        log.append_new(spark.createDataFrame([("d", "text")], "k string, v string"), ["k"])


def test_a_load_that_was_stopped_is_passed_over(spark, scratch):
    log = StoredLog(spark, f"{scratch}/stopped")
    both = spark.createDataFrame([("e1", 1), ("e2", 1)], "k string, v int")
    log.append_new(both.where("k = 'e1'"), ["k"])
    # what a stopped load leaves behind: data without the marker of a finished write
    left = spark._jvm.org.apache.hadoop.fs.Path(f"{log.path}/load=2/_SUCCESS")
    both.write.parquet(f"{log.path}/load=2")
    left.getFileSystem(spark._jsc.hadoopConfiguration()).delete(left, False)
    assert rows(log.read()) == {("e1", 1)}
    assert log.append_new(both, ["k"]) == 1
    assert log.loads() == [1, 3] and rows(log.read()) == {("e1", 1), ("e2", 1)}
