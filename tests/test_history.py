"""Version history rules: opening, closing, returning keys, untracked columns, failed
listings, replays, and agreement between the full build and day-by-day merges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tenantlens.operators.history import (build_history, change_log, integrity_faults,
                                          merge_listing, state_as_of)
from tenantlens.operators.temporal import point_in_time_join

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 2, 1)
LISTING = "k string, day date, v string, note string"
HIST = "k string, v string, note string, valid_from date, valid_to date, is_current boolean"


def listing(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def days_of(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "day date")


def build(spark, rows, days, **kw):
    return build_history(listing(spark, rows), days_of(spark, *days), ["k"], ["v"], ["note"], **kw)


def as_set(df, cols=("k", "v", "valid_from", "valid_to", "is_current")):
    return {tuple(r) for r in df.select(*cols).collect()}


def three_days():
    return [("A", D1, "a", None), ("B", D1, "b", None), ("C", D1, "c", None),
            ("A", D2, "a", None), ("B", D2, None, None), ("D", D2, "d", None),
            ("A", D3, "a", None), ("B", D3, None, None), ("C", D3, "c", None), ("D", D3, "d", None)]


def test_three_day_case(spark):
    hist = build(spark, three_days(), [D1, D2, D3])
    assert as_set(hist) == {
        ("A", "a", D1, None, True), ("B", "b", D1, D2, False), ("B", None, D2, None, True),
        ("C", "c", D1, D2, False), ("C", "c", D3, None, True), ("D", "d", D2, None, True)}
    assert state_as_of(hist, D2).where("k = 'C'").count() == 0


def test_untracked_change_is_not_stored(spark):
    rows = [("A", D1, "a", "first"), ("A", D2, "a", "second")]
    hist = build(spark, rows, [D1, D2])
    assert [tuple(r) for r in hist.select("note", "valid_from", "is_current").collect()] == [
        ("first", D1, True)]


def test_empty_listing_day_retires_everything(spark):
    hist = build(spark, [("A", D1, "a", None)], [D1, D2])
    assert as_set(hist) == {("A", "a", D1, D2, False)}


def test_failed_listing_keeps_versions_open(spark):
    rows = [("A", D1, "a", None), ("A", D3, "a", None), ("B", D1, "b", None)]
    skips = spark.createDataFrame([("A", D2)], "k string, day date")
    hist = build(spark, rows, [D1, D2, D3], scope="k", skips=skips)
    assert as_set(hist) == {("A", "a", D1, None, True), ("B", "b", D1, D2, False)}


def merge_all(spark, rows, days, skips=None):
    hist = spark.createDataFrame([], HIST)
    previous = None
    for day in days:
        day_rows = listing(spark, rows).where(F.col("day") == F.lit(day)).drop("day")
        skipped = None
        if skips:
            skipped = spark.createDataFrame([(k,) for k, d in skips if d == day], "k string")
        hist = merge_listing(hist, day_rows, day, ["k"], ["v"], ["note"], scope="k",
                             skipped=skipped, through=previous)
        hist = spark.createDataFrame(hist.collect(), HIST)
        previous = day
    return hist


def test_merge_equals_full_build(spark):
    rng = random.Random(7)
    days = [D1 + dt.timedelta(days=i) for i in range(6)]
    rows, skips = [], []
    for day in days:
        for key in "ABCDEFG":
            roll = rng.random()
            if roll < 0.15:
                continue
            if roll < 0.22:
                skips.append((key, day))
                continue
            rows.append((key, day, rng.choice(["x", "y", None]), rng.choice(["n1", "n2"])))
    skip_df = spark.createDataFrame(skips, "k string, day date")
    full = build(spark, rows, days, scope="k", skips=skip_df)
    merged = merge_all(spark, rows, days, skips)
    cols = ("k", "v", "note", "valid_from", "valid_to", "is_current")
    assert as_set(full, cols) == as_set(merged, cols)
    assert integrity_faults(full, ["k"]).count() == 0


def test_replay_changes_nothing(spark):
    rows = three_days()
    hist = merge_all(spark, rows, [D1, D2, D3])
    again = merge_listing(hist, listing(spark, rows).where(F.col("day") == F.lit(D3)).drop("day"),
                          D3, ["k"], ["v"], ["note"])
    older = merge_listing(hist, listing(spark, rows).where(F.col("day") == F.lit(D1)).drop("day"),
                          D1, ["k"], ["v"], ["note"])
    assert as_set(again) == as_set(hist) == as_set(older)


def test_second_change_on_one_day_replaces_that_days_version(spark):
    hist = merge_all(spark, [("A", D1, "a", None), ("A", D2, "b", None)], [D1, D2])
    fixed = merge_listing(hist, spark.createDataFrame([("A", "c", None)], "k string, v string, note string"),
                          D2, ["k"], ["v"], ["note"])
    assert as_set(fixed) == {("A", "a", D1, D2, False), ("A", "c", D2, None, True)}


def test_point_in_time_lookup(spark):
    hist = build(spark, [("A", D1, "a", None), ("A", D2, "b", None)], [D1, D2])
    probes = spark.createDataFrame([("A", D1), ("A", D2), ("A", dt.date(2023, 12, 31)), ("Z", D1)],
                                   "k string, at date")
    got = point_in_time_join(probes, hist, {"k": "k"}, F.col("at"), {"v": "v"})
    assert {tuple(r) for r in got.collect()} == {
        ("A", D1, "a"), ("A", D2, "b"), ("A", dt.date(2023, 12, 31), None), ("Z", D1, None)}


def test_change_log_skips_first_versions_and_equal_returns(spark):
    rows = [("A", D1, "a", None), ("A", D2, "b", None), ("B", D1, "b", None), ("B", D3, "b", None)]
    hist = build(spark, rows, [D1, D2, D3])
    log = change_log(hist, ["k"], ["v"])
    assert [tuple(r) for r in log.collect()] == [("A", D2, "v", "a", "b")]


def test_integrity_faults_are_found(spark):
    broken = spark.createDataFrame([
        ("A", "a", None, D1, D3, False), ("A", "b", None, D2, None, True),
        ("B", "a", None, D1, None, True), ("B", "b", None, D2, None, True),
        ("C", "a", None, D2, D2, True)], HIST)
    faults = {tuple(r) for r in integrity_faults(broken, ["k"]).collect()}
    assert ("A", "overlap") in faults
    assert ("B", "multiple_current") in faults and ("B", "overlap") in faults
    assert ("C", "empty_interval") in faults and ("C", "flag_mismatch") in faults
