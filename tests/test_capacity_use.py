"""Replayed capacity sizes against a bucket-by-bucket replay, and cost periods by hand."""

from __future__ import annotations

import datetime as dt
import random

from tenantlens.plans import capacity_use
from tenantlens.sources.tables import ITEM_USAGE_DOUBLES, ITEM_USAGE_LONGS

D = dt.date(2024, 3, 4)
T = dt.datetime(2024, 3, 4)
BUCKETS = "capacity_id string, window_start_time timestamp, fetched_date date, cus double, base_capacity_units long"


def replay(rows: list[tuple], size: int, delay_after: float) -> tuple[int, float]:
    """Delayed buckets and the longest wait, one bucket after the other."""
    backlog, before, waits = 0.0, None, []
    for at, cus in sorted(rows):
        if before is not None:
            backlog = max(0.0, backlog - size * (at - before).total_seconds())
        backlog += cus if cus is not None and 0 < cus < float("inf") else 0.0
        before = at
        waits.append(backlog / size)
    return sum(w > delay_after for w in waits), max(waits)


def test_sizes_agree_with_a_replay_bucket_by_bucket(spark):
    draw = random.Random(5)
    odd = [None, float("nan"), float("inf"), -4.0, 0.0]
    use = {c: [(T + dt.timedelta(seconds=30 * k), draw.choice(odd) if draw.random() < 0.1 else round(draw.expovariate(1 / 400), 4))
               for k in range(600) if draw.random() < 0.8] for c in "ab"}
    rows = [(c, at, D, cus, 8) for c, own in use.items() for at, cus in own]
    got = capacity_use.size_simulation(spark.createDataFrame(rows, BUCKETS), spark.createDataFrame(rows[:50], BUCKETS), [2, 8, 16, 2048], 60).collect()
    assert len(got) == 8
    for r in got:
        delayed, peak = replay(use[r.capacity_id], r.size, 60)
        assert (r.current_size, r.bucket_count, r.delayed_buckets) == (8, len(use[r.capacity_id]), delayed)
        assert abs(r.peak_wait_seconds - peak) < 1e-8 * max(1, peak)


def test_own_and_first_deliveries_are_replayed(spark):
    late = D + dt.timedelta(days=1)
    own = spark.createDataFrame([("c", T, D, 1200.0, 4), ("c", T, late, 9999.0, 4)], BUCKETS)
    fleet = spark.createDataFrame([("c", T, D, 5.0, 2), ("c", T + dt.timedelta(seconds=30), D, 60.5, 16)], BUCKETS)
    # 1200 is a wait of exactly 600 seconds, which is not yet delayed; then 60 are done and 60.5 come
    assert [tuple(r) for r in capacity_use.size_simulation(own, fleet, [2]).collect()] == [("c", 2, 16, 2, 1, 600.25)]


def test_periods_do_not_overlap(spark):
    day = lambda n: D + dt.timedelta(days=n)
    kinds = {**dict.fromkeys(ITEM_USAGE_DOUBLES, "double"),
             **dict.fromkeys(ITEM_USAGE_LONGS, "long")}
    rows = spark.createDataFrame(
        [("I", day(0), "w", "Billable", 1.5, 2), ("i", day(0), None, "Non-Billable", None, 3), ("i", day(5), "w", "Billable", 99.0, 9),
         ("i", day(16), None, "Billable", None, None), ("j", day(17), "w", "Billable", 7.0, 7), ("j", day(30), "V", "Billable", 4.0, 1)],
        "item_id string, snapshot_date date, workspace_id string, billing_type string, sum_cu double, count_operations long")
    for c in ("artifact_kind", "premium_capacity_id", *kinds):
        if c not in rows.columns:
            rows = rows.selectExpr("*", f"cast(null as {kinds.get(c, 'string')}) {c}")
    got = {tuple(r) for r in capacity_use.item_cost_periods(rows).collect()}
    assert got == {("i", day(0), "w", 1.5, 5, None), ("i", day(16), None, None, None, 2), ("j", day(30), "v", 4.0, 1, 0)}
    assert capacity_use.item_cost_periods(rows.limit(0)).count() == 0
