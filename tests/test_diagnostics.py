"""Look-back summaries against a brute-force count, and the access analyses."""

from __future__ import annotations

import datetime as dt
import random

from tenantlens.plans import diagnostics

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)
DAY = dt.timedelta(hours=24)


def brute_force(failures, events):
    out = {}
    for rid, item, start, _ in failures:
        hits = [e for e in events if item is not None and start is not None and e[1] == item
                and e[2] is not None and start - DAY <= e[2] < start]
        last = max(hits, key=lambda e: (e[2], e[0])) if hits else None
        out[rid] = (len(hits), last[2] if last else None, last[3] if last else None,
                    last[4] if last else None)
    return out


def run(spark, failures, events):
    refreshes = spark.createDataFrame(
        [(r, i, s, st, True) for r, i, s, st in failures],
        "refresh_id string, item_id string, start_time timestamp, status string, is_failure boolean")
    activity = spark.createDataFrame(
        events, "event_id string, item_id string, creation_time timestamp, activity string, user_id string")
    got = diagnostics.activity_before_failure(refreshes, activity)
    return {r.refresh_id: (r.activity_count, r.last_activity_time, r.last_activity, r.last_user_id)
            for r in got.collect()}


def test_edges_ties_and_missing_values(spark):
    failures = [("f1", "A", T0, "Failed"), ("f2", "A", None, "Failed"), ("f3", None, T0, "Failed"),
                ("f4", "B", T0, "Failed"), ("f5", "A", T0 + DAY, "PartialFailure")]
    events = [("e1", "A", T0 - DAY, "open", "u1"),           # exactly at the window start: in
              ("e2", "A", T0, "edit", "u2"),                 # at the failure start: out
              ("e3", "A", T0 - dt.timedelta(hours=1), "view", "u3"),
              ("e4", "A", T0 - dt.timedelta(hours=1), "share", "u4"),  # tie: larger id wins
              ("e5", "A", None, "view", "u5"),
              ("e6", "A", T0 - DAY - dt.timedelta(microseconds=1), "old", "u6"),
              ("e7", None, T0 - dt.timedelta(hours=2), "ws", "u7")]
    got = run(spark, failures, events)
    assert got == brute_force(failures, events)
    assert got["f1"][0] == 3 and got["f1"][2:] == ("share", "u4")
    assert got["f2"][0] == 0 and got["f3"][0] == 0 and got["f4"] == (0, None, None, None)


def test_random_against_brute_force(spark):
    rng = random.Random(11)
    items = ["A", "B", "C"]
    events = [(f"e{i:04d}", rng.choice(items),
               T0 + dt.timedelta(minutes=rng.randint(-4000, 4000)), rng.choice(["v", "e"]),
               rng.choice(["u1", "u2"])) for i in range(400)]
    failures = [(f"f{i}", rng.choice(items), T0 + dt.timedelta(minutes=rng.randint(-3000, 3000)),
                 "Failed") for i in range(60)]
    assert run(spark, failures, events) == brute_force(failures, events)


def test_equal_failures_all_stay(spark):
    failures = [("f1", "A", T0, "Failed")] * 2
    refreshes = spark.createDataFrame([(*f, True) for f in failures],
                                      "refresh_id string, item_id string, start_time timestamp, status string, is_failure boolean")
    activity = spark.createDataFrame([("e1", "A", T0 - dt.timedelta(hours=1), "open", "u1")],
                                     "event_id string, item_id string, creation_time timestamp, activity string, user_id string")
    got = [r.activity_count for r in diagnostics.activity_before_failure(refreshes, activity).collect()]
    assert got == [1, 1]


def test_effective_access_unions_roles_and_shares(spark):
    items = spark.createDataFrame([("i1", "w1"), ("i2", "w2")], "item_id string, workspace_id string")
    roles = spark.createDataFrame([("w1", "p1", "P One", "User", "Admin")],
                                  "workspace_id string, principal_id string, "
                                  "principal_display_name string, principal_type string, role string")
    shares = spark.createDataFrame([("i1", "p1", "P One", "User", "Read"),
                                    ("gone", "p2", "P Two", "User", "Read")],
                                   "item_id string, principal_identifier string, "
                                   "principal_display_name string, principal_type string, "
                                   "access_right string")
    got = {tuple(r) for r in diagnostics.effective_access(items, roles, shares)
           .select("item_id", "grant_source", "principal", "access").collect()}
    assert got == {("i1", "workspace_role", "p1", "Admin"), ("i1", "item_share", "p1", "Read")}


def test_access_change_log_events(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 2, 1)
    cols = ("workspace_id string, principal_id string, role string, valid_from date, "
            "valid_to date")
    roles = spark.createDataFrame([("w", "p", "Viewer", d1, d2), ("w", "p", "Admin", d2, d3),
                                   ("w", "q", "Member", d2, None)], cols)
    shares = spark.createDataFrame([], "item_id string, principal_identifier string, "
                                   "access_right string, valid_from date, valid_to date")
    got = sorted(tuple(r) for r in diagnostics.access_change_log(roles, shares).collect())
    assert got == [("workspace", "w", "p", d1, "granted", None, "Viewer"),
                   ("workspace", "w", "p", d2, "changed", "Viewer", "Admin"),
                   ("workspace", "w", "p", d3, "revoked", "Admin", None),
                   ("workspace", "w", "q", d2, "granted", None, "Member")]
