"""The reviews against hand-worked rows."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans import reviews

D = dt.date(2024, 3, 4)
T = dt.datetime(2024, 3, 4, 10)


def minutes(n: int) -> dt.datetime:
    return T + dt.timedelta(minutes=n)


def test_throttled_days_take_own_and_first_deliveries(spark):
    columns = ("capacity_id string, window_start_time timestamp, fetched_date date, "
               "interactive_delay_pct double, interactive_rejection_pct double")
    later = D + dt.timedelta(days=1)
    own = spark.createDataFrame([("c1", T, D, 5.0, None), ("c1", T, later, 50.0, 9.0), ("c1", minutes(1), D, float("nan"), 0.0),
                                 ("c2", T, D, 0.0, None)], columns)
    fleet = spark.createDataFrame([("c1", T, D - dt.timedelta(days=1), 99.0, 99.0), ("c3", minutes(2), D, None, 3.0),
                                   ("c3", minutes(2), D, None, 3.0)], columns)
    got = {tuple(r) for r in reviews.throttled_days(own, fleet).collect()}
    assert got == {("c1", D, 2, 1, 1, 0, 5.0, 0.0, T, T), ("c3", D, 1, 1, 0, 1, None, 3.0, minutes(2), minutes(2))}


def test_outages_end_with_any_other_run(spark):
    runs = spark.createDataFrame(
        [("a", "r1", T, True), ("a", "r2", minutes(5), True), ("a", "r3", minutes(9), None), ("a", "r4", minutes(20), True),
         ("b", "r5", T, False), ("b", "r6", None, True), ("c", "r8", T, True), ("c", "r7", T, True)],
        "item_id string, refresh_id string, start_time timestamp, is_failure boolean")
    got = {tuple(r) for r in reviews.refresh_outages(runs).collect()}
    assert got == {("a", "r1", T, minutes(5), 2, minutes(9), 540), ("a", "r4", minutes(20), minutes(20), 1, None, None),
                   ("c", "r7", T, T, 2, None, None)}


def test_access_drift_compares_writing_and_resharing(spark):
    items = spark.createDataFrame([("i", "w")], "item_id string, workspace_id string")
    shares = spark.createDataFrame(
        [("i", "p1", "One", "g1", "Owner", True), ("i", "p2", "Two", "g2", "Read", True), ("i", "p3", "Three", "g3", None, True),
         ("i", "p4", "Four", None, "Owner", True), ("gone", "p1", "One", "g1", "Owner", True), ("i", "p5", "Five", "g1", "Owner", False)],
        "item_id string, principal_identifier string, principal_display_name string, graph_id string, access_right string, is_current boolean")
    roles = spark.createDataFrame([("w", "g1", "Contributor", True), ("w", "g2", "Admin", True), ("w", "g3", "Viewer", True)],
                                  "workspace_id string, principal_id string, role string, is_current boolean")
    got = {tuple(r) for r in reviews.access_drift(items, shares, roles).collect()}
    assert got == {("i", "p1", "One", "w", "Contributor", "Owner", "broader"), ("i", "p2", "Two", "w", "Admin", "Read", "narrower")}


def test_unused_access_matches_users_loosely_and_objects_exactly(spark):
    roles = spark.createDataFrame([("w", "p", "User", "Ann@x.example ", "Admin"), ("w", "g", "Group", None, "Viewer")],
                                  "workspace_id string, principal_id string, principal_type string, user_principal_name string, role string")
    shares = spark.createDataFrame([("i", "p", "User", "ann@x.example", "Read"), ("j", "q", "User", " ", "Read")],
                                   "item_id string, principal_identifier string, principal_type string, email_address string, access_right string")
    events = spark.createDataFrame([("ANN@x.example", "w", "i", T), ("ann@x.example", "w", "k", None), (" ", "w", "j", T), (None, "w", "i", T)],
                                   "user_id string, workspace_id string, item_id string, creation_time timestamp")
    got = {(r.scope, r.object_id, r.use_count, r.last_used_at, r.days_since_last_use)
           for r in reviews.unused_access(roles, shares, events, dt.date(2024, 3, 6)).collect()}
    assert got == {("workspace", "w", 2, T, 2), ("item", "i", 1, T, 2), ("item", "j", 0, None, None)}


def test_relationship_check_counts_orphans_and_repeated_keys(spark):
    columns: dict[str, set[str]] = {}
    for many, links in reviews.RELATIONSHIPS.items():
        for column, (one, key) in links.items():
            columns.setdefault(many, set()).add(column)
            columns.setdefault(one, set()).add(key)
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in sorted(own))) for name, own in columns.items()}
    tables["fact_refresh"] = spark.createDataFrame([("i1", None), ("i2", None), ("i2", "d"), (None, "e")], "item_id string, date_id string")
    tables["dim_item"] = spark.createDataFrame([("i1", "w"), ("i1", None)], "item_id string, workspace_id string")
    got = {(r.many_table, r.many_column): tuple(r)[2:] for r in reviews.relationship_check(tables).collect()}
    assert len(got) == 17
    assert got["fact_refresh", "item_id"] == ("dim_item", 4, 1, 2, 1)
    assert got["fact_refresh", "date_id"] == ("dim_date", 4, 2, 2, 0)
    assert got["dim_item", "workspace_id"] == ("dim_workspace", 2, 1, 1, 0)
    assert got["dim_workspace", "capacity_id"] == ("dim_capacity", 0, 0, 0, 0)


def test_source_reach_counts_models_once_and_takes_their_latest_run(spark):
    links = spark.createDataFrame(
        [("m1", "s1", "Sql", "{a}"), ("m1", "s2", "Sql", "{a}"), ("m2", "s3", "Sql", "{a}"), ("m3", "s4", "Sql", None), ("m3", "s5", "Sql", None)],
        "item_id string, datasource_id string, datasource_type string, connection_details_json string")
    items = spark.createDataFrame([("m1", "w"), ("m2", "w")], "item_id string, workspace_id string")
    runs = spark.createDataFrame([("m1", "r1", T, False), ("m1", "r2", T, True), ("m2", "r3", T, True), ("m2", "r4", minutes(1), False), ("m3", "r5", None, True)],
                                 "item_id string, refresh_id string, start_time timestamp, is_failure boolean")
    got = {tuple(r) for r in reviews.source_outage_reach(links, items, runs).collect()}
    assert got == {("s1", "Sql", 2, 1, 1), ("s4", "Sql", 1, 0, 0), ("s5", "Sql", 1, 0, 0)}


def test_changes_find_the_edits_between_two_listings(spark):
    day = lambda n: D + dt.timedelta(days=n)
    at = lambda n: T + dt.timedelta(days=n)
    versions = spark.createDataFrame([("a", day(0), day(7)), ("a", day(7), day(14)), ("b", day(7), None), ("c", day(0), None)],
                                     "item_id string, valid_from date, valid_to date")
    days = spark.createDataFrame([(day(n),) for n in (0, 7, 7, 14)], "snapshot_date date")
    events = spark.createDataFrame(
        [("e1", "a", at(0), "EditReport", "Ann@x.example", None), ("e2", "a", at(7), "updateReport", " ann@x.example", False), ("e3", "a", at(7), "DeleteReport", " ", False),
         ("e4", "a", at(3), "ViewReport", "bob", False), ("e5", "a", at(3), "EditReport", "bob", True), ("e6", "b", at(8), "CreateReport", "bob", False)],
        "event_id string, item_id string, creation_time timestamp, activity string, user_id string, is_failure boolean")
    got = {tuple(r) for r in reviews.item_change_authors(versions, days, events.withColumn("date_id", events.creation_time.cast("date"))).collect()}
    assert got == {("a", day(7), "changed", 3, 1, at(7), "DeleteReport", " "), ("a", day(14), "removed", 2, 1, at(7), "DeleteReport", " "),
                   ("b", day(7), "added", 0, 0, None, None, None)}


def test_idle_models_are_measured_by_their_usual_interval(spark):
    runs = spark.createDataFrame(
        [("m", "r1", T, "Completed"), ("m", "r2", T + dt.timedelta(milliseconds=400), "Completed"), ("m", "r3", minutes(10), "Completed"), ("m", "r4", minutes(30), "Failed"),
         ("m", "r5", minutes(30), None), ("m", "r6", minutes(90), "Completed"), ("n", "r7", minutes(20), "Completed"), ("n", "r8", None, "Completed"), ("gone", "r9", T, "Completed")],
        "item_id string, refresh_id string, start_time timestamp, status string")
    items = spark.createDataFrame([("m",), ("n",), ("o",)], "item_id string")
    got = {tuple(r) for r in reviews.stalled_refreshes(runs, items, minutes(75)).collect()}
    assert got == {("m", minutes(30), None, 900.0, 2700, 3.0), ("n", minutes(20), "Completed", None, 3300, None)}
