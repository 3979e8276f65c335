"""The clean-up and gateway reliability analyses against hand-worked expectations."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans import diagnostics

D1, D2 = dt.date(2024, 3, 4), dt.date(2024, 3, 11)


def test_orphaned_items(spark):
    items = spark.createDataFrame([("i1", "A", "Report", "w1"), ("i2", "B", "Report", "w2"),
                                   ("i3", "C", "Report", "w3"), ("i4", "D", "Report", None)],
                                  "item_id string, item_name string, item_type string, "
                                  "workspace_id string")
    ws = spark.createDataFrame([("w1", "Active"), ("w2", "Deleted")],
                               "workspace_id string, state string")
    got = {(r.item_id, r.reason) for r in diagnostics.orphaned_items(items, ws).collect()}
    assert got == {("i2", "workspace_deleted"), ("i3", "workspace_missing"),
                   ("i4", "workspace_missing")}


def test_gateway_failure_rate_counts_each_refresh_once_per_gateway(spark):
    t = lambda d, h: dt.datetime.combine(d, dt.time(h))
    refreshes = spark.createDataFrame(
        [("r1", "m1", t(D1, 1), True), ("r2", "m1", t(D1, 5), False), ("r3", "m1", t(D2, 1), True),
         ("r4", "m2", t(D1, 2), True), ("r5", "m1", None, True)],
        "refresh_id string, item_id string, start_time timestamp, is_failure boolean")
    links = spark.createDataFrame(
        # m1 uses g1 through two datasources until D2, then g2; m2 never uses a gateway.
        [("m1", "s1", "g1", D1, D2), ("m1", "s2", "g1", D1, D2), ("m1", "s3", "g2", D2, None),
         ("m2", "s4", None, D1, None)],
        "dataset_id string, datasource_id string, gateway_id string, valid_from date, valid_to date")
    gateways = spark.createDataFrame([("g1", "Gate one", D1, None, True)],
                                     "gateway_id string, display_name string, valid_from date, "
                                     "valid_to date, is_current boolean")
    got = {(r.gateway_id, r.gateway_name, r.week_start_date, r.refreshes, r.failed_refreshes,
            r.failure_rate_pct)
           for r in diagnostics.gateway_failure_rate(refreshes, links, gateways).collect()}
    assert got == {("g1", "Gate one", D1, 2, 1, 50.0), ("g2", None, D2, 1, 1, 100.0)}
