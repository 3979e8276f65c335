"""The last change before each failed refresh, against a direct search over the collected tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tenantlens import jobs
from tenantlens.plans import diagnostics
from tenantlens.plans.model import GovernanceModel


def direct(runs, item_changes, links, gateways) -> set[tuple]:
    first_link, first_gateway, of_item = {}, {}, defaultdict(list)
    for link in links:
        first_link[link.dataset_id] = min(link.valid_from, first_link.get(link.dataset_id, link.valid_from))
        of_item[link.dataset_id].append(link)
    for g in gateways:
        first_gateway[g.gateway_id] = min(g.valid_from, first_gateway.get(g.gateway_id, g.valid_from))
    found = set()
    for run in runs:
        if not run.is_failure or run.start_time is None:
            continue
        day, own = run.start_time.date(), of_item[run.item_id]
        used = {k.gateway_id for k in own if k.valid_from <= day and (k.valid_to is None or k.valid_to > day)}
        changes = {"item": [c.changed_on for c in item_changes if c.item_id == run.item_id],
                   "datasource": [d for k in own for d in (k.valid_from, k.valid_to) if d != first_link[run.item_id]],
                   "gateway": [d for g in gateways if g.gateway_id in used for d in (g.valid_from, g.valid_to) if d != first_gateway[g.gateway_id]]}
        earlier = [r.start_time for r in runs if r.item_id == run.item_id and not r.is_failure and r.start_time and r.start_time < run.start_time]
        for source, days in changes.items():
            days = [d for d in days if d and d <= day]
            if days:
                since = not earlier or max(earlier).date() < max(days)
                found.add((run.refresh_id, run.item_id, run.start_time, source, max(days), (day - max(days)).days, since))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_direct_search(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    m = GovernanceModel(spark, tables)
    expected = direct(m.fact_refresh.collect(), diagnostics.attribute_change_log(m.item_history).collect(),
                      m.datasource_history.collect(), m.gateway_history.collect())
    got = [tuple(r) for r in jobs.refresh_failure_changes(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_changes_on_the_day_and_before_a_success(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    runs = spark.createDataFrame([("ok", "i", at(5, 9), False), ("r1", "i", at(5, 12), True), ("r2", "i", at(9, 1), True), ("r3", "j", at(1, 1), True), ("r4", "i", None, True)],
                                 "refresh_id string, item_id string, start_time timestamp, is_failure boolean")
    day = lambda d: dt.date(2024, 3, d)
    changes = spark.createDataFrame([("i", day(5)), ("i", day(10)), ("j", day(2))], "item_id string, changed_on date")
    links = spark.createDataFrame([("i", "g", day(1), day(7)), ("i", "h", day(7), None)], "dataset_id string, gateway_id string, valid_from date, valid_to date")
    gateways = spark.createDataFrame([("g", day(1), day(3)), ("g", day(3), None), ("h", day(1), day(8)), ("h", day(8), None)], "gateway_id string, valid_from date, valid_to date")
    got = {(r.refresh_id, r.source): (r.last_changed_on.day, r.days_before, r.since_last_success)
           for r in diagnostics.refresh_failure_changes(runs, changes, links, gateways).collect()}
    assert got == {("r1", "item"): (5, 0, False), ("r1", "gateway"): (3, 2, False),
                   ("r2", "item"): (5, 4, False), ("r2", "datasource"): (7, 2, True), ("r2", "gateway"): (8, 1, True)}
