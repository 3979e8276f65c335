"""Measures follow the model's links: filters, NULL groups, inactive links, single values."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans.measures import MEASURES, measure_slice
from tenantlens.plans.reports import planning_kpis, refresh_kpis

D = dt.date(2024, 6, 1)


def model(spark):
    t = {
        "dim_item": spark.createDataFrame(
            [("i1", "Sales", "SemanticModel", "w1"), ("i2", "Ops", "Report", "w2")],
            "item_id string, item_name string, item_type string, workspace_id string"),
        "dim_workspace": spark.createDataFrame([("w1", "Finance", "c1"), ("w2", "Ops", None)],
                                               "workspace_id string, workspace_name string, "
                                               "capacity_id string"),
        "dim_date": spark.createDataFrame([(D, "2024-06")], "date_id date, year_month string"),
        "fact_refresh": spark.createDataFrame(
            [("r1", "i1", D, True, 10, dt.datetime(2024, 6, 1, 1)),
             ("r2", "i1", D, False, 20, dt.datetime(2024, 6, 2, 1)),
             ("r3", "orphan", D, None, None, dt.datetime(2024, 6, 3, 1))],
            "refresh_id string, item_id string, date_id date, is_failure boolean, "
            "duration_seconds long, end_time timestamp"),
        "fact_activity": spark.createDataFrame([("u1",), (None,), ("u1",), ("U1",)], "user_id string"),
        "fact_capacity_consumption": spark.createDataFrame(
            [("i1", "w1", D, 5.0), ("i2", "w2", dt.date(2024, 6, 2), 7.0)],
            "item_id string, workspace_id string, date_id date, sum_cu double"),
        "capacity_planning_summary": spark.createDataFrame(
            [("c1", "High", "x", 10.0, None, None, 1.5), ("c2", "High", "y", 10.0, None, None, 1.5)],
            "capacity_id string, forecast_confidence string, confidence_caveat string, "
            "current_headroom_pct double, projected_saturation_date date, "
            "weeks_to_saturation double, growth_pct_per_week double"),
    }
    return t


D2 = dt.date(2024, 6, 2)
# What each measure gives on the two days of the model below. Tables without a link to the
# calendar give their total on both.
BY_DAY = {
    "Total Refreshes": (2, 1), "Failed Refreshes": (1, 0), "Success Rate %": (50.0, 100.0), "Avg Duration (s)": (15.0, 30.0),
    "Days Since Refresh": (5, 5), "Failed Refreshes Color": ("#C76A5F", "#45B499"), "Refresh Success Rate Color": ("#C76A5F", "#45B499"),
    "Distinct Publishers": (3, 3), "Total Items": (4, 4), "Compute": (1, 1), "Data": (1, 1), "Presentation": (2, 2),
    "Total CU (Item Trend)": (12.0, 12.0), "Total CU": (100.0, 50.0), "Total CU (Item, by Date)": (5.0, 7.0), "Avg Daily CU": (100.0, 50.0),
    "Interactive %": (75.0, 25.0), "Background %": (25.0, 75.0), "CU % of Base": (25.0, 50.0), "Monthly Cost (USD)": (7776.0, 7776.0),
    "Idle Cost (USD)": (5832.0, 3888.0), "Tracked Items": (5, 5), "Active Items": (2, 2), "Inactive Items": (1, 1), "Cleanup Candidates": (1, 1),
    "No Signal Items": (1, 1), "Projected Saturation Date": (D2, D2), "Weeks to Saturation": (8.0, 8.0), "Current Headroom %": (40.0, 40.0),
    "Weekly CU Growth %": (2.5, 2.5), "Forecast Confidence": ("High — steady", "High — steady"), "Forecast Confidence Color": ("#45B499", "#45B499")}


def test_every_measure_by_day(spark):
    t = model(spark) | {
        "dim_date": spark.createDataFrame([(D,), (D2,)], "date_id date"),
        "dim_item": spark.createDataFrame([("a", "Notebook"), ("b", "Lakehouse"), ("c", "Report"), ("d", "App")], "item_id string, item_type string"),
        "fact_refresh": spark.createDataFrame(
            [("r1", D, True, 10, dt.datetime(2024, 6, 9)), ("r2", D, False, 20, dt.datetime(2024, 6, 1, 5)), ("r3", D2, None, 30, dt.datetime(2024, 6, 2, 5))],
            "refresh_id string, date_id date, is_failure boolean, duration_seconds long, end_time timestamp"),
        "fact_activity": spark.createDataFrame([("u1", D), (None, D), ("u1", D2), ("U1", D2)], "user_id string, date_id date"),
        "fact_capacity_utilization": spark.createDataFrame([(D, 100.0, 2.0, 8, 30.0, 10.0), (D2, 50.0, 4.0, 8, 10.0, 30.0)],
                                                           "date_id date, sum_cu double, avg_cu double, base_capacity_units long, avg_interactive double, avg_background double"),
        "fact_item_lifecycle": spark.createDataFrame([(s,) for s in ("Active", "Active", "Inactive", "Cleanup Candidate", "No Activity Recorded")], "lifecycle_status string"),
        "capacity_planning_summary": spark.createDataFrame(
            [("c1", "High", "steady", 40.0, D2, 8.0, 2.5)],
            "capacity_id string, forecast_confidence string, confidence_caveat string, current_headroom_pct double, projected_saturation_date date, "
            "weeks_to_saturation double, growth_pct_per_week double")}
    got = {}
    for name in MEASURES:
        use = ("dim_date",) if MEASURES[name].table == "fact_refresh" else ()
        rows = {r[0]: r[1] for r in measure_slice(t, name, by=["dim_date.date_id"], use=use, as_of=dt.date(2024, 6, 7)).collect()}
        got[name] = (rows.pop(D), rows.pop(D2))
        assert not rows, name
    assert got == BY_DAY


def test_all_measures_are_defined():
    assert len(MEASURES) == 32


def test_grouping_keeps_orphans_as_null_group(spark):
    got = {tuple(r) for r in measure_slice(model(spark), "Total Refreshes",
                                           by=["dim_item.item_name"]).collect()}
    assert got == {("Sales", 2), (None, 1)}


def test_filter_through_two_hops(spark):
    got = measure_slice(model(spark), "Failed Refreshes", by=[],
                        filters={"dim_workspace.workspace_name": ["Finance"]}).collect()
    assert got[0][0] == 1
    rate = measure_slice(model(spark), "Success Rate %", by=["dim_item.item_name"]).collect()
    assert {tuple(r) for r in rate} == {("Sales", 50.0), (None, 100.0)}


def test_inactive_date_link_only_when_enabled(spark):
    t = model(spark)
    off = measure_slice(t, "Total CU (Item Trend)", filters={"dim_date.year_month": ["1999-01"]})
    assert off.collect()[0][0] == 12.0
    on = measure_slice(t, "Total CU (Item, by Date)", by=["dim_date.year_month"])
    assert {tuple(r) for r in on.collect()} == {("2024-06", 5.0), (None, 7.0)}


def test_distinct_publishers_counts_missing_user_once(spark):
    got = measure_slice(model(spark), "Distinct Publishers").collect()
    assert got[0][0] == 3


def test_single_value_measures(spark):
    t = model(spark)
    both = planning_kpis(t["capacity_planning_summary"]).collect()[0]
    assert both.forecast_confidence == "High" and both.confidence_caveat is None
    assert both.forecast_confidence_text == "High — " and both.current_headroom_pct == 10.0
    one = planning_kpis(t["capacity_planning_summary"], "c2").collect()[0]
    assert one.confidence_caveat == "y" and one.confidence_color == "#45B499"


def test_refresh_cards_on_empty_input(spark):
    t = model(spark)
    empty = t["fact_refresh"].limit(0)
    row = refresh_kpis(empty, t["fact_activity"], dt.date(2024, 7, 1)).collect()[0]
    assert (row.total_refreshes, row.failed_refreshes, row.success_rate_pct) == (0, 0, None)
    assert row.failed_color == "#45B499" and row.success_color == "#C76A5F"


def test_filter_and_grouping_share_a_dimension(spark):
    got = measure_slice(model(spark), "Total Refreshes", by=["dim_item.item_name"],
                        filters={"dim_item.item_type": ["SemanticModel"]}).collect()
    assert [tuple(r) for r in got] == [("Sales", 2)]
    got = measure_slice(model(spark), "Success Rate %", by=["dim_workspace.workspace_name"],
                        filters={"dim_item.item_type": ["SemanticModel"]}).collect()
    assert [tuple(r) for r in got] == [("Finance", 50.0)]
