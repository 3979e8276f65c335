"""The daily run writes every layer, and running it again appends nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tenantlens.plans import daily_run, histories, history_store
from tenantlens.plans.model import GovernanceModel
from tests.compare import assert_same, spark_rows


def test_second_run_changes_no_counts(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/model"
    daily_run.run_daily(spark, tables, out_dir=out)
    first = {(r.layer, r.table_name): r.row_count for r in daily_run.run_report(spark, out).collect()}
    daily_run.run_daily(spark, tables, out_dir=out)
    second = {(r.layer, r.table_name): r.row_count for r in daily_run.run_report(spark, out).collect()}
    assert first == second
    assert {layer for layer, _ in first} == {"bronze", "silver", "gold", "report"}
    assert first[("gold", "fact_activity")] == first[("silver", "activity")]
    # a rebuild that stopped half-way leaves the last complete table in place
    os.makedirs(f"{out}/gold/dim_item/run=99999999T000000")
    assert daily_run.read_table(spark, out, "gold", "dim_item").count() == first[("gold", "dim_item")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_day_gives_the_same_histories_as_a_full_build(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    raw = GovernanceModel(spark, tables)
    day = raw.raw("lookup_responses").agg({"fetched_date": "max"}).first()[0] - dt.timedelta(days=1)
    first = spark_rows(daily_run.daily_history_merge(spark, tables, day, f"{scratch}/state"))
    assert len(first[1]) == len(histories.SPECS)
    for name, (table, column) in history_store.SOURCES.items():
        full = getattr(histories, name)(raw.raw(table).where(f"{column} <= date'{day}'"))
        assert_same(spark_rows(history_store.read_history(spark, f"{scratch}/state", name)), spark_rows(full))
    assert_same(spark_rows(daily_run.daily_history_merge(spark, tables, day, f"{scratch}/state")), first)
