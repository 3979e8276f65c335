"""Jobs that keep state between runs: the day-by-day history replay and the daily run.

State is written below a folder (by default a fresh one below the session's checkpoint
folder). Each step reads the tables the previous step wrote, so plans never grow with
the number of days and a stopped run resumes from what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans import (checks, diagnostics, forecast as fc, gold, histories, history_store,
                              loads, reports, silver)
from tenantlens.plans.model import DEFAULT_AS_OF, GovernanceModel
from tenantlens.session import configure, fresh_state_path
from tenantlens.sources.tables import read_raw


def replay_item_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> str:
    """Apply the item listings one day at a time onto the stored history.

    Each day adds the versions that it opened and closed. A day already stored is skipped, so a
    stopped replay resumes after the last stored day. Returns the state folder.
    """
    configure(spark)
    root = (state_dir or fresh_state_path(spark, "history_backfill_replay")).rstrip("/")
    snapshots = read_raw(spark, tables_dir, "item_snapshots")
    # One row per listing day: the replay's schedule, bounded by the calendar.
    for row in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        history_store.merge_day(spark, snapshots, root, "item_history", row[0])
    return root


def stored_history(spark: SparkSession, state_dir: str, day: dt.date) -> DataFrame:
    """The history as stored after a replayed day."""
    return history_store.read_history(spark, state_dir, "item_history", until=day)


def history_backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the item listings day by day and report each day's version changes."""
    root = replay_item_history(spark, tables_dir)
    days = read_raw(spark, tables_dir, "item_snapshots").select("snapshot_date").distinct()
    return history_store.version_changes_by_day(history_store.read_history(spark, root, "item_history"), days).orderBy("snapshot_date")


def run_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              as_of: dt.date = DEFAULT_AS_OF) -> str:
    """The scheduled daily run over the landed sources; returns the output folder.

    1. Bronze: typed logs appended idempotently (activity and usage by batch date;
       refreshes, jobs and buckets by key), only new days merged into the version histories,
       failed lookups stored by day.
    2. Silver: histories enriched; logs deduplicated and enriched from stored bronze.
    3. Gold and forecast: the star schema and planning tables rebuilt.
    4. Report model: the page cards rebuilt from gold.
    Every table is written once; later steps read what earlier steps wrote. A rebuilt table goes
    to a folder of this run, so a stopped run leaves the earlier one readable; :func:`read_table`
    takes the last complete one. Folders of earlier runs are the caller's to remove.
    """
    configure(spark)
    out = (out_dir or fresh_state_path(spark, "tenant_daily_run")).rstrip("/")
    raw = GovernanceModel(spark, tables_dir, as_of)

    def write(layer: str, name: str, df: DataFrame) -> DataFrame:
        return loads.replace_table(df, f"{out}/{layer}/{name}")

    # Bronze: idempotent appends of the typed logs.
    act, usage, refreshes, jobs_log, buckets = (
        loads.load_log(raw, out, name) for name in ("activity", "item_usage", "refreshes", "job_runs", "cu_buckets"))
    hist = {name: history_store.advance(spark, raw.raw(table), f"{out}/bronze", name)
            for name, (table, _) in history_store.SOURCES.items()}
    history_store.store_failed_lookups(spark, raw.raw("lookup_responses"), f"{out}/bronze")

    # Silver.
    caps = write("silver", "capacities", silver.silver_capacities(hist["capacity_history"]))
    wss = write("silver", "workspaces", silver.silver_workspaces(hist["workspace_history"], caps))
    items = write("silver", "items", silver.silver_items(hist["item_history"], wss))
    gateways = write("silver", "gateways", hist["gateway_history"])
    s_act = loads.add_activity(act, items, out)
    s_ref = loads.add_refreshes(refreshes, items, out)
    s_jobs = loads.add_job_runs(jobs_log, hist["workspace_history"], out)
    deltas = loads.add_usage_deltas(usage, items, out)
    daily = write("silver", "daily_capacity_usage", silver.daily_capacity_usage(buckets))
    write("silver", "datasources", silver.silver_datasources(hist["datasource_history"], items))
    write("silver", "workspace_roles",
          silver.silver_workspace_roles(hist["workspace_role_history"], hist["workspace_history"]))
    write("silver", "item_shares", silver.silver_item_shares(hist["item_share_history"], items))

    # Gold.
    g = {}
    g["dim_capacity"] = write("gold", "dim_capacity", gold.dim_capacity(caps))
    g["dim_workspace"] = write("gold", "dim_workspace", gold.dim_workspace(wss))
    g["dim_item"] = write("gold", "dim_item", gold.dim_item(items))
    g["dim_user"] = write("gold", "dim_user", gold.dim_user(s_act))
    g["dim_gateway"] = write("gold", "dim_gateway", gold.dim_gateway(gateways))
    g["dim_date"] = write("gold", "dim_date", gold.dim_date(
        [s_act.select(F.to_date("creation_time")), s_ref.select(F.to_date("start_time")),
         s_jobs.select(F.to_date("start_time")), deltas.select("ingestion_date"),
         daily.select("date_id")], as_of))
    g["fact_activity"] = write("gold", "fact_activity", gold.fact_activity(s_act))
    g["fact_refresh"] = write("gold", "fact_refresh", gold.fact_refresh(s_ref))
    g["fact_capacity_consumption"] = write("gold", "fact_capacity_consumption",
                                           gold.fact_capacity_consumption(deltas))
    g["fact_capacity_utilization"] = write("gold", "fact_capacity_utilization", daily)
    g["fact_item_job_history"] = write("gold", "fact_item_job_history",
                                       gold.fact_item_job_history(s_jobs))
    g["fact_item_lifecycle"] = write("gold", "fact_item_lifecycle", gold.item_lifecycle(
        g["dim_item"], g["fact_refresh"], g["fact_item_job_history"], g["fact_activity"], as_of))
    g["bridge_item_datasource"] = write("gold", "bridge_item_datasource",
                                        gold.bridge_item_datasource(hist["datasource_history"]))
    g["bridge_workspace_access"] = write(
        "gold", "bridge_workspace_access", gold.bridge_workspace_access(hist["workspace_role_history"]))
    g["bridge_item_access"] = write("gold", "bridge_item_access",
                                    gold.bridge_item_access(hist["item_share_history"]))
    weekly = fc.weekly_capacity_usage(daily)
    fit = write("gold", "capacity_trend_fit", fc.capacity_trend_fit(weekly))
    g["fact_capacity_forecast"] = write("gold", "fact_capacity_forecast",
                                        fc.capacity_forecast(weekly, fit))
    g["capacity_planning_summary"] = write("gold", "capacity_planning_summary",
                                           fc.capacity_planning_summary(
                                               fit, g["fact_capacity_forecast"], g["dim_capacity"]))

    # Report model.
    write("report", "refresh_kpis", reports.refresh_kpis(g["fact_refresh"], g["fact_activity"], as_of))
    write("report", "cost_kpis", reports.cost_kpis(g["fact_capacity_utilization"]))
    write("report", "planning_kpis", reports.planning_kpis(g["capacity_planning_summary"]))
    write("report", "cleanup_kpis", reports.cleanup_kpis(g["fact_item_lifecycle"]))
    write("report", "overview_kpis", reports.overview_kpis(g["dim_item"]))
    write("report", "activity_before_failure",
          diagnostics.activity_before_failure(g["fact_refresh"], g["fact_activity"]))
    return out


def read_table(spark: SparkSession, out_dir: str, layer: str, name: str) -> DataFrame:
    """A table as the last daily run that finished writing it left it."""
    if name in histories.SPECS:
        return history_store.read_history(spark, f"{out_dir.rstrip('/')}/{layer}", name)
    return loads.read_table(spark, f"{out_dir.rstrip('/')}/{layer}/{name}")


def run_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts of every table a daily run wrote, by layer."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = {}
    for layer in fs.listStatus(root):
        for table in fs.listStatus(layer.getPath()):
            names = layer.getPath().getName(), table.getPath().getName()
            tables["/".join(names)] = read_table(spark, out_dir, *names)
    counts = checks.table_counts(tables)
    parts = F.split(F.col("table_name"), "/")
    return counts.select(parts[0].alias("layer"), parts[1].alias("table_name"),
                         "row_count").orderBy("layer", "table_name")


def daily_history_merge(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2024, 6, 30),
                        state_dir: str | None = None) -> DataFrame:
    """Merge one day's listings and lookups into the stored histories and report what changed.

    Histories that are not stored yet are first loaded from all earlier days. Later days are
    not read, and merging a day again changes nothing.
    """
    configure(spark)
    root = (state_dir or fresh_state_path(spark, "daily_history_merge")).rstrip("/")
    raw = GovernanceModel(spark, tables_dir)
    for name, (table, day) in history_store.SOURCES.items():
        history_store.load_history(spark, raw.raw(table).where(F.col(day) < F.lit(run_date)), root, name)
        history_store.merge_day(spark, raw.raw(table), root, name, run_date)
    lookups = raw.raw("lookup_responses").where(F.col("fetched_date") == F.lit(run_date))
    history_store.store_failed_lookups(spark, lookups, root)
    return history_store.merge_report(spark, root, run_date)


def silver_gateways(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored gateway versions, from which the model takes its gateways."""
    path = f"{out_dir or fresh_state_path(spark, 'silver_gateways')}/gateways"
    GovernanceModel(spark, tables_dir).gateway_history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tenant_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load end to end into a fresh folder and report what it wrote."""
    return run_report(spark, run_daily(spark, tables_dir))
