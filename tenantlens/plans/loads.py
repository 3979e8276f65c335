"""Load steps that store what they make, below one output folder.

Typed logs (``bronze``) and enriched logs (``silver``) grow by what they lack: whole batches by day,
or runs and buckets by key. Running a step again on the same folder adds nothing, and a new day adds
only its own rows. Tables that are rebuilt whole are replaced. Every step returns the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.incremental import complete_parts, path_exists
from tenantlens.operators.stored_log import StoredLog
from tenantlens.plans import silver
from tenantlens.plans.model import GovernanceModel
from tenantlens.sources.ingest import normalize_refreshes

# Typed logs by name: the model's rows, and the batch column or the keys that tell loaded rows apart.
BATCHED = {"activity": ("activity_log", "ingestion_date"), "item_usage": ("usage_log", "ingestion_date")}
KEYED = {"refreshes": ("refresh_log", ["refresh_id"]), "job_runs": ("job_log", ["job_id"]),
         "cu_buckets": ("buckets", ["capacity_id", "window_start_time"])}


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a rebuilt table to a new folder below ``path`` and return it. Until it is complete,
    :func:`read_table` gives the one before."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows.write.parquet(f"{path}/run={run}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/run={run}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table as the last complete run or load left it."""
    log = StoredLog(spark, path)
    if log.schema() is not None:
        return log.read()
    return spark.read.parquet(f"{path}/run={complete_parts(spark, path, 'run')[-1]}")


def load_log(m: GovernanceModel, out: str, name: str) -> DataFrame:
    """Bring a typed log up to date with the landed raw table."""
    log = StoredLog(m.spark, f"{out}/bronze/{name}")
    if name in BATCHED:
        rows, batch = BATCHED[name]
        log.append_batches(getattr(m, rows), batch)
    else:
        rows, keys = KEYED[name]
        log.append_new(getattr(m, rows), keys)
    return log.read()


def load_refreshes(records: DataFrame, out: str) -> DataFrame:
    """Add landed refresh records to the stored log of runs. Columns may arrive with later records."""
    log = StoredLog(records.sparkSession, f"{out}/bronze/refreshes")
    log.append_new(normalize_refreshes(records), KEYED["refreshes"][1])
    return log.read()


def add_activity(activity: DataFrame, items: DataFrame, out: str) -> DataFrame:
    """Enrich the events of batches that the stored log lacks; each event is kept once."""
    log = StoredLog(activity.sparkSession, f"{out}/silver/activity")
    done = None if log.schema() is None else log.read()
    # A batch that only repeats stored events leaves no row and looks new again; keys keep it out.
    log.append_new(silver.silver_activity(activity, items, done), ["event_id"])
    return log.read()


def add_refreshes(refreshes: DataFrame, items: DataFrame, out: str) -> DataFrame:
    """Enrich the refresh runs that the stored log lacks."""
    log = StoredLog(refreshes.sparkSession, f"{out}/silver/refreshes")
    log.append_new(silver.silver_refreshes(refreshes, items), ["refresh_id"])
    return log.read()


def add_job_runs(job_runs: DataFrame, workspace_history: DataFrame, out: str) -> DataFrame:
    """Enrich the job runs that the stored log lacks."""
    log = StoredLog(job_runs.sparkSession, f"{out}/silver/job_runs")
    log.append_new(silver.silver_job_runs(job_runs, workspace_history), ["job_id"])
    return log.read()


def add_usage_deltas(usage: DataFrame, items: DataFrame, out: str) -> DataFrame:
    """Append the usage changes of the snapshot days that are not stored yet.

    The last row of each item is kept beside the log. Days after the last stored one are compared
    with those rows and read nothing else; a day that arrives late is compared within the whole
    series.
    """
    spark, path = usage.sparkSession, f"{out}/silver/item_usage_deltas"
    log, day, last = StoredLog(spark, path), F.col("ingestion_date"), None
    loads = log.loads()
    if loads:
        stored = [r[0] for r in log.read().select(day).distinct().collect()]  # one row per snapshot day
        fresh = usage.where(~day.isin(stored)) if stored else usage
        oldest = fresh.agg(F.min(day)).first()[0]
        if oldest is None:
            return log.read()
        kept = f"{path}/_last_rows/load={loads[-1]}"
        if stored and oldest > max(stored) and path_exists(spark, f"{kept}/_SUCCESS"):
            last, usage = spark.read.parquet(kept), fresh
    log.append_batches(silver.item_usage_deltas(usage, items, last), "ingestion_date")
    known = usage if last is None else usage.unionByName(last, allowMissingColumns=True)
    silver.last_usage_rows(known).write.parquet(f"{path}/_last_rows/load={log.loads()[-1]}")
    return log.read()
