"""The streaming jobs as named jobs over a folder of landed tables.

Each call starts a fresh state folder below the session's checkpoint folder, consumes
everything landed, and returns the maintained result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.stored_log import StoredLog
from tenantlens.session import fresh_state_path
from tenantlens.sources.ingest import ACTIVITY_COLUMNS
from tenantlens.sources.tables import table_path
from tenantlens.streaming import cu_daily, failure_context
from tenantlens.streaming.activity_dedupe import run_activity_dedupe


def activity_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audit event once, from the activity log read as a stream."""
    root = fresh_state_path(spark, "activity_stream_dedupe")
    target = f"{root}/events"
    run_activity_dedupe(spark, table_path(tables_dir, "activity_events"), target,
                        f"{root}/checkpoint")
    return StoredLog(spark, target).read().select(*ACTIVITY_COLUMNS)


def cu_bucket_stream_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily SKU usage maintained from a stream of bucket fetches."""
    root = fresh_state_path(spark, "cu_bucket_stream_daily")
    daily = f"{root}/daily"
    cu_daily.run_cu_daily(spark, table_path(tables_dir, "cu_buckets"), f"{root}/buckets", daily,
                          f"{root}/checkpoint")
    return cu_daily.read_daily(spark, daily)


def refresh_failure_stream_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed refreshes with prior activity, maintained as both sources stream in."""
    root = fresh_state_path(spark, "refresh_failure_stream_context")
    result = failure_context.run_failure_context(
        spark, table_path(tables_dir, "refresh_records"),
        table_path(tables_dir, "activity_events"), root)
    return failure_context.read_result(spark, result)
