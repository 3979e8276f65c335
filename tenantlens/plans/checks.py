"""Post-load profiles and data checks, returned as DataFrames (violations as rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import exact_sum
from tenantlens.operators.history import integrity_faults
from tenantlens.plans.histories import SPECS


def version_counts(histories: dict[str, DataFrame]) -> DataFrame:
    """All versions against current versions, per history."""
    out = None
    for name, hist in histories.items():
        row = hist.agg(F.count(F.lit(1)).alias("total_versions"),
                       F.count_if(F.col("is_current")).alias("current_versions")).select(
            F.lit(name).alias("history"), "total_versions", "current_versions")
        out = row if out is None else out.unionByName(row)
    return out


def history_integrity_check(histories: dict[str, DataFrame]) -> DataFrame:
    """Structural faults of every history; empty when all are sound."""
    out = None
    for name, hist in histories.items():
        faults = integrity_faults(hist, SPECS[name].keys).select(
            F.lit(name).alias("history"), "key_text", "fault")
        out = faults if out is None else out.unionByName(faults)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of named tables, as one small table."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def profile_counts(items: DataFrame, workspaces: DataFrame, activity_log: DataFrame,
                   activity: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Load profiles: items by type, workspaces by type and state, activity by batch and
    action or by action and failure, refreshes by status."""
    none = F.lit(None).cast("string")

    def prof(name: str, df: DataFrame, g1, g2) -> DataFrame:
        return (df.select(g1.cast("string").alias("group_1"), g2.cast("string").alias("group_2"))
                .groupBy("group_1", "group_2").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("profile"), "group_1", "group_2", "row_count"))

    return (prof("items_by_type", items, F.col("item_type"), none)
            .unionByName(prof("workspaces_by_type_state", workspaces, F.col("workspace_type"),
                              F.col("state")))
            .unionByName(prof("activity_by_batch_action", activity_log,
                              F.date_format("ingestion_date", "yyyy-MM-dd"), F.col("activity")))
            .unionByName(prof("activity_by_action_failure", activity, F.col("activity"),
                              F.col("is_failure")))
            .unionByName(prof("refreshes_by_status", refresh_log, F.col("status"), none)))


def usage_by_day(buckets: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Row count and total CU per day for the bucket and item usage loads, newest first."""
    b = buckets.groupBy(F.to_date("window_start_time").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("row_count"), exact_sum("cus").alias("total_cu")).select(
        F.lit("buckets").alias("source"), "usage_date", "row_count", "total_cu")
    u = usage_log.groupBy(F.col("ingestion_date").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("row_count"), exact_sum("sum_cu").alias("total_cu")).select(
        F.lit("item_usage").alias("source"), "usage_date", "row_count", "total_cu")
    return b.unionByName(u).orderBy(F.col("usage_date").desc(), "source")
