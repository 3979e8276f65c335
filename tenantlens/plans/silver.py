"""Silver layer: histories enriched with the names and flags of related entities, and the
deduplicated, enriched logs.

Names frozen at a version's start come from point-in-time joins; names of events and runs
come from the current version of the related entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import (contains_fail, exact_avg, exact_sum, trial_sku,
                                          whole_seconds_between)
from tenantlens.operators.incremental import first_sighting, pending_batches
from tenantlens.operators.temporal import lookup_current, point_in_time_join
from tenantlens.sources.ingest import ACTIVITY_COLUMNS


def silver_capacities(capacity_history: DataFrame) -> DataFrame:
    """Capacity versions with ``capacity_name`` and the trial-SKU flag."""
    return capacity_history.select(
        "capacity_id", F.col("display_name").alias("capacity_name"), "sku", "region", "state",
        trial_sku("sku").alias("is_trial_sku"), "valid_from", "valid_to", "is_current")


def silver_workspaces(workspace_history: DataFrame, capacities: DataFrame) -> DataFrame:
    """Workspace versions with the capacity name and trial flag valid when each began."""
    joined = point_in_time_join(
        workspace_history, capacities, {"capacity_id": "capacity_id"}, F.col("valid_from"),
        {"capacity_name": "capacity_name", "is_trial_sku": "is_trial_sku"})
    return joined.select(
        "workspace_id", "workspace_name", "workspace_type", "capacity_id", "state",
        "capacity_name", "is_trial_sku", "valid_from", "valid_to", "is_current")


def silver_items(item_history: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Item versions with workspace name, capacity name and trial flag as they stood
    when each version began (a later workspace rename does not change them)."""
    joined = point_in_time_join(
        item_history, workspaces, {"workspace_id": "workspace_id"}, F.col("valid_from"),
        {"workspace_name": "workspace_name", "capacity_name": "capacity_name",
         "is_trial_sku": "is_trial_sku"})
    return joined.select(
        "item_id", "workspace_id", "item_name", "item_type", "state", "description",
        "workspace_name", "capacity_name", "is_trial_sku", "valid_from", "valid_to",
        "is_current")


def deduplicated_activity(activity_log: DataFrame,
                          processed: DataFrame | None = None) -> DataFrame:
    """One row per event over the pending batches, with the failure flag.

    The survivor of a re-delivered event is its earliest batch. Only batches absent from
    ``processed`` (the stored silver log) are read; with none pending the result is empty.
    """
    pending = activity_log if processed is None else pending_batches(
        activity_log, processed, "ingestion_date")
    events = first_sighting(pending, ["event_id"], ["ingestion_date"])
    return events.withColumn("is_failure", contains_fail("result_status"))


def silver_activity(activity_log: DataFrame, items: DataFrame,
                    processed: DataFrame | None = None) -> DataFrame:
    """The deduplicated activity of the pending batches, enriched with the item type and
    workspace name of the current item version, and a failure flag."""
    events = deduplicated_activity(activity_log, processed)
    enriched = lookup_current(events, items, {"object_id": "item_id"},
                              {"item_type": "item_type", "workspace_name": "workspace_name"})
    return enriched.select(*ACTIVITY_COLUMNS, "item_type", "workspace_name", "is_failure")


def refresh_runs(refresh_log: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """Refresh runs not yet processed, with whole-second duration and failure flag
    (``Failed`` and ``PartialFailure`` are failures)."""
    runs = refresh_log if processed is None else refresh_log.join(
        processed.select("refresh_id"), "refresh_id", "left_anti")
    return runs.select(
        "*", whole_seconds_between("start_time", "end_time").alias("duration_seconds"),
        contains_fail("status").alias("is_failure"))


def silver_refreshes(refresh_log: DataFrame, items: DataFrame,
                     processed: DataFrame | None = None) -> DataFrame:
    """Refresh runs with dataset and workspace names, whole-second duration and a
    failure flag (``Failed`` and ``PartialFailure`` are failures)."""
    enriched = lookup_current(refresh_runs(refresh_log, processed), items,
                              {"dataset_id": "item_id"},
                              {"item_name": "dataset_name", "workspace_name": "workspace_name"})
    return enriched.select(
        "refresh_id", "dataset_id", "dataset_name", "workspace_name", "refresh_type",
        "start_time", "end_time", "duration_seconds", "status", "is_failure", "error_json",
        "refresh_count_7d",
        "refresh_failures_7d", "avg_duration_seconds_7d", "ingestion_date")


def silver_job_runs(job_log: DataFrame, workspace_history: DataFrame,
                    processed: DataFrame | None = None) -> DataFrame:
    """Job runs with the current workspace name (item names are kept as fetched)."""
    runs = job_log if processed is None else job_log.join(
        processed.select("job_id"), "job_id", "left_anti")
    enriched = lookup_current(runs, workspace_history, {"workspace_id": "workspace_id"},
                              {"workspace_name": "workspace_name"})
    return enriched.select(
        "job_id", "item_id", "item_name", "item_type", "workspace_id", "workspace_name",
        "job_type", "invoke_type", "status", "failure_error_code", "failure_message",
        "failure_is_retriable", "root_activity_id", "start_time", "end_time",
        "duration_seconds", "is_failure", "ingestion_date")


# The order of an item's usage rows; a row's change is taken against the one before it.
USAGE_ORDER = ("ingestion_date", "billing_type", "sum_cu", "count_operations")


def last_usage_rows(usage_log: DataFrame) -> DataFrame:
    """The last usage row of every item, with what its next row is compared with."""
    last = usage_log.groupBy("item_id").agg(F.max(F.struct(*USAGE_ORDER)).alias("_last"))
    return last.select("item_id", "_last.*")


def usage_with_delta(usage_log: DataFrame, last_rows: DataFrame | None = None) -> DataFrame:
    """Usage rows with ``delta_cu`` against the item's previous row (see below). Where ``usage_log``
    holds later days only, ``last_rows`` gives each item's row before them."""
    w = Window.partitionBy("item_id").orderBy(*USAGE_ORDER)
    delta = F.col("sum_cu") - F.lag("sum_cu").over(w)
    if last_rows is None:
        return usage_log.withColumn("delta_cu", delta)
    both = usage_log.withColumn("_new", F.lit(True)).unionByName(last_rows, allowMissingColumns=True)
    return both.withColumn("delta_cu", delta).where("_new").drop("_new")


def item_usage_deltas(usage_log: DataFrame, items: DataFrame,
                      last_rows: DataFrame | None = None) -> DataFrame:
    """Per usage snapshot row, the change in rolling CU against the item's previous row.

    Rows of an item are ordered by snapshot date, then billing type; the first row and
    rows next to a NULL value get a NULL delta, and negative deltas stay. The delta is
    taken over the item's whole series before any filtering to new dates. A per-item
    window is bounded by the number of snapshot days times billing types.
    """
    enriched = lookup_current(usage_with_delta(usage_log, last_rows), items, {"item_id": "item_id"},
                              {"item_name": "item_name", "workspace_name": "workspace_name"})
    return enriched.select(
        "item_id", "workspace_id", "ingestion_date", "artifact_kind", "billing_type", "sum_cu",
        "delta_cu", "sum_duration_s", "count_operations", "count_successful_operations",
        "count_failure_operations", "count_cancelled_operations", "count_rejected_operations",
        "count_users", "item_name", "workspace_name")


def daily_capacity_usage(buckets: DataFrame) -> DataFrame:
    """30-second buckets rolled up to one row per SKU and UTC day.

    Capacities sharing a SKU are pooled. Base units are those of the day's earliest
    bucket (smallest value among ties). All days are recomputed, so late buckets count.
    """
    day = F.to_date("window_start_time")
    return buckets.groupBy("sku", day.alias("date_id")).agg(
        F.count(F.lit(1)).alias("buckets_captured"),
        exact_sum("cus").alias("sum_cu"), exact_avg("cus").alias("avg_cu"),
        F.max("cus").alias("max_cu"), exact_avg("interactive").alias("avg_interactive"),
        exact_avg("background").alias("avg_background"),
        F.max("interactive_delay_pct").alias("max_interactive_delay_pct"),
        F.max("interactive_rejection_pct").alias("max_interactive_rejection_pct"),
        F.max("background_rejection_pct").alias("max_background_rejection_pct"),
        F.min(F.struct("window_start_time", "base_capacity_units"))
        .getField("base_capacity_units").alias("base_capacity_units"))


def silver_datasources(datasource_history: DataFrame, items: DataFrame) -> DataFrame:
    enriched = lookup_current(datasource_history, items, {"dataset_id": "item_id"},
                              {"item_name": "dataset_name", "workspace_name": "workspace_name"})
    return enriched.select(
        "dataset_id", "datasource_id", "datasource_type", "gateway_id", "connection_details_json",
        "dataset_name", "workspace_name", "valid_from", "valid_to", "is_current")


def silver_workspace_roles(role_history: DataFrame, workspace_history: DataFrame) -> DataFrame:
    enriched = lookup_current(role_history, workspace_history, {"workspace_id": "workspace_id"},
                              {"workspace_name": "workspace_name"})
    return enriched.select(
        "workspace_id", "principal_id", "principal_display_name", "principal_type",
        "user_principal_name", "group_type", "role", "workspace_name", "valid_from", "valid_to",
        "is_current")


def silver_item_shares(share_history: DataFrame, items: DataFrame) -> DataFrame:
    enriched = lookup_current(share_history, items, {"item_id": "item_id"},
                              {"item_name": "item_name", "workspace_name": "workspace_name"})
    return enriched.select(
        "item_id", "principal_identifier", "principal_display_name", "principal_type",
        "email_address", "graph_id", "access_right", "user_type", "item_name", "workspace_name",
        "valid_from", "valid_to", "is_current")
