-- Per-item usage snapshots with lower-cased item and workspace ids.
SELECT DISTINCT lower(item_id) AS item_id, artifact_kind, lower(workspace_id) AS workspace_id,
       premium_capacity_id, billing_type, sum_cu, sum_duration_s, avg_duration_ms,
       percentile_duration_ms_50, percentile_duration_ms_90, throttling_min, count_operations,
       count_successful_operations, count_failure_operations, count_cancelled_operations,
       count_rejected_operations, count_inprogress_operations, count_invalid_operations,
       count_users, snapshot_date AS ingestion_date
FROM item_usage
