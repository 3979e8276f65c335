-- Rows and CU per day for the bucket load and the item usage load.
WITH buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
),
usage AS (
    SELECT DISTINCT lower(item_id) AS item_id, artifact_kind, lower(workspace_id) AS workspace_id,
           premium_capacity_id, billing_type, sum_cu, sum_duration_s, avg_duration_ms,
           percentile_duration_ms_50, percentile_duration_ms_90, throttling_min, count_operations,
           count_successful_operations, count_failure_operations, count_cancelled_operations,
           count_rejected_operations, count_inprogress_operations, count_invalid_operations,
           count_users, snapshot_date
    FROM item_usage
)
SELECT 'buckets' AS source, CAST(window_start_time AS DATE) AS usage_date, count(*) AS row_count,
       CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS total_cu
FROM buckets GROUP BY 2
UNION ALL
SELECT 'item_usage', snapshot_date, count(*), CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) FROM usage GROUP BY 2
