-- Per item and day: rolling CU beside the day's activity events and refresh runs.
WITH usage AS (
    SELECT DISTINCT lower(item_id) AS item_id, snapshot_date AS date_id, billing_type, sum_cu,
           artifact_kind, lower(workspace_id) AS workspace_id, premium_capacity_id,
           sum_duration_s, avg_duration_ms, percentile_duration_ms_50, percentile_duration_ms_90,
           throttling_min, count_operations, count_successful_operations, count_failure_operations,
           count_cancelled_operations, count_rejected_operations, count_inprogress_operations,
           count_invalid_operations, count_users
    FROM item_usage
),
events AS (
    SELECT coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           CAST(try_cast(creation_time AS TIMESTAMP) AS DATE) AS date_id
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
          FROM activity_events)
    WHERE rn = 1
),
runs AS (
    SELECT dataset_id AS item_id, CAST(try_cast(last_refresh.start_time AS TIMESTAMP) AS DATE) AS date_id,
           lower(last_refresh.status) LIKE '%fail%' AS is_failure
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
),
stacked AS (
    SELECT item_id, date_id, sum_cu AS cu, 0 AS a, 0 AS r, 0 AS f FROM usage
    UNION ALL SELECT item_id, date_id, NULL, 1, 0, 0 FROM events
    UNION ALL SELECT item_id, date_id, NULL, 0, 1, CASE WHEN is_failure THEN 1 ELSE 0 END FROM runs
)
SELECT item_id, date_id, CAST(sum(CAST(cu AS DECIMAL(38,6))) AS DOUBLE) AS cu_14d, CAST(sum(a) AS BIGINT) AS activity_count,
       CAST(sum(r) AS BIGINT) AS refresh_count, CAST(sum(f) AS BIGINT) AS failed_refresh_count
FROM stacked
WHERE item_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY item_id, date_id
