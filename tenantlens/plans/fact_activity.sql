-- One row per deduplicated audit event.
WITH events AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           workspace_id, coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn FROM activity_events)
    WHERE rn = 1
)
SELECT event_id, creation_time, CAST(creation_time AS DATE) AS date_id, activity, user_id, item_id,
       workspace_id, refresh_type, result_status, lower(result_status) LIKE '%fail%' AS is_failure
FROM events
