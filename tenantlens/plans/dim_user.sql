-- Distinct acting user ids.
WITH events AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           workspace_id, coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn FROM activity_events)
    WHERE rn = 1
)
SELECT DISTINCT user_id AS user_key, user_id AS user_email FROM events WHERE user_id IS NOT NULL
