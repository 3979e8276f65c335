-- Typed activity rows created during 2024-04-01 UTC, whatever their batch.
WITH act_log AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           workspace_id, item_name,
           coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS object_id,
           refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status,
           raw_json, batch_date AS ingestion_date,
           row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
    FROM activity_events
)
SELECT DISTINCT event_id, creation_time, activity, user_id, workspace_id, item_name, object_id, refresh_type,
       result_status, raw_json, ingestion_date
FROM act_log
WHERE creation_time >= TIMESTAMP '2024-04-01 00:00:00' AND creation_time < TIMESTAMP '2024-04-02 00:00:00'
