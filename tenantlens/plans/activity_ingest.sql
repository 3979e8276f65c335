-- The typed activity log: one row per distinct delivery, with field fallbacks.
SELECT DISTINCT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
       workspace_id, item_name,
       coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS object_id,
       refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status,
       raw_json, batch_date AS ingestion_date
FROM activity_events
