-- Each audit event once, from its earliest delivery (then earliest batch), normalised.
SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id, workspace_id,
       item_name, coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS object_id,
       refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status, raw_json,
       batch_date AS ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_date) AS rn
      FROM activity_events)
WHERE rn = 1
