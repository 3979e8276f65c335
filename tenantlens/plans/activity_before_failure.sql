-- Failed refreshes with the activity on the same item in the 24 hours before each start.
WITH runs AS (
    SELECT last_refresh.request_id AS refresh_id, dataset_id AS item_id,
           last_refresh.status AS status,
           try_cast(last_refresh.start_time AS TIMESTAMP) AS start_time,
           row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
    FROM refresh_records
    WHERE last_refresh IS NOT NULL
),
failures AS (
    SELECT refresh_id, item_id, start_time, status
    FROM runs
    WHERE rn = 1 AND lower(status) LIKE '%fail%'
),
deliveries AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
    FROM activity_events
),
events AS (SELECT * FROM deliveries WHERE rn = 1),
matched AS (
    SELECT f.refresh_id, e.event_id, e.creation_time, e.activity, e.user_id,
           row_number() OVER (PARTITION BY f.refresh_id
                              ORDER BY e.creation_time DESC, e.event_id DESC) AS recency
    FROM failures f
    JOIN events e
      ON e.item_id = f.item_id
     AND e.creation_time >= f.start_time - INTERVAL 24 HOUR
     AND e.creation_time < f.start_time
),
summary AS (
    SELECT refresh_id, count(*) AS activity_count, max(creation_time) AS last_activity_time,
           max(CASE WHEN recency = 1 THEN activity END) AS last_activity,
           max(CASE WHEN recency = 1 THEN user_id END) AS last_user_id
    FROM matched
    GROUP BY refresh_id
)
SELECT f.refresh_id, f.item_id, f.start_time, f.status,
       CAST(coalesce(s.activity_count, 0) AS BIGINT) AS activity_count,
       s.last_activity_time, s.last_activity, s.last_user_id
FROM failures f
LEFT JOIN summary s USING (refresh_id)
