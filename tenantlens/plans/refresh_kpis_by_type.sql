-- Refresh cards over refreshes of current SemanticModel items.
WITH it_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM item_snapshots)
),
it_listing AS (
    SELECT item_id, snapshot_date AS day,
           first(workspace_id ORDER BY fetched_at DESC) AS workspace_id,
           first(coalesce(nullif(name, ''), display_name) ORDER BY fetched_at DESC) AS item_name,
           first(type ORDER BY fetched_at DESC) AS item_type,
           first(state ORDER BY fetched_at DESC) AS state,
           first(description ORDER BY fetched_at DESC) AS description
    FROM item_snapshots
    GROUP BY item_id, snapshot_date
),
it_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.item_name) OVER w IS DISTINCT FROM l.item_name
                  OR lag(l.workspace_id) OVER w IS DISTINCT FROM l.workspace_id
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM it_listing l JOIN it_days d USING (day)
    WINDOW w AS (PARTITION BY l.item_id ORDER BY d.idx)
),
it_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM it_flagged
),
it_versions AS (
    SELECT item_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(workspace_id ORDER BY idx) AS workspace_id,
           first(item_name ORDER BY idx) AS item_name,
           first(item_type ORDER BY idx) AS item_type,
           first(state ORDER BY idx) AS state,
           first(description ORDER BY idx) AS description
    FROM it_numbered
    GROUP BY item_id, vid
),
item_versions AS (
    SELECT v.item_id, v.workspace_id, v.item_name, v.item_type, v.state, v.description,
           v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM it_versions v
    LEFT JOIN it_days d ON d.idx = v.last_idx + 1
),
runs AS (
    SELECT last_refresh.request_id AS refresh_id, dataset_id AS item_id,
           try_cast(last_refresh.start_time AS TIMESTAMP) AS start_time,
           try_cast(last_refresh.end_time AS TIMESTAMP) AS end_time,
           last_refresh.refresh_type AS refresh_type, last_refresh.status AS status,
           lower(last_refresh.status) LIKE '%fail%' AS is_failure,
           last_refresh.service_exception_json AS err
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
),
events AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           workspace_id, coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn FROM activity_events)
    WHERE rn = 1
),
chosen AS (
    SELECT r.* FROM runs r
    WHERE r.item_id IN (SELECT item_id FROM item_versions WHERE is_current AND item_type IN ('SemanticModel'))
),
cards AS (
    SELECT count(*) AS total_refreshes, count(*) FILTER (WHERE is_failure) AS failed_refreshes,
           CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE is_failure)) * 100.0 / count(*) END
               AS success_rate_pct,
           avg(CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT)) AS avg_duration_s,
           CAST(date_diff('day', CAST(max(end_time) FILTER (WHERE is_failure IS NOT TRUE) AS DATE),
                          DATE '2024-07-01') AS INTEGER) AS days_since_refresh
    FROM chosen
),
users AS (
    SELECT count(DISTINCT user_id) + CASE WHEN count(*) > count(user_id) THEN 1 ELSE 0 END AS distinct_publishers
    FROM events
)
SELECT total_refreshes, failed_refreshes, success_rate_pct, avg_duration_s, days_since_refresh,
       CAST(distinct_publishers AS BIGINT) AS distinct_publishers,
       CASE WHEN failed_refreshes > 0 THEN '#C76A5F' ELSE '#45B499' END AS failed_color,
       CASE WHEN success_rate_pct >= 90 THEN '#45B499' WHEN success_rate_pct >= 70 THEN '#DCB35A'
            ELSE '#C76A5F' END AS success_color
FROM cards, users
