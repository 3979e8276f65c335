-- Clean-up cards from the lifecycle as of 2024-07-01.
WITH lc_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM item_snapshots)
),
lc_listing AS (
    SELECT item_id, snapshot_date AS day,
           first(workspace_id ORDER BY fetched_at DESC) AS workspace_id,
           first(coalesce(nullif(name, ''), display_name) ORDER BY fetched_at DESC) AS item_name,
           first(type ORDER BY fetched_at DESC) AS item_type,
           first(state ORDER BY fetched_at DESC) AS state,
           first(description ORDER BY fetched_at DESC) AS description
    FROM item_snapshots
    GROUP BY item_id, snapshot_date
),
lc_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.item_name) OVER w IS DISTINCT FROM l.item_name
                  OR lag(l.workspace_id) OVER w IS DISTINCT FROM l.workspace_id
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM lc_listing l JOIN lc_days d USING (day)
    WINDOW w AS (PARTITION BY l.item_id ORDER BY d.idx)
),
lc_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM lc_flagged
),
lc_versions AS (
    SELECT item_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(workspace_id ORDER BY idx) AS workspace_id,
           first(item_name ORDER BY idx) AS item_name,
           first(item_type ORDER BY idx) AS item_type,
           first(state ORDER BY idx) AS state,
           first(description ORDER BY idx) AS description
    FROM lc_numbered
    GROUP BY item_id, vid
),
lc_item_versions AS (
    SELECT v.item_id, v.workspace_id, v.item_name, v.item_type, v.state, v.description,
           v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM lc_versions v
    LEFT JOIN lc_days d ON d.idx = v.last_idx + 1
),
lc_current_items AS (SELECT * FROM lc_item_versions WHERE is_current),
lc_refresh_ends AS (
    SELECT dataset_id AS item_id, max(try_cast(last_refresh.end_time AS TIMESTAMP)) AS last_refresh_date
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
    GROUP BY 1
),
lc_job_ends AS (
    SELECT item_id, max(try_cast(end_time_utc AS TIMESTAMP)) AS last_job_date
    FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at) AS rn FROM job_runs)
    WHERE rn = 1
    GROUP BY 1
),
lc_activity_ends AS (
    SELECT coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS item_id,
           max(try_cast(creation_time AS TIMESTAMP)) AS last_activity_date
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
          FROM activity_events)
    WHERE rn = 1
    GROUP BY 1
),
lc_seen AS (
    SELECT c.item_id, r.last_refresh_date, j.last_job_date, a.last_activity_date,
           CASE WHEN r.last_refresh_date IS NULL AND j.last_job_date IS NULL
                     AND a.last_activity_date IS NULL THEN NULL
                ELSE greatest(coalesce(r.last_refresh_date, TIMESTAMP '0001-01-01'),
                              coalesce(j.last_job_date, TIMESTAMP '0001-01-01'),
                              coalesce(a.last_activity_date, TIMESTAMP '0001-01-01')) END
               AS last_seen_date
    FROM lc_current_items c
    LEFT JOIN lc_refresh_ends r USING (item_id)
    LEFT JOIN lc_job_ends j USING (item_id)
    LEFT JOIN lc_activity_ends a USING (item_id)
),
lifecycle AS (
    SELECT item_id, last_refresh_date, last_job_date, last_activity_date, last_seen_date,
           CAST(date_diff('day', CAST(last_seen_date AS DATE), DATE '2024-07-01') AS INTEGER)
               AS days_since_last_seen,
           CASE WHEN last_seen_date IS NULL THEN 'No Activity Recorded'
                WHEN date_diff('day', CAST(last_seen_date AS DATE), DATE '2024-07-01') <= 45 THEN 'Active'
                WHEN date_diff('day', CAST(last_seen_date AS DATE), DATE '2024-07-01') <= 60 THEN 'Inactive'
                ELSE 'Cleanup Candidate' END AS lifecycle_status
    FROM lc_seen
)
SELECT count(*) AS tracked_items,
       count(*) FILTER (WHERE lifecycle_status = 'Active') AS active_items,
       count(*) FILTER (WHERE lifecycle_status = 'Inactive') AS inactive_items,
       count(*) FILTER (WHERE lifecycle_status = 'Cleanup Candidate') AS cleanup_candidates,
       count(*) FILTER (WHERE lifecycle_status = 'No Activity Recorded') AS no_signal_items
FROM lifecycle
