-- Job runs with the current workspace name.
WITH ws_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM workspace_snapshots)
),
ws_listing AS (
    SELECT workspace_id, snapshot_date AS day,
           first(name ORDER BY fetched_at DESC) AS workspace_name,
           first(type ORDER BY fetched_at DESC) AS workspace_type,
           first(capacity_id ORDER BY fetched_at DESC) AS capacity_id,
           first(state ORDER BY fetched_at DESC) AS state
    FROM workspace_snapshots
    GROUP BY workspace_id, snapshot_date
),
ws_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.workspace_name) OVER w IS DISTINCT FROM l.workspace_name
                  OR lag(l.capacity_id) OVER w IS DISTINCT FROM l.capacity_id
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM ws_listing l JOIN ws_days d USING (day)
    WINDOW w AS (PARTITION BY l.workspace_id ORDER BY d.idx)
),
ws_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY workspace_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM ws_flagged
),
ws_versions AS (
    SELECT workspace_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(workspace_name ORDER BY idx) AS workspace_name,
           first(workspace_type ORDER BY idx) AS workspace_type,
           first(capacity_id ORDER BY idx) AS capacity_id, first(state ORDER BY idx) AS state
    FROM ws_numbered
    GROUP BY workspace_id, vid
),
workspace_versions AS (
    SELECT v.workspace_id, v.workspace_name, v.workspace_type, v.capacity_id, v.state, v.valid_from,
           d.day AS valid_to, d.day IS NULL AS is_current
    FROM ws_versions v
    LEFT JOIN ws_days d ON d.idx = v.last_idx + 1
),
jobs AS (
    SELECT job_id, item_id, item_name, item_type, workspace_id, job_type, invoke_type, status,
           failure.error_code AS failure_error_code, failure.message AS failure_message,
           failure.is_retriable AS failure_is_retriable, root_activity_id,
           try_cast(start_time_utc AS TIMESTAMP) AS start_time, try_cast(end_time_utc AS TIMESTAMP) AS end_time,
           CAST(floor(epoch(try_cast(end_time_utc AS TIMESTAMP))) AS BIGINT)
             - CAST(floor(epoch(try_cast(start_time_utc AS TIMESTAMP))) AS BIGINT) AS duration_seconds,
           status = 'Failed' AS is_failure, fetched_date AS ingestion_date
    FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at) AS rn FROM job_runs)
    WHERE rn = 1
)
SELECT j.job_id, j.item_id, j.item_name, j.item_type, j.workspace_id, w.workspace_name, j.job_type,
       j.invoke_type, j.status, j.failure_error_code, j.failure_message, j.failure_is_retriable,
       j.root_activity_id, j.start_time, j.end_time, j.duration_seconds, j.is_failure, j.ingestion_date
FROM jobs j LEFT JOIN workspace_versions w ON w.workspace_id = j.workspace_id AND w.is_current
