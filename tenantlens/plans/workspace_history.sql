-- Day-grain workspace versions: gaps and islands over each workspace's listing days.
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM workspace_snapshots)
),
listing AS (
    SELECT workspace_id, snapshot_date AS day,
           first(name ORDER BY fetched_at DESC) AS workspace_name,
           first(type ORDER BY fetched_at DESC) AS workspace_type,
           first(capacity_id ORDER BY fetched_at DESC) AS capacity_id,
           first(state ORDER BY fetched_at DESC) AS state
    FROM workspace_snapshots
    GROUP BY workspace_id, snapshot_date
),
flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.workspace_name) OVER w IS DISTINCT FROM l.workspace_name
                  OR lag(l.capacity_id) OVER w IS DISTINCT FROM l.capacity_id
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM listing l JOIN days d USING (day)
    WINDOW w AS (PARTITION BY l.workspace_id ORDER BY d.idx)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY workspace_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM flagged
),
versions AS (
    SELECT workspace_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(workspace_name ORDER BY idx) AS workspace_name,
           first(workspace_type ORDER BY idx) AS workspace_type,
           first(capacity_id ORDER BY idx) AS capacity_id, first(state ORDER BY idx) AS state
    FROM numbered
    GROUP BY workspace_id, vid
)
SELECT v.workspace_id, v.workspace_name, v.workspace_type, v.capacity_id, v.state, v.valid_from,
       d.day AS valid_to, d.day IS NULL AS is_current
FROM versions v
LEFT JOIN days d ON d.idx = v.last_idx + 1
