-- The current parents to look up per endpoint.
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
it_days AS (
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
)
SELECT 'datasources' AS endpoint, item_id AS parent_id, item_type AS parent_type, workspace_id
FROM item_versions WHERE is_current AND item_type = 'SemanticModel'
UNION ALL
SELECT 'job_instances', item_id, item_type, workspace_id
FROM item_versions WHERE is_current AND item_type IN ('Notebook', 'DataPipeline')
UNION ALL
SELECT 'item_users', item_id, item_type, workspace_id
FROM item_versions WHERE is_current AND item_type IN ('SemanticModel', 'Report', 'Dataflow')
UNION ALL
SELECT 'role_assignments', workspace_id, 'Workspace', workspace_id
FROM workspace_versions WHERE is_current
