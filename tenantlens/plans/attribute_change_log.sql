-- Tracked item attribute changes against the previous version.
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
prev AS (
    SELECT item_id, valid_from, item_name, workspace_id, state,
           lag(item_name) OVER w AS p_name, lag(workspace_id) OVER w AS p_ws, lag(state) OVER w AS p_state,
           lag(valid_from) OVER w AS p_from
    FROM item_versions WINDOW w AS (PARTITION BY item_id ORDER BY valid_from)
)
SELECT item_id, valid_from AS changed_on, 'item_name' AS attribute, p_name AS old_value, item_name AS new_value
FROM prev WHERE p_from IS NOT NULL AND p_name IS DISTINCT FROM item_name
UNION ALL
SELECT item_id, valid_from, 'workspace_id', p_ws, workspace_id
FROM prev WHERE p_from IS NOT NULL AND p_ws IS DISTINCT FROM workspace_id
UNION ALL
SELECT item_id, valid_from, 'state', p_state, state
FROM prev WHERE p_from IS NOT NULL AND p_state IS DISTINCT FROM state
