-- The current item dimension: the open version of every listed item.
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM item_snapshots)
),
listing AS (
    SELECT item_id, snapshot_date AS day,
           first(workspace_id ORDER BY fetched_at DESC) AS workspace_id,
           first(coalesce(nullif(name, ''), display_name) ORDER BY fetched_at DESC) AS item_name,
           first(type ORDER BY fetched_at DESC) AS item_type,
           first(state ORDER BY fetched_at DESC) AS state,
           first(description ORDER BY fetched_at DESC) AS description
    FROM item_snapshots
    GROUP BY item_id, snapshot_date
),
flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.item_name) OVER w IS DISTINCT FROM l.item_name
                  OR lag(l.workspace_id) OVER w IS DISTINCT FROM l.workspace_id
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM listing l JOIN days d USING (day)
    WINDOW w AS (PARTITION BY l.item_id ORDER BY d.idx)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM flagged
),
versions AS (
    SELECT item_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(workspace_id ORDER BY idx) AS workspace_id,
           first(item_name ORDER BY idx) AS item_name,
           first(item_type ORDER BY idx) AS item_type,
           first(state ORDER BY idx) AS state,
           first(description ORDER BY idx) AS description
    FROM numbered
    GROUP BY item_id, vid
),
item_versions AS (
    SELECT v.item_id, v.workspace_id, v.item_name, v.item_type, v.state, v.description,
           v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM versions v
    LEFT JOIN days d ON d.idx = v.last_idx + 1
),
current_items AS (SELECT * FROM item_versions WHERE is_current)
SELECT item_id, item_name, item_type, workspace_id, state, description FROM current_items
