-- Current workspaces with the trial flag frozen at the version's start.
WITH cap_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM capacity_snapshots)
),
cap_listing AS (
    SELECT capacity_id, snapshot_date AS day,
           first(display_name ORDER BY fetched_at DESC) AS display_name,
           first(sku ORDER BY fetched_at DESC) AS sku,
           first(region ORDER BY fetched_at DESC) AS region,
           first(state ORDER BY fetched_at DESC) AS state
    FROM capacity_snapshots
    GROUP BY capacity_id, snapshot_date
),
cap_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.display_name) OVER w IS DISTINCT FROM l.display_name
                  OR lag(l.sku) OVER w IS DISTINCT FROM l.sku
                  OR lag(l.region) OVER w IS DISTINCT FROM l.region
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM cap_listing l JOIN cap_days d USING (day)
    WINDOW w AS (PARTITION BY l.capacity_id ORDER BY d.idx)
),
cap_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY capacity_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM cap_flagged
),
cap_versions AS (
    SELECT capacity_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(display_name ORDER BY idx) AS display_name, first(sku ORDER BY idx) AS sku,
           first(region ORDER BY idx) AS region, first(state ORDER BY idx) AS state
    FROM cap_numbered
    GROUP BY capacity_id, vid
),
capacity_versions AS (
    SELECT v.capacity_id, v.display_name, v.sku, v.region, v.state, v.valid_from,
           d.day AS valid_to, d.day IS NULL AS is_current
    FROM cap_versions v
    LEFT JOIN cap_days d ON d.idx = v.last_idx + 1
),
ws_days AS (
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
silver_ws AS (
    SELECT w.workspace_id, w.workspace_name, w.workspace_type, w.capacity_id, w.state,
           c.display_name AS capacity_name,
           lower(c.sku) LIKE 'trial%' OR lower(c.sku) LIKE 'ft1%' AS is_trial_sku,
           w.valid_from, w.valid_to, w.is_current
    FROM workspace_versions w
    LEFT JOIN capacity_versions c
      ON c.capacity_id = w.capacity_id AND c.valid_from <= w.valid_from
     AND (c.valid_to IS NULL OR w.valid_from < c.valid_to)
)
SELECT workspace_id, workspace_name, workspace_type, capacity_id, state, is_trial_sku
FROM silver_ws WHERE is_current
