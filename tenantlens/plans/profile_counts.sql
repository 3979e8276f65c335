-- Load profiles by type, state, batch, action, failure and status.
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
),
silver_it AS (
    SELECT i.item_id, i.workspace_id, i.item_name, i.item_type, i.state, i.description,
           s.workspace_name, s.capacity_name, s.is_trial_sku, i.valid_from, i.valid_to, i.is_current
    FROM item_versions i
    LEFT JOIN silver_ws s
      ON s.workspace_id = i.workspace_id AND s.valid_from <= i.valid_from
     AND (s.valid_to IS NULL OR i.valid_from < s.valid_to)
),
act_log AS (
    SELECT event_id, try_cast(creation_time AS TIMESTAMP) AS creation_time, activity, user_id,
           workspace_id, item_name,
           coalesce(nullif(object_id, ''), nullif(dataset_id, ''), nullif(report_id, '')) AS object_id,
           refresh_type, coalesce(nullif(result_status, ''), nullif(status, '')) AS result_status,
           raw_json, batch_date AS ingestion_date,
           row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
    FROM activity_events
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
)
SELECT 'items_by_type' AS profile, item_type AS group_1, CAST(NULL AS VARCHAR) AS group_2, count(*) AS row_count
FROM item_versions WHERE is_current GROUP BY 2
UNION ALL
SELECT 'workspaces_by_type_state', workspace_type, state, count(*) FROM silver_ws WHERE is_current GROUP BY 2, 3
UNION ALL
SELECT 'activity_by_batch_action', strftime(ingestion_date, '%Y-%m-%d'), activity, count(*)
FROM (SELECT DISTINCT * EXCLUDE (rn) FROM act_log) GROUP BY 2, 3
UNION ALL
SELECT 'activity_by_action_failure', activity, CAST(lower(result_status) LIKE '%fail%' AS VARCHAR), count(*)
FROM act_log WHERE rn = 1 GROUP BY 2, 3
UNION ALL
SELECT 'refreshes_by_status', status, NULL, count(*) FROM runs GROUP BY 2
