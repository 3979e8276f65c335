-- Current roles, shares and datasource links with names.
WITH wr_latest AS (
    SELECT parent_id, parent_type, fetched_date, status_code, body
    FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, fetched_date
                                       ORDER BY fetched_at DESC) AS rn
          FROM lookup_responses WHERE endpoint = 'role_assignments')
    WHERE rn = 1
),
wr_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT fetched_date AS day FROM lookup_responses
          WHERE endpoint = 'role_assignments')
),
wr_failed AS (
    SELECT l.parent_id, d.idx
    FROM wr_latest l JOIN wr_days d ON d.day = l.fetched_date
    WHERE l.status_code <> 200
),
wr_entries AS (
    SELECT parent_id AS workspace_id, parent_type, fetched_date AS day,
           unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS v
    FROM wr_latest
    WHERE status_code = 200
),
wr_parsed AS (
    SELECT *
    FROM wr_entries
),
wr_decoded AS (
    SELECT workspace_id, day,
            json_extract_string(v, '$.principal.id') AS principal_id,
            json_extract_string(v, '$.principal.displayName') AS principal_display_name,
            json_extract_string(v, '$.principal.type') AS principal_type,
            json_extract_string(v, '$.principal.userDetails.userPrincipalName') AS user_principal_name,
            json_extract_string(v, '$.principal.groupDetails.groupType') AS group_type,
            json_extract_string(v, '$.role') AS role
    FROM wr_parsed
),
wr_listing AS (
    SELECT * EXCLUDE (pick)
    FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, principal_id, day ORDER BY principal_display_name DESC NULLS LAST, role DESC NULLS LAST, principal_type DESC NULLS LAST, user_principal_name DESC NULLS LAST, group_type DESC NULLS LAST) AS pick
          FROM wr_decoded)
    WHERE pick = 1
),
wr_lagged AS (
    SELECT l.*, d.idx, lag(d.idx) OVER w AS prev_idx,
           lag(principal_display_name) OVER w AS p_principal_display_name,
           lag(role) OVER w AS p_role
    FROM wr_listing l JOIN wr_days d USING (day)
    WINDOW w AS (PARTITION BY l.workspace_id, l.principal_id ORDER BY d.idx)
),
wr_flagged AS (
    SELECT x.*,
           CASE WHEN prev_idx IS NULL
                  OR (SELECT count(*) FROM wr_failed f
                      WHERE f.parent_id = x.workspace_id AND f.idx > x.prev_idx AND f.idx < x.idx)
                     <> x.idx - x.prev_idx - 1
                  OR p_principal_display_name IS DISTINCT FROM principal_display_name
                  OR p_role IS DISTINCT FROM role
                THEN 1 ELSE 0 END AS starts
    FROM wr_lagged x
),
wr_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY workspace_id, principal_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM wr_flagged
),
wr_versions AS (
    SELECT workspace_id, principal_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(principal_display_name ORDER BY idx) AS principal_display_name,
           first(role ORDER BY idx) AS role,
           first(principal_type ORDER BY idx) AS principal_type,
           first(user_principal_name ORDER BY idx) AS user_principal_name,
           first(group_type ORDER BY idx) AS group_type
    FROM wr_numbered
    GROUP BY workspace_id, principal_id, vid
),
wr_ended AS (
    SELECT v.*,
           (SELECT min(d.idx) FROM wr_days d
            WHERE d.idx > v.last_idx
              AND NOT EXISTS (SELECT 1 FROM wr_failed f
                              WHERE f.parent_id = v.workspace_id AND f.idx = d.idx)) AS end_idx
    FROM wr_versions v
),
role_versions AS (
    SELECT v.workspace_id, v.principal_id, v.principal_display_name, v.principal_type, v.user_principal_name, v.group_type, v.role, v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM wr_ended v
    LEFT JOIN wr_days d ON d.idx = v.end_idx
),
sh_latest AS (
    SELECT parent_id, parent_type, fetched_date, status_code, body
    FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, fetched_date
                                       ORDER BY fetched_at DESC) AS rn
          FROM lookup_responses WHERE endpoint = 'item_users')
    WHERE rn = 1
),
sh_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT fetched_date AS day FROM lookup_responses
          WHERE endpoint = 'item_users')
),
sh_failed AS (
    SELECT l.parent_id, d.idx
    FROM sh_latest l JOIN sh_days d ON d.day = l.fetched_date
    WHERE l.status_code <> 200
),
sh_entries AS (
    SELECT parent_id AS item_id, parent_type, fetched_date AS day,
           unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS v
    FROM sh_latest
    WHERE status_code = 200
),
sh_parsed AS (
    SELECT *
    FROM sh_entries
),
sh_decoded AS (
    SELECT item_id, day,
            json_extract_string(v, '$.identifier') AS principal_identifier,
            json_extract_string(v, '$.displayName') AS principal_display_name,
            json_extract_string(v, '$.principalType') AS principal_type,
            json_extract_string(v, '$.emailAddress') AS email_address,
            json_extract_string(v, '$.graphId') AS graph_id,
            CASE parent_type WHEN 'SemanticModel' THEN json_extract_string(v, '$.datasetUserAccessRight') WHEN 'Report' THEN json_extract_string(v, '$.reportUserAccessRight') WHEN 'Dataflow' THEN json_extract_string(v, '$.dataflowUserAccessRight') END AS access_right,
            json_extract_string(v, '$.userType') AS user_type
    FROM sh_parsed
),
sh_listing AS (
    SELECT * EXCLUDE (pick)
    FROM (SELECT *, row_number() OVER (PARTITION BY item_id, principal_identifier, day ORDER BY access_right DESC NULLS LAST, principal_display_name DESC NULLS LAST, principal_type DESC NULLS LAST, email_address DESC NULLS LAST, graph_id DESC NULLS LAST, user_type DESC NULLS LAST) AS pick
          FROM sh_decoded)
    WHERE pick = 1
),
sh_lagged AS (
    SELECT l.*, d.idx, lag(d.idx) OVER w AS prev_idx,
           lag(access_right) OVER w AS p_access_right
    FROM sh_listing l JOIN sh_days d USING (day)
    WINDOW w AS (PARTITION BY l.item_id, l.principal_identifier ORDER BY d.idx)
),
sh_flagged AS (
    SELECT x.*,
           CASE WHEN prev_idx IS NULL
                  OR (SELECT count(*) FROM sh_failed f
                      WHERE f.parent_id = x.item_id AND f.idx > x.prev_idx AND f.idx < x.idx)
                     <> x.idx - x.prev_idx - 1
                  OR p_access_right IS DISTINCT FROM access_right
                THEN 1 ELSE 0 END AS starts
    FROM sh_lagged x
),
sh_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id, principal_identifier ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM sh_flagged
),
sh_versions AS (
    SELECT item_id, principal_identifier, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(access_right ORDER BY idx) AS access_right,
           first(principal_display_name ORDER BY idx) AS principal_display_name,
           first(principal_type ORDER BY idx) AS principal_type,
           first(email_address ORDER BY idx) AS email_address,
           first(graph_id ORDER BY idx) AS graph_id,
           first(user_type ORDER BY idx) AS user_type
    FROM sh_numbered
    GROUP BY item_id, principal_identifier, vid
),
sh_ended AS (
    SELECT v.*,
           (SELECT min(d.idx) FROM sh_days d
            WHERE d.idx > v.last_idx
              AND NOT EXISTS (SELECT 1 FROM sh_failed f
                              WHERE f.parent_id = v.item_id AND f.idx = d.idx)) AS end_idx
    FROM sh_versions v
),
share_versions AS (
    SELECT v.item_id, v.principal_identifier, v.principal_display_name, v.principal_type, v.email_address, v.graph_id, v.access_right, v.user_type, v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM sh_ended v
    LEFT JOIN sh_days d ON d.idx = v.end_idx
),
ds_latest AS (
    SELECT parent_id, parent_type, fetched_date, status_code, body
    FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, fetched_date
                                       ORDER BY fetched_at DESC) AS rn
          FROM lookup_responses WHERE endpoint = 'datasources')
    WHERE rn = 1
),
ds_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT fetched_date AS day FROM lookup_responses
          WHERE endpoint = 'datasources')
),
ds_failed AS (
    SELECT l.parent_id, d.idx
    FROM ds_latest l JOIN ds_days d ON d.day = l.fetched_date
    WHERE l.status_code <> 200
),
ds_entries AS (
    SELECT parent_id AS dataset_id, parent_type, fetched_date AS day,
           unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS v
    FROM ds_latest
    WHERE status_code = 200
),
ds_parsed AS (
    SELECT *,
           json_extract(v, '$.connectionDetails') AS cd
    FROM ds_entries
),
ds_decoded AS (
    SELECT dataset_id, day,
            json_extract_string(v, '$.datasourceId') AS datasource_id,
            json_extract_string(v, '$.datasourceType') AS datasource_type,
            json_extract_string(v, '$.gatewayId') AS gateway_id,
            CASE WHEN cd IS NULL OR json_type(cd) = 'NULL' THEN NULL
                WHEN json_type(cd) = 'OBJECT' AND len(json_keys(cd)) = 0 THEN NULL
                WHEN json_type(cd) = 'OBJECT' THEN '{' || array_to_string(list_transform(
                     list_sort(json_keys(cd)),
                     lambda k: to_json(k)::VARCHAR || ':' || json_extract(cd, '$."' || k || '"')::VARCHAR),
                     ',') || '}'
                ELSE cd::VARCHAR END AS connection_details_json
    FROM ds_parsed
),
ds_listing AS (
    SELECT * EXCLUDE (pick)
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, datasource_id, day ORDER BY datasource_type DESC NULLS LAST, gateway_id DESC NULLS LAST, connection_details_json DESC NULLS LAST) AS pick
          FROM ds_decoded)
    WHERE pick = 1
),
ds_lagged AS (
    SELECT l.*, d.idx, lag(d.idx) OVER w AS prev_idx,
           lag(datasource_type) OVER w AS p_datasource_type,
           lag(gateway_id) OVER w AS p_gateway_id,
           lag(connection_details_json) OVER w AS p_connection_details_json
    FROM ds_listing l JOIN ds_days d USING (day)
    WINDOW w AS (PARTITION BY l.dataset_id, l.datasource_id ORDER BY d.idx)
),
ds_flagged AS (
    SELECT x.*,
           CASE WHEN prev_idx IS NULL
                  OR (SELECT count(*) FROM ds_failed f
                      WHERE f.parent_id = x.dataset_id AND f.idx > x.prev_idx AND f.idx < x.idx)
                     <> x.idx - x.prev_idx - 1
                  OR p_datasource_type IS DISTINCT FROM datasource_type
                  OR p_gateway_id IS DISTINCT FROM gateway_id
                  OR p_connection_details_json IS DISTINCT FROM connection_details_json
                THEN 1 ELSE 0 END AS starts
    FROM ds_lagged x
),
ds_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY dataset_id, datasource_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM ds_flagged
),
ds_versions AS (
    SELECT dataset_id, datasource_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(datasource_type ORDER BY idx) AS datasource_type,
           first(gateway_id ORDER BY idx) AS gateway_id,
           first(connection_details_json ORDER BY idx) AS connection_details_json
    FROM ds_numbered
    GROUP BY dataset_id, datasource_id, vid
),
ds_ended AS (
    SELECT v.*,
           (SELECT min(d.idx) FROM ds_days d
            WHERE d.idx > v.last_idx
              AND NOT EXISTS (SELECT 1 FROM ds_failed f
                              WHERE f.parent_id = v.dataset_id AND f.idx = d.idx)) AS end_idx
    FROM ds_versions v
),
datasource_versions AS (
    SELECT v.dataset_id, v.datasource_id, v.datasource_type, v.gateway_id, v.connection_details_json, v.valid_from, d.day AS valid_to, d.day IS NULL AS is_current
    FROM ds_ended v
    LEFT JOIN ds_days d ON d.idx = v.end_idx
),
cap_days AS (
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
)
SELECT 'workspace_role' AS kind, r.workspace_id AS object_id, w.workspace_name AS object_name,
       r.principal_id AS subject, r.principal_display_name AS subject_name, r.role AS detail
FROM role_versions r LEFT JOIN workspace_versions w ON w.workspace_id = r.workspace_id AND w.is_current
WHERE r.is_current
UNION ALL
SELECT 'item_share', h.item_id, s.item_name, h.principal_identifier, h.principal_display_name, h.access_right
FROM share_versions h LEFT JOIN silver_it s ON s.item_id = h.item_id AND s.is_current
WHERE h.is_current
UNION ALL
SELECT 'datasource', d.dataset_id, s.item_name, d.datasource_id, d.datasource_type, d.gateway_id
FROM datasource_versions d LEFT JOIN silver_it s ON s.item_id = d.dataset_id AND s.is_current
WHERE d.is_current
