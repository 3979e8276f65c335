-- Grants on items marked for clean-up or never used.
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
wr_latest AS (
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
access AS (
    SELECT i.item_id, 'workspace_role' AS grant_source, r.principal_id AS principal, r.role AS access
    FROM item_versions i JOIN role_versions r ON r.workspace_id = i.workspace_id AND r.is_current
    WHERE i.is_current
    UNION ALL
    SELECT s.item_id, 'item_share', s.principal_identifier, s.access_right
    FROM share_versions s
    WHERE s.is_current AND s.item_id IN (SELECT item_id FROM item_versions WHERE is_current)
)
SELECT a.item_id, a.grant_source, a.principal, a.access, l.lifecycle_status, l.days_since_last_seen
FROM access a JOIN lifecycle l USING (item_id)
WHERE l.lifecycle_status IN ('Cleanup Candidate', 'No Activity Recorded')
