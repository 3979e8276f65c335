-- Current workspace role edges.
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
)
SELECT workspace_id, principal_id, principal_display_name, principal_type, user_principal_name,
       group_type, role
FROM role_versions WHERE is_current
