-- Current direct item share edges.
WITH sh_latest AS (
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
)
SELECT item_id, principal_identifier, principal_display_name, principal_type, email_address,
       access_right
FROM share_versions WHERE is_current
