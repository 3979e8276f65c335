-- Current model-datasource-gateway edges.
WITH ds_latest AS (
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
)
SELECT dataset_id AS item_id, datasource_id, datasource_type, gateway_id, connection_details_json
FROM datasource_versions WHERE is_current
