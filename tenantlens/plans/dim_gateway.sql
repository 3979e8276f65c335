-- Current gateways.
WITH gw_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM gateway_snapshots)
),
gw_listing AS (
    SELECT DISTINCT gateway_id, snapshot_date AS day, name AS display_name, type, gateway_status,
           gateway_annotation
    FROM gateway_snapshots
),
gw_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.display_name) OVER w IS DISTINCT FROM l.display_name
                  OR lag(l.type) OVER w IS DISTINCT FROM l.type
                  OR lag(l.gateway_status) OVER w IS DISTINCT FROM l.gateway_status
                  OR lag(l.gateway_annotation) OVER w IS DISTINCT FROM l.gateway_annotation
                THEN 1 ELSE 0 END AS starts
    FROM gw_listing l JOIN gw_days d USING (day)
    WINDOW w AS (PARTITION BY l.gateway_id ORDER BY d.idx)
),
gw_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY gateway_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM gw_flagged
),
gw_versions AS (
    SELECT gateway_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(display_name ORDER BY idx) AS display_name, first(type ORDER BY idx) AS type,
           first(gateway_status ORDER BY idx) AS gateway_status,
           first(gateway_annotation ORDER BY idx) AS gateway_annotation
    FROM gw_numbered
    GROUP BY gateway_id, vid
),
gateway_versions AS (
    SELECT v.gateway_id, v.display_name, v.type, v.gateway_status, v.gateway_annotation, v.valid_from,
           d.day AS valid_to, d.day IS NULL AS is_current
    FROM gw_versions v
    LEFT JOIN gw_days d ON d.idx = v.last_idx + 1
)
SELECT gateway_id, display_name, type, gateway_status FROM gateway_versions WHERE is_current
