-- Day-grain capacity versions: gaps and islands over each capacity's listing days.
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM capacity_snapshots)
),
listing AS (
    SELECT capacity_id, snapshot_date AS day,
           first(display_name ORDER BY fetched_at DESC) AS display_name,
           first(sku ORDER BY fetched_at DESC) AS sku,
           first(region ORDER BY fetched_at DESC) AS region,
           first(state ORDER BY fetched_at DESC) AS state
    FROM capacity_snapshots
    GROUP BY capacity_id, snapshot_date
),
flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.display_name) OVER w IS DISTINCT FROM l.display_name
                  OR lag(l.sku) OVER w IS DISTINCT FROM l.sku
                  OR lag(l.region) OVER w IS DISTINCT FROM l.region
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM listing l JOIN days d USING (day)
    WINDOW w AS (PARTITION BY l.capacity_id ORDER BY d.idx)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY capacity_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM flagged
),
versions AS (
    SELECT capacity_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(display_name ORDER BY idx) AS display_name, first(sku ORDER BY idx) AS sku,
           first(region ORDER BY idx) AS region, first(state ORDER BY idx) AS state
    FROM numbered
    GROUP BY capacity_id, vid
)
SELECT v.capacity_id, v.display_name, v.sku, v.region, v.state, v.valid_from,
       d.day AS valid_to, d.day IS NULL AS is_current
FROM versions v
LEFT JOIN days d ON d.idx = v.last_idx + 1
