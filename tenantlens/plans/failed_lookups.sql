-- Per-parent lookups whose latest response of the day failed.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY fetched_date, endpoint, parent_id
                                 ORDER BY fetched_at DESC) AS rn
    FROM lookup_responses
)
SELECT fetched_date, endpoint, parent_id, parent_type, status_code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.code') END AS error_code
FROM latest
WHERE rn = 1 AND status_code <> 200
