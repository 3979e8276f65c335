-- Failed refreshes by the error code of their (once unwrapped) service exception payload.
WITH runs AS (
    SELECT dataset_id AS item_id, try_cast(last_refresh.start_time AS TIMESTAMP) AS start_time,
           last_refresh.status AS status, last_refresh.service_exception_json AS err
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
),
unwrapped AS (
    SELECT *, CASE WHEN json_valid(err) AND json_type(err::JSON) = 'VARCHAR'
                        AND json_valid(err::JSON ->> '$')
                   THEN err::JSON ->> '$' ELSE err END AS error_json
    FROM runs
    WHERE lower(status) LIKE '%fail%'
)
SELECT CASE WHEN json_valid(error_json) THEN json_extract_string(error_json, '$.errorCode') END
           AS error_code,
       count(*) AS failed_refreshes, count(DISTINCT item_id) AS datasets,
       max(start_time) AS last_failure
FROM unwrapped
GROUP BY 1
