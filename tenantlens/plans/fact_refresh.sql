-- One row per refresh run.
WITH runs AS (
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
SELECT refresh_id, item_id, CAST(start_time AS DATE) AS date_id, start_time, end_time,
       CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT) AS duration_seconds,
       refresh_type, status, is_failure,
       CASE WHEN json_valid(err) AND json_type(err::JSON) = 'VARCHAR' AND json_valid(err::JSON ->> '$')
            THEN err::JSON ->> '$' ELSE err END AS error_json
FROM runs
