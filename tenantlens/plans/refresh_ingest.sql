-- One row per refresh run from its earliest fetch; never-refreshed datasets dropped.
WITH runs AS (
    SELECT r.*, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
    FROM refresh_records r
    WHERE last_refresh IS NOT NULL
),
firsts AS (
    SELECT *, last_refresh.service_exception_json AS err FROM runs WHERE rn = 1
)
SELECT last_refresh.request_id AS refresh_id, dataset_id, last_refresh.refresh_type AS refresh_type,
       try_cast(last_refresh.start_time AS TIMESTAMP) AS start_time,
       try_cast(last_refresh.end_time AS TIMESTAMP) AS end_time,
       last_refresh.status AS status,
       CASE WHEN json_valid(err) AND json_type(err::JSON) = 'VARCHAR'
                 AND json_valid(err::JSON ->> '$')
            THEN err::JSON ->> '$' ELSE err END AS error_json,
       refresh_count AS refresh_count_7d, refresh_failures AS refresh_failures_7d,
       average_duration AS avg_duration_seconds_7d, fetched_date AS ingestion_date
FROM firsts
