-- One row per job run from its earliest fetch, with whole-second duration and failure flag.
WITH firsts AS (
    SELECT *, try_cast(start_time_utc AS TIMESTAMP) AS st, try_cast(end_time_utc AS TIMESTAMP) AS et
    FROM (SELECT j.*, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at) AS rn
          FROM job_runs j)
    WHERE rn = 1
)
SELECT job_id, item_id, item_name, item_type, workspace_id, job_type, invoke_type, status,
       failure.error_code AS failure_error_code, failure.message AS failure_message,
       failure.is_retriable AS failure_is_retriable, root_activity_id, st AS start_time,
       et AS end_time,
       CAST(floor(epoch(et)) AS BIGINT) - CAST(floor(epoch(st)) AS BIGINT) AS duration_seconds,
       status = 'Failed' AS is_failure, fetched_date AS ingestion_date
FROM firsts
