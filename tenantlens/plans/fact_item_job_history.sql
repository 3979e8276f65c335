-- One row per job run, keyed to item and start day.
WITH jobs AS (
    SELECT job_id, item_id, item_name, item_type, workspace_id, job_type, invoke_type, status,
           failure.error_code AS failure_error_code, failure.message AS failure_message,
           failure.is_retriable AS failure_is_retriable, root_activity_id,
           try_cast(start_time_utc AS TIMESTAMP) AS start_time, try_cast(end_time_utc AS TIMESTAMP) AS end_time,
           CAST(floor(epoch(try_cast(end_time_utc AS TIMESTAMP))) AS BIGINT)
             - CAST(floor(epoch(try_cast(start_time_utc AS TIMESTAMP))) AS BIGINT) AS duration_seconds,
           status = 'Failed' AS is_failure, fetched_date AS ingestion_date
    FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at) AS rn FROM job_runs)
    WHERE rn = 1
)
SELECT job_id, item_id, workspace_id, CAST(start_time AS DATE) AS date_id, start_time, end_time,
       duration_seconds, job_type, invoke_type, status, is_failure, failure_error_code, failure_message
FROM jobs
