-- Run counts and mean durations by item and outcome, for job and refresh runs.
WITH jobs AS (
    SELECT item_id, status = 'Failed' AS is_failure,
           CAST(floor(epoch(try_cast(end_time_utc AS TIMESTAMP))) AS BIGINT)
             - CAST(floor(epoch(try_cast(start_time_utc AS TIMESTAMP))) AS BIGINT) AS duration_seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at) AS rn FROM job_runs)
    WHERE rn = 1
),
runs AS (
    SELECT dataset_id AS item_id, lower(last_refresh.status) LIKE '%fail%' AS is_failure,
           CAST(floor(epoch(try_cast(last_refresh.end_time AS TIMESTAMP))) AS BIGINT)
             - CAST(floor(epoch(try_cast(last_refresh.start_time AS TIMESTAMP))) AS BIGINT)
               AS duration_seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
),
all_runs AS (
    SELECT 'job' AS run_source, * FROM jobs
    UNION ALL SELECT 'refresh', * FROM runs
)
SELECT run_source, item_id, is_failure, count(*) AS run_count,
       avg(duration_seconds) AS avg_duration_seconds
FROM all_runs
GROUP BY run_source, item_id, is_failure
