-- Every run with its status at the first fetch and its outcome at the latest.
WITH seen AS (
    SELECT 'refresh' AS run_kind, dataset_id AS item_id, last_refresh.request_id AS run_id, fetched_at, fetched_date,
           last_refresh.status AS status, last_refresh.start_time AS start_text, last_refresh.end_time AS end_text
    FROM refresh_records WHERE last_refresh IS NOT NULL
    UNION ALL
    SELECT 'job', item_id, job_id, fetched_at, fetched_date, status, start_time_utc, end_time_utc FROM job_runs
),
ranked AS (
    SELECT *, try_cast(start_text AS TIMESTAMP) AS start_time, try_cast(end_text AS TIMESTAMP) AS end_time,
           row_number() OVER (PARTITION BY run_kind, item_id, run_id ORDER BY fetched_at DESC, fetched_date DESC) AS place,
           first_value(status) OVER (PARTITION BY run_kind, item_id, run_id ORDER BY fetched_at, fetched_date) AS first_status
    FROM seen WHERE run_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT run_kind, item_id, run_id, first_status, status, start_time, end_time,
       CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT) AS duration_seconds,
       CASE WHEN run_kind = 'job' THEN status = 'Failed' ELSE contains(lower(status), 'fail') END AS is_failure,
       fetched_date AS outcome_date
FROM ranked WHERE place = 1
