-- The calendar from the earliest observed fact date to 30 days after the latest.
WITH observed AS (
    SELECT CAST(try_cast(creation_time AS TIMESTAMP) AS DATE) AS d FROM activity_events
    UNION ALL
    SELECT CAST(try_cast(last_refresh.start_time AS TIMESTAMP) AS DATE) FROM refresh_records
    UNION ALL
    SELECT CAST(try_cast(start_time_utc AS TIMESTAMP) AS DATE) FROM job_runs
    UNION ALL
    SELECT snapshot_date FROM item_usage
    UNION ALL
    SELECT CAST(window_start_time AS DATE) FROM cu_buckets
),
bounds AS (
    SELECT coalesce(min(d), DATE '2024-07-01') AS lo,
           CAST(coalesce(max(d), DATE '2024-07-01') + INTERVAL 30 DAY AS DATE) AS hi
    FROM observed
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM bounds
)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       strftime(date_id, '%B') AS month_name, CAST(day(date_id) AS INTEGER) AS day,
       strftime(date_id, '%A') AS day_name, strftime(date_id, '%Y-%m') AS year_month,
       dayofweek(date_id) IN (0, 6) AS is_weekend
FROM days
