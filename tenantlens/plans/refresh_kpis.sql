-- Refresh page cards as of 2024-07-01.
WITH runs AS (
    SELECT last_refresh.status AS status, lower(last_refresh.status) LIKE '%fail%' AS is_failure,
           try_cast(last_refresh.start_time AS TIMESTAMP) AS start_time,
           try_cast(last_refresh.end_time AS TIMESTAMP) AS end_time
    FROM (SELECT *, row_number() OVER (PARTITION BY last_refresh.request_id ORDER BY fetched_at) AS rn
          FROM refresh_records WHERE last_refresh IS NOT NULL)
    WHERE rn = 1
),
cards AS (
    SELECT count(*) AS total_refreshes,
           count(*) FILTER (WHERE is_failure) AS failed_refreshes,
           CASE WHEN count(*) > 0
                THEN (count(*) - count(*) FILTER (WHERE is_failure)) * 100.0 / count(*) END
               AS success_rate_pct,
           avg(CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT))
               AS avg_duration_s,
           CAST(date_diff('day', CAST(max(end_time) FILTER (WHERE is_failure IS NOT TRUE) AS DATE),
                          DATE '2024-07-01') AS INTEGER) AS days_since_refresh
    FROM runs
),
users AS (
    SELECT count(DISTINCT user_id) + CASE WHEN count(*) > count(user_id) THEN 1 ELSE 0 END
               AS distinct_publishers
    FROM (SELECT user_id, row_number() OVER (PARTITION BY event_id ORDER BY batch_date) AS rn
          FROM activity_events)
    WHERE rn = 1
)
SELECT total_refreshes, failed_refreshes, success_rate_pct, avg_duration_s, days_since_refresh,
       CAST(distinct_publishers AS BIGINT) AS distinct_publishers,
       CASE WHEN failed_refreshes > 0 THEN '#C76A5F' ELSE '#45B499' END AS failed_color,
       CASE WHEN success_rate_pct >= 90 THEN '#45B499' WHEN success_rate_pct >= 70 THEN '#DCB35A'
            ELSE '#C76A5F' END AS success_color
FROM cards, users
