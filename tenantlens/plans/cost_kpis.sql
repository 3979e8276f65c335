-- Cost page cards from SKU-day usage of first-sighted buckets.
WITH buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
),
daily AS (
    SELECT sku, CAST(window_start_time AS DATE) AS date_id, CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS sum_cu,
           CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) / count(cus) AS avg_cu,
           CAST(sum(CAST(interactive AS DECIMAL(38,6))) AS DOUBLE) / count(interactive) AS avg_interactive,
           CAST(sum(CAST(background AS DECIMAL(38,6))) AS DOUBLE) / count(background) AS avg_background,
           first(base_capacity_units ORDER BY window_start_time, base_capacity_units) AS base
    FROM buckets
    GROUP BY 1, 2
),
latest AS (
    SELECT CAST(sum(CAST(avg_interactive AS DECIMAL(38,6))) AS DOUBLE) AS i,
           CAST(sum(CAST(avg_background AS DECIMAL(38,6))) AS DOUBLE) AS b
    FROM daily WHERE date_id = (SELECT max(date_id) FROM daily)
),
totals AS (
    SELECT CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) AS total_cu,
           CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) / count(sum_cu) AS avg_daily_cu,
           CASE WHEN avg(base) <> 0
                THEN (CAST(sum(CAST(avg_cu AS DECIMAL(38,6))) AS DOUBLE) / count(avg_cu)) / avg(base) * 100 END AS cu_pct_of_base
    FROM daily
),
shares AS (SELECT CASE WHEN i + b <> 0 THEN i / (i + b) * 100 END AS interactive_pct FROM latest)
SELECT total_cu, avg_daily_cu, interactive_pct, 100 - coalesce(interactive_pct, 0) AS background_pct,
       cu_pct_of_base, 7776.0::DOUBLE AS monthly_cost_usd,
       7776.0 * (100 - coalesce(cu_pct_of_base, 0)) / 100 AS idle_cost_usd
FROM totals, shares
