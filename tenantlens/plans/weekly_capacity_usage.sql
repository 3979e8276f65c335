-- Weekly CU per SKU on Monday weeks, indexed over observed weeks.
WITH buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
),
daily AS (
    SELECT sku, CAST(window_start_time AS DATE) AS date_id, CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS sum_cu,
           first(base_capacity_units ORDER BY window_start_time, base_capacity_units) AS base
    FROM buckets
    GROUP BY 1, 2
),
weekly AS (
    SELECT sku, CAST(date_trunc('week', date_id) AS DATE) AS week_start_date,
           CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) AS cu_actual, max(base) AS base_capacity_units
    FROM daily
    GROUP BY 1, 2
)
SELECT sku, week_start_date,
       CAST(row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1 AS INTEGER) AS week_index,
       cu_actual, base_capacity_units
FROM weekly
