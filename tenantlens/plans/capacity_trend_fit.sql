-- Least-squares weekly trend per SKU with residual-based fit quality and a rating.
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
    SELECT sku, week_start_date, cu_actual, base,
           row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1 AS x
    FROM (SELECT sku, CAST(date_trunc('week', date_id) AS DATE) AS week_start_date,
                 CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) AS cu_actual, max(base) AS base
          FROM daily GROUP BY 1, 2)
),
sums AS (
    SELECT sku, count(*) AS n, sum(x) AS sx, CAST(sum(CAST(cu_actual AS DECIMAL(38,6))) AS DOUBLE) AS sy, sum(x * cu_actual) AS sxy,
           sum(x * x) AS sxx, max(week_start_date) AS last_week_start, max(base) AS base
    FROM weekly GROUP BY sku
),
fit AS (
    SELECT *,
           CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
    FROM sums
),
fit2 AS (SELECT *, (sy - slope * sx) / n AS intercept FROM fit),
quality AS (
    SELECT w.sku, sum(power(w.cu_actual - (f.intercept + f.slope * w.x), 2)) AS ss_res,
           sum(power(w.cu_actual - f.sy / f.n, 2)) AS ss_tot,
           stddev_samp(w.cu_actual - (f.intercept + f.slope * w.x)) AS r_std
    FROM weekly w JOIN fit2 f USING (sku)
    GROUP BY w.sku
),
rated AS (
    SELECT f.sku, CAST(f.n AS BIGINT) AS n_weeks, f.slope, f.intercept,
           CASE WHEN q.ss_tot > 0 AND f.slope IS NOT NULL THEN 1 - q.ss_res / q.ss_tot END AS r_squared,
           coalesce(q.r_std, 0.0) AS residual_std, f.sy AS sum_y, f.last_week_start,
           f.base AS base_capacity_units
    FROM fit2 f LEFT JOIN quality q USING (sku)
)
SELECT *,
       CASE WHEN n_weeks < 8 THEN 'Low' WHEN r_squared >= 0.5 THEN 'High' ELSE 'Medium' END
           AS forecast_confidence,
       'Projection based on ' || CAST(n_weeks AS VARCHAR) || ' week(s) of history'
           || CASE WHEN n_weeks < 8 THEN ' — confidence increases as history accumulates.'
                   ELSE '.' END AS confidence_caveat
FROM rated
