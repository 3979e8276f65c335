-- Observed weeks and a 52-week projection per SKU with band and weekly limit.
WITH tf_buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
),
tf_daily AS (
    SELECT sku, CAST(window_start_time AS DATE) AS date_id, CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS sum_cu,
           first(base_capacity_units ORDER BY window_start_time, base_capacity_units) AS base
    FROM tf_buckets
    GROUP BY 1, 2
),
tf_weekly AS (
    SELECT sku, week_start_date, cu_actual, base,
           row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1 AS x
    FROM (SELECT sku, CAST(date_trunc('week', date_id) AS DATE) AS week_start_date,
                 CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) AS cu_actual, max(base) AS base
          FROM tf_daily GROUP BY 1, 2)
),
tf_sums AS (
    SELECT sku, count(*) AS n, sum(x) AS sx, CAST(sum(CAST(cu_actual AS DECIMAL(38,6))) AS DOUBLE) AS sy, sum(x * cu_actual) AS sxy,
           sum(x * x) AS sxx, max(week_start_date) AS last_week_start, max(base) AS base
    FROM tf_weekly GROUP BY sku
),
tf_fit AS (
    SELECT *,
           CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
    FROM tf_sums
),
tf_fit2 AS (SELECT *, (sy - slope * sx) / n AS intercept FROM tf_fit),
tf_quality AS (
    SELECT w.sku, sum(power(w.cu_actual - (f.intercept + f.slope * w.x), 2)) AS ss_res,
           sum(power(w.cu_actual - f.sy / f.n, 2)) AS ss_tot,
           stddev_samp(w.cu_actual - (f.intercept + f.slope * w.x)) AS r_std
    FROM tf_weekly w JOIN tf_fit2 f USING (sku)
    GROUP BY w.sku
),
tf_rated AS (
    SELECT f.sku, CAST(f.n AS BIGINT) AS n_weeks, f.slope, f.intercept,
           CASE WHEN q.ss_tot > 0 AND f.slope IS NOT NULL THEN 1 - q.ss_res / q.ss_tot END AS r_squared,
           coalesce(q.r_std, 0.0) AS residual_std, f.sy AS sum_y, f.last_week_start,
           f.base AS base_capacity_units
    FROM tf_fit2 f LEFT JOIN tf_quality q USING (sku)
),
trend AS (
SELECT *,
       CASE WHEN n_weeks < 8 THEN 'Low' WHEN r_squared >= 0.5 THEN 'High' ELSE 'Medium' END
           AS forecast_confidence,
       'Projection based on ' || CAST(n_weeks AS VARCHAR) || ' week(s) of history'
           || CASE WHEN n_weeks < 8 THEN ' — confidence increases as history accumulates.'
                   ELSE '.' END AS confidence_caveat
FROM tf_rated
),
wk_buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
),
wk_daily AS (
    SELECT sku, CAST(window_start_time AS DATE) AS date_id, CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS sum_cu,
           first(base_capacity_units ORDER BY window_start_time, base_capacity_units) AS base
    FROM wk_buckets
    GROUP BY 1, 2
),
wk_weekly AS (
    SELECT sku, CAST(date_trunc('week', date_id) AS DATE) AS week_start_date,
           CAST(sum(CAST(sum_cu AS DECIMAL(38,6))) AS DOUBLE) AS cu_actual, max(base) AS base_capacity_units
    FROM wk_daily
    GROUP BY 1, 2
),
weeks AS (
SELECT sku, week_start_date,
       CAST(row_number() OVER (PARTITION BY sku ORDER BY week_start_date) - 1 AS INTEGER) AS week_index,
       cu_actual, base_capacity_units
FROM wk_weekly
),
series AS (
    SELECT w.sku, w.week_start_date, w.week_index AS x, w.cu_actual, FALSE AS is_forecast,
           t.slope, t.intercept, t.residual_std, t.base_capacity_units AS base
    FROM weeks w JOIN trend t USING (sku)
    UNION ALL
    SELECT t.sku, CAST(t.last_week_start + INTERVAL (7 * k) DAY AS DATE), t.n_weeks - 1 + k, NULL, TRUE,
           t.slope, t.intercept, t.residual_std, t.base_capacity_units
    FROM trend t, range(1, 53) r(k)
),
forecast AS (
    SELECT sku, week_start_date, cu_actual,
           greatest(0.0, coalesce(intercept + slope * x, 0.0)) AS cu_forecast,
           greatest(0.0, coalesce(intercept + slope * x - 1.96 * residual_std, 0.0)) AS cu_forecast_lower,
           greatest(0.0, coalesce(intercept + slope * x + 1.96 * residual_std, 0.0)) AS cu_forecast_upper,
           CAST(base * 604800 AS DOUBLE) AS capacity_weekly_cu_limit, is_forecast
    FROM series
)
SELECT * FROM forecast
