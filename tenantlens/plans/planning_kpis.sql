-- Planning cards over all capacities: values shown only when single.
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
),
cap_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT snapshot_date AS day FROM capacity_snapshots)
),
cap_listing AS (
    SELECT capacity_id, snapshot_date AS day,
           first(display_name ORDER BY fetched_at DESC) AS display_name,
           first(sku ORDER BY fetched_at DESC) AS sku,
           first(region ORDER BY fetched_at DESC) AS region,
           first(state ORDER BY fetched_at DESC) AS state
    FROM capacity_snapshots
    GROUP BY capacity_id, snapshot_date
),
cap_flagged AS (
    SELECT l.*, d.idx,
           CASE WHEN lag(d.idx) OVER w IS NULL OR lag(d.idx) OVER w <> d.idx - 1
                  OR lag(l.display_name) OVER w IS DISTINCT FROM l.display_name
                  OR lag(l.sku) OVER w IS DISTINCT FROM l.sku
                  OR lag(l.region) OVER w IS DISTINCT FROM l.region
                  OR lag(l.state) OVER w IS DISTINCT FROM l.state
                THEN 1 ELSE 0 END AS starts
    FROM cap_listing l JOIN cap_days d USING (day)
    WINDOW w AS (PARTITION BY l.capacity_id ORDER BY d.idx)
),
cap_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY capacity_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid
    FROM cap_flagged
),
cap_versions AS (
    SELECT capacity_id, vid, min(day) AS valid_from, max(idx) AS last_idx,
           first(display_name ORDER BY idx) AS display_name, first(sku ORDER BY idx) AS sku,
           first(region ORDER BY idx) AS region, first(state ORDER BY idx) AS state
    FROM cap_numbered
    GROUP BY capacity_id, vid
),
capacity_versions AS (
    SELECT v.capacity_id, v.display_name, v.sku, v.region, v.state, v.valid_from,
           d.day AS valid_to, d.day IS NULL AS is_current
    FROM cap_versions v
    LEFT JOIN cap_days d ON d.idx = v.last_idx + 1
),
sat AS (
    SELECT sku, min(week_start_date) AS projected_saturation_date FROM forecast
    WHERE is_forecast AND cu_forecast >= capacity_weekly_cu_limit GROUP BY sku
),
latest AS (
    SELECT sku, first(cu_actual ORDER BY week_start_date DESC) AS latest_actual FROM forecast
    WHERE NOT is_forecast GROUP BY sku
),
summary AS (
    SELECT c.capacity_id, t.sku, t.slope AS growth_cu_per_week,
           CASE WHEN t.sum_y / t.n_weeks <> 0 THEN t.slope / (t.sum_y / t.n_weeks) * 100 END
               AS growth_pct_per_week,
           CASE WHEN t.base_capacity_units * 604800 <> 0
                THEN (t.base_capacity_units * 604800 - l.latest_actual) / (t.base_capacity_units * 604800) * 100
           END AS current_headroom_pct,
           CAST(t.base_capacity_units * 86400 AS DOUBLE) AS capacity_daily_cu_limit,
           s.projected_saturation_date,
           date_diff('day', t.last_week_start, s.projected_saturation_date) / 7.0 AS weeks_to_saturation,
           t.n_weeks AS n_weeks_history, t.r_squared, t.forecast_confidence, t.confidence_caveat
    FROM trend t
    LEFT JOIN sat s USING (sku)
    LEFT JOIN latest l USING (sku)
    LEFT JOIN (SELECT capacity_id, sku FROM capacity_versions WHERE is_current) c ON c.sku = t.sku
),
single AS (
    SELECT CASE WHEN count(projected_saturation_date) = count(*) AND min(projected_saturation_date) = max(projected_saturation_date) THEN min(projected_saturation_date) END AS projected_saturation_date,
           CASE WHEN count(weeks_to_saturation) = count(*) AND min(weeks_to_saturation) = max(weeks_to_saturation) THEN min(weeks_to_saturation) END AS weeks_to_saturation,
           CASE WHEN count(current_headroom_pct) = count(*) AND min(current_headroom_pct) = max(current_headroom_pct) THEN min(current_headroom_pct) END AS current_headroom_pct,
           CASE WHEN count(growth_pct_per_week) = count(*) AND min(growth_pct_per_week) = max(growth_pct_per_week) THEN min(growth_pct_per_week) END AS growth_pct_per_week,
           CASE WHEN count(forecast_confidence) = count(*) AND min(forecast_confidence) = max(forecast_confidence) THEN min(forecast_confidence) END AS forecast_confidence,
           CASE WHEN count(confidence_caveat) = count(*) AND min(confidence_caveat) = max(confidence_caveat) THEN min(confidence_caveat) END AS confidence_caveat
    FROM summary
)
SELECT *, coalesce(forecast_confidence, '') || ' — ' || coalesce(confidence_caveat, '') AS forecast_confidence_text,
       CASE forecast_confidence WHEN 'High' THEN '#45B499' WHEN 'Medium' THEN '#DCB35A'
            WHEN 'Low' THEN '#C76A5F' ELSE '#A89C86' END AS confidence_color
FROM single
