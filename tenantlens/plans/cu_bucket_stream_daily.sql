-- Daily SKU usage maintained by the bucket stream equals the batch roll-up of first-sighted buckets.
WITH buckets AS (
    SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                                  ORDER BY fetched_date) AS rn
                   FROM cu_buckets b)
    WHERE rn = 1
)
SELECT sku, CAST(window_start_time AS DATE) AS date_id, count(*) AS buckets_captured,
       CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS sum_cu,
       CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) / count(cus) AS avg_cu, max(cus) AS max_cu,
       CAST(sum(CAST(interactive AS DECIMAL(38,6))) AS DOUBLE) / count(interactive) AS avg_interactive,
       CAST(sum(CAST(background AS DECIMAL(38,6))) AS DOUBLE) / count(background) AS avg_background,
       max(interactive_delay_pct) AS max_interactive_delay_pct,
       max(interactive_rejection_pct) AS max_interactive_rejection_pct,
       max(background_rejection_pct) AS max_background_rejection_pct,
       first(base_capacity_units ORDER BY window_start_time, base_capacity_units) AS base_capacity_units
FROM buckets
GROUP BY sku, CAST(window_start_time AS DATE)
