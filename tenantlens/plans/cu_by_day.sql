-- Total capacity CU per UTC day over all SKUs, from first-sighted buckets.
SELECT CAST(window_start_time AS DATE) AS date_id, CAST(sum(CAST(cus AS DECIMAL(38,6))) AS DOUBLE) AS total_cu
FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                     ORDER BY fetched_date) AS rn
      FROM cu_buckets b)
WHERE rn = 1
GROUP BY 1
ORDER BY 1
