-- One row per capacity and 30-second bucket, from its earliest fetch.
SELECT capacity_id, sku, window_start_time, window_end_time, start_of_hour, start_of_6min,
       base_capacity_units, autoscale_capacity_units, cus, interactive, background,
       interactive_preview, background_preview, cu_limit, threshold, interactive_delay_pct,
       interactive_rejection_pct, background_rejection_pct, peak6min_interactive,
       peak6min_background, peak6min_interactive_preview, peak6min_background_preview,
       peak6min_interactive_delay_pct, peak6min_interactive_rejection_pct,
       peak6min_background_rejection_pct, fetched_date AS ingestion_date
FROM (SELECT b.*, row_number() OVER (PARTITION BY capacity_id, window_start_time
                                     ORDER BY fetched_date) AS rn
      FROM cu_buckets b)
WHERE rn = 1
