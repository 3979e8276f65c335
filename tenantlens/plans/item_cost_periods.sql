-- Usage of every item at snapshots that lie at least 14 days apart.
WITH RECURSIVE periods(period_end, uncovered_days) AS (
    SELECT min(snapshot_date), CAST(NULL AS INTEGER) FROM item_usage
    UNION ALL
    SELECT following, CAST(following - period_end - 14 AS INTEGER)
    FROM (SELECT period_end, (SELECT min(snapshot_date) FROM item_usage WHERE snapshot_date >= period_end + 14) AS following FROM periods)
    WHERE following IS NOT NULL
)
SELECT lower(item_id) AS item_id, period_end, min(lower(workspace_id)) AS workspace_id,
       CAST(sum(CAST(sum_cu AS DECIMAL(38, 6))) AS DOUBLE) AS total_cu, CAST(sum(count_operations) AS BIGINT) AS operations,
       any_value(uncovered_days) AS uncovered_days
FROM (SELECT DISTINCT * FROM item_usage) u JOIN periods ON snapshot_date = period_end
GROUP BY lower(item_id), period_end
