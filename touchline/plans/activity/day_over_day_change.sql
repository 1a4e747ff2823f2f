SELECT season_id, metric,
       count(*) AS current_total,
       count(*) FILTER (happened <= '2026-01-10 05:00:00') AS previous_total,
       current_total - previous_total AS day_change,
       ((20000 * day_change + previous_total) // nullif(2 * previous_total, 0) * 0.01)
           ::DECIMAL(18, 2) AS percent_change
FROM ${season_events}
WHERE happened <= '2026-01-11 05:00:00'
GROUP BY season_id, metric
