SELECT season_id,
       total AS cumulative_training_completions,
       recent AS new_training_completions_today,
       ((20000 * recent + total) // (2 * total) * 0.01)::DECIMAL(10, 2)
           AS percent_new_training_completions
FROM (
    SELECT season_id, count(*) AS total,
           count(*) FILTER (overall_date_completed >= '2026-01-04 04:59:59') AS recent
    FROM ${completions}
    WHERE overall_date_completed <= '2026-01-11 05:00:00'
    GROUP BY ALL
)
