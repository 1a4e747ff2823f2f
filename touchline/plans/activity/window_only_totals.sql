SELECT season_id, program_id,
       count(*) FILTER (metric = 'associations') AS associations,
       count(*) FILTER (metric = 'reg_submissions') AS reg_submissions,
       count(*) FILTER (metric = 'bgc_submissions') AS bgc_submissions,
       count(*) FILTER (metric = 'training_completions') AS training_completions
FROM ${season_events}
WHERE happened BETWEEN '2026-01-04 04:59:59' AND '2026-01-11 05:00:00'
GROUP BY ALL
