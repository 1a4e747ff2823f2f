WITH windows AS (
    SELECT midnight::DATE AS report_date,
           timezone('UTC', timezone('America/New_York', midnight - INTERVAL '7 days 1 second'))
               AS window_start,
           timezone('UTC', timezone('America/New_York', midnight)) AS window_end
    FROM generate_series(DATE '2025-11-01', DATE '2026-01-11', INTERVAL 1 DAY) days(midnight)
), counted AS (
    SELECT *, happened >= window_start AS is_new
    FROM windows
    JOIN ${season_events} ON happened <= window_end
)
SELECT report_date, season_id, window_start, window_end,
       count(*) FILTER (metric = 'associations') AS cumulative_associations,
       count(*) FILTER (metric = 'associations' AND is_new) AS new_associations,
       count(*) FILTER (metric = 'reg_submissions') AS cumulative_reg_submissions,
       count(*) FILTER (metric = 'reg_submissions' AND is_new) AS new_reg_submissions,
       count(*) FILTER (metric = 'bgc_submissions') AS cumulative_bgc_submissions,
       count(*) FILTER (metric = 'bgc_submissions' AND is_new) AS new_bgc_submissions,
       count(*) FILTER (metric = 'training_completions') AS cumulative_training_completions,
       count(*) FILTER (metric = 'training_completions' AND is_new) AS new_training_completions
FROM counted
GROUP BY ALL
