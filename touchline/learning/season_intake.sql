-- The outcome that season_intake_forecast predicts.
SELECT season_id, activation_date,
       count(*) FILTER (date_created < activation_date + INTERVAL 14 DAY) AS early_associations,
       count(*) FILTER (date_created < activation_date + INTERVAL 56 DAY) AS intake
FROM ${associations}
JOIN seasons USING (season_id)
WHERE season_id < 10000
GROUP BY season_id, activation_date
HAVING early_associations > 0
