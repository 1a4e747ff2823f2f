SELECT season_id,
       count(*) AS coaches,
       count(*) FILTER (ready) AS ready_coaches,
       count(*) FILTER (NOT reg_ok) AS missing_reg,
       count(*) FILTER (NOT bgc_ok) AS missing_bgc,
       count(*) FILTER (NOT training_ok) AS missing_training,
       ((20000 * ready_coaches + coaches) // (2 * coaches) * 0.01)::DECIMAL(10, 2) AS percent_ready
FROM ${coach_readiness}
JOIN seasons USING (season_id)
WHERE default_end_date >= '2026-01-12 06:00:00'
GROUP BY season_id
