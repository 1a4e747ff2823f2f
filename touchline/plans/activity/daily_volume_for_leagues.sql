SELECT *
FROM ${daily_volume_report}
WHERE program_id IN (SELECT program_id FROM programs WHERE league_id IN (1, 2))
