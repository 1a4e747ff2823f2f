SELECT CASE grouping(league_id, org_id, program_id)
           WHEN 0 THEN 'program' WHEN 1 THEN 'organization' WHEN 3 THEN 'league' ELSE 'total'
       END AS rollup_level,
       league_id, org_id, program_id,
       count(*) AS associations,
       count(*) FILTER (date_created >= '2026-01-04 04:59:59') AS new_associations,
       count(DISTINCT person_id) AS coaches
FROM ${associations}
JOIN programs USING (program_id)
WHERE date_created <= '2026-01-11 05:00:00'
GROUP BY ROLLUP (league_id, org_id, program_id)
HAVING count(*) > 0
