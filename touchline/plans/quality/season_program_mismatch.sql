SELECT s.season_id, s.program_id,
       count(*) AS forms,
       count(*) FILTER (r.program_id IS DISTINCT FROM s.program_id) AS mismatched_forms,
       count(DISTINCT [r.program_id]) AS programs_named
FROM registrations r
JOIN seasons s ON s.season_id = r.season_id
GROUP BY s.season_id, s.program_id
HAVING mismatched_forms > 0
