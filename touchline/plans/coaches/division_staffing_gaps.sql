SELECT d.division_id, s.season_id, s.program_id, count(DISTINCT a.person_id) AS assistant_coaches
FROM divisions d
JOIN seasons s ON s.season_id = d.season_id
LEFT JOIN ${associations} a ON a.mapped_object_id = d.division_id
WHERE s.default_end_date >= '2026-01-12 06:00:00'
GROUP BY ALL
HAVING count(*) FILTER (lower(rtrim(a.role_id, ' ')) = 'hc') = 0
