-- The rows of the forms report, with every column that it or one of its views shows.
SELECT v.*,
       p.* EXCLUDE (program_id),
       s.* EXCLUDE (season_id, program_id),
       who.*,
       a.* EXCLUDE (person_id),
       if(s.default_end_date < '2026-01-12 06:00:00', 'EXPIRED', 'Active')
           AS season_activation_status,
       timezone('America/New_York', timezone('UTC', last_modified_date)) AS last_modified_eastern,
       timezone('America/New_York', timezone('UTC', submitted_date)) AS submitted_eastern,
       timezone('America/New_York', timezone('UTC', bgc_submitted_date)) AS bgc_submitted_eastern,
       timezone('America/New_York', timezone('UTC', created_date)) AS created_eastern
FROM ${numbered_versions} v
JOIN programs p ON p.program_id = v.program_id
JOIN seasons s ON s.season_id = v.season_id
JOIN org_members m ON m.member_id = v.member_id
JOIN persons who ON who.person_id = m.person_id
LEFT JOIN accounts a ON a.person_id = who.person_id
WHERE v.season_id < 10000
