-- The points that program_segments groups.
SELECT program_id,
       count(submitted_date) / count(*) AS reg_share,
       count(bgc_submitted_date) / count(*) AS bgc_share,
       count(*) FILTER (coach_youth_org_before = 1) / count(*) AS experienced_share
FROM registrations
JOIN programs USING (program_id)
WHERE active = 1
GROUP BY program_id
