SELECT org_id,
       count(DISTINCT season_id) AS running_seasons,
       count(DISTINCT person_id) AS directors,
       count(*) FILTER (regexp_matches(od_contact_number, '[0-9]')) > 0 AS has_phone
FROM ${season_spine}
LEFT JOIN ${org_director_contacts} USING (org_id)
WHERE org_id IS NOT NULL
GROUP BY org_id
HAVING count(*) FILTER (od_email_address LIKE '%@%') = 0
