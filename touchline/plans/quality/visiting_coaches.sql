SELECT a.season_id, p.org_id, count(*) AS associations, count(DISTINCT m.member_id) AS coaches,
       count(DISTINCT m.org_id) AS home_organizations
FROM ${associations} a
JOIN programs p ON p.program_id = a.program_id
JOIN org_members m ON m.member_id = a.member_id
WHERE m.org_id <> p.org_id
GROUP BY ALL
