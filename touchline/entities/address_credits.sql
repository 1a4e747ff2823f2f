-- One row for every time that a mail to an address counts for an organization and season.
SELECT c.address, m.org_id, a.season_id, a.person_object_role_id
FROM ${email_contacts} c
JOIN org_members m ON m.person_id = c.person_id
JOIN ${associations} a ON a.member_id = m.member_id
WHERE m.org_id IS NOT NULL
