SELECT m.org_id, r.season_id, sum(COLUMNS('_sent_today$'))::BIGINT
FROM ${weekly_mail} e
JOIN accounts a ON lower(rtrim(a.login_user_name, ' ')) = e.address
JOIN org_members m ON m.person_id = a.person_id
JOIN ${associations} r ON r.member_id = m.member_id
WHERE m.org_id IS NOT NULL
GROUP BY m.org_id, r.season_id
