SELECT org_id,
       count(*) AS members,
       count(*) FILTER (person_id IN (SELECT person_id FROM accounts)) AS with_account,
       count(*) FILTER (person_id IN (
           SELECT person_id FROM accounts WHERE login_verified_flag = 1
       )) AS verified,
       count(*) FILTER (person_id IN (
           SELECT person_id FROM accounts WHERE last_login_date IS NOT NULL
       )) AS logged_in,
       count(*) FILTER (person_id IN (
           SELECT person_id
           FROM ${email_contacts}
           WHERE is_primary AND active_flag = 1 AND address <> ''
       )) AS reachable
FROM org_members
GROUP BY org_id
