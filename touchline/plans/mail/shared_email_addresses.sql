SELECT address,
       count(DISTINCT person_id) AS holders,
       count(DISTINCT person_id) FILTER (active_flag = 1) AS active_holders,
       count(*) AS contact_rows,
       min(person_id) AS first_person_id
FROM ${email_contacts}
WHERE person_id IS NOT NULL AND address <> ''
GROUP BY address
HAVING holders >= 2
