WITH answers AS (
    SELECT address,
           unnest(['REG_REMINDER', 'BGC_REMINDER']) AS email_type,
           unnest([submitted_date, bgc_submitted_date]) AS submitted_at
    FROM ${email_contacts}
    JOIN org_members USING (person_id)
    JOIN registrations USING (member_id)
), outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM answers a
        WHERE a.address = e.address AND a.email_type = e.email_type
          AND a.submitted_at > e.date_created
          AND a.submitted_at <= e.date_created + INTERVAL 168 HOUR
    ) AS answered
    FROM ${normalized_mail} e
    WHERE email_type IN ('REG_REMINDER', 'BGC_REMINDER') AND date_created IS NOT NULL
)
SELECT email_type,
       local_date - dayofweek(local_date)::INT AS week_start,
       count(*) AS reminders,
       count(*) FILTER (answered) AS converted,
       ((20000 * converted + reminders) // (2 * reminders) * 0.01)::DECIMAL(10, 2)
           AS percent_converted
FROM outcomes
GROUP BY 1, 2
