WITH reached AS (
    SELECT DISTINCT member_id, date_created
    FROM ${normalized_mail}
    JOIN ${email_contacts} USING (address)
    JOIN org_members USING (person_id)
    WHERE email_type = 'REG_REMINDER'
)
SELECT r.registration_id,
       count(e.date_created) AS reminders,
       max(e.date_created) AS last_reminder_at,
       (epoch_us(r.submitted_date) - epoch_us(last_reminder_at)) // 1000000 AS seconds_to_submit
FROM registrations r
LEFT JOIN reached e
       ON e.member_id = r.member_id AND e.date_created BETWEEN r.created_date AND r.submitted_date
WHERE r.active = 1 AND r.submitted_date >= r.created_date
GROUP BY r.registration_id, r.submitted_date
