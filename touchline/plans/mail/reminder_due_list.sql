WITH contacts AS ${email_contacts},
reminded AS (
    SELECT person_id
    FROM ${weekly_mail}
    JOIN contacts USING (address)
    WHERE reg_reminders_sent_today = 1
)
SELECT f.registration_id, f.season_id, m.person_id,
       (SELECT min(address) FROM contacts c
        WHERE c.person_id = m.person_id AND is_primary AND active_flag = 1
            AND address <> '') AS send_to
FROM ${active_forms} f
JOIN programs p ON p.program_id = f.program_id
JOIN seasons s ON s.season_id = f.season_id
JOIN org_members m ON m.member_id = f.member_id
WHERE f.form_kind = 'reg' AND f.is_outstanding
  AND f.registration_id IN (SELECT latest_id FROM ${numbered_versions})
  AND p.automated_registration_reminders = 1
  AND s.default_end_date >= '2026-01-12 06:00:00'
  AND m.person_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reminded WHERE reminded.person_id = m.person_id)
