-- The report week's mail, with a 1 in the column of its type and 0 in the others.
SELECT address,
       (email_type = 'TRAINING_REMINDER')::INT AS training_reminders_sent_today,
       (email_type = 'REG_REMINDER')::INT AS reg_reminders_sent_today,
       (email_type = 'BGC_REMINDER')::INT AS bgc_reminders_sent_today,
       (email_type = 'VERIFICATION_CODE')::INT AS verification_codes_sent_today,
       (email_type = 'CONTENT_PACKAGES')::INT AS content_packages_sent_today
FROM ${reported_mail}
WHERE date_created BETWEEN '2026-01-04 04:59:59' AND '2026-01-11 05:00:00'
