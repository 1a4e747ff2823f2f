SELECT DISTINCT registration_id, date_created AS reminder_at, member_id, bgc_submitted_date
FROM ${normalized_mail}
JOIN ${email_contacts} USING (address)
JOIN org_members USING (person_id)
JOIN registrations USING (member_id)
WHERE email_type = 'BGC_REMINDER' AND bgc_active = 1
  AND bgc_submitted_date > date_created AND bgc_submitted_date <= date_created + INTERVAL 24 HOUR
