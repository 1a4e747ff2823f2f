-- The outcome that late_submission_risk predicts.
SELECT registration_id, created_date,
       submitted_date IS NULL OR submitted_date > created_date + INTERVAL 168 HOUR AS late
FROM registrations
WHERE active = 1 AND created_date IS NOT NULL AND originally_submitted_registration_id IS NULL
