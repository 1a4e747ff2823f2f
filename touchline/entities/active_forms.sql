-- The two forms of every registration, as far as they are switched on.
SELECT *,
       lower(rtrim(status, ' ')) IN ('provided', 'provided_hardcopy', 'completed_previously')
           AS done,
       submitted_at IS NULL AND NOT done AS is_outstanding
FROM (
    SELECT *, 'reg' AS form_kind, registration_status AS status, submitted_date AS submitted_at
    FROM registrations WHERE active = 1
    UNION ALL
    SELECT *, 'bgc', bgc_status, bgc_submitted_date
    FROM registrations WHERE bgc_active = 1
)
