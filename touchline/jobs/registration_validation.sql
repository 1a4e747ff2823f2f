SELECT registration_id, 'missing_key' AS broken_rule
FROM registrations WHERE member_id IS NULL OR season_id IS NULL OR program_id IS NULL
UNION
SELECT registration_id, 'missing_time'
FROM registrations WHERE created_date IS NULL OR last_modified_date IS NULL
UNION
SELECT registration_id, 'bad_flag'
FROM registrations WHERE (active IN (0, 1) AND bgc_active IN (0, 1)) IS NOT TRUE
UNION
SELECT registration_id, 'missing_status'
FROM ${active_forms} WHERE status IS NULL
UNION
SELECT registration_id, 'submitted_but_open'
FROM (
    SELECT registration_id,
           unnest([submitted_date, bgc_submitted_date]) AS submitted_at,
           unnest([registration_status, bgc_status]) AS status
    FROM registrations
)
WHERE submitted_at IS NOT NULL
  AND lower(rtrim(status, ' ')) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')
