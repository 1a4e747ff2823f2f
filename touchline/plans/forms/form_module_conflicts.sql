WITH current_forms AS (
    SELECT r.*, p.include_registration_module, p.include_bgc_module
    FROM ${numbered_versions} r JOIN programs p USING (program_id)
    WHERE rn = 1 AND member_id IS NOT NULL AND season_id < 10000
),
forms AS (
    SELECT *, 'reg' AS form_kind, active AS flag, registration_status AS status,
           include_registration_module AS module
    FROM current_forms
    UNION ALL
    SELECT *, 'bgc', bgc_active, bgc_status, include_bgc_module FROM current_forms
),
findings AS (
    SELECT *, 'should_be_required' AS finding FROM forms
    WHERE module = 1 AND (flag IS DISTINCT FROM 1 OR lower(rtrim(status, ' ')) = 'not_required')
    UNION ALL
    SELECT *, 'should_be_inactive' FROM forms WHERE module = 0 AND flag IS DISTINCT FROM 0
    UNION ALL
    SELECT *, 'status_missing' FROM forms WHERE status IS NULL
)
SELECT registration_id, form_kind, finding, member_id, season_id, program_id FROM findings
